"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame; `run` writes it to the shared
scratch folder and gives it to the next stage, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lootlake.llm import decontamination, line_chunks, mixing, near_duplicates, quality_cascade
from lootlake.llm.common import free_name, store
from lootlake.llm.queries import read, weights_in_turn


def keep_prose(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts that are hardly prose."""
    return quality_cascade.keep_prose(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts blocks of lines that an earlier document has."""
    return line_chunks.drop_repeated_chunks(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that contain an item of the benchmark."""
    return decontamination.drop_contaminated(docs, read(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with `copies`, how often it takes each.

    Each row is a document of its own here, also if it has no doc_id or shares it with others.
    """
    row = free_name(docs, "row")
    numbered = store(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    sized = mixing.measured(numbered, row_col=row)
    sizes = mixing.source_sizes(sized)
    copies = mixing.mixed_copies(sized, mixing.budgets(sizes, weights_in_turn(list(sizes)))).where("copies > 0")
    taken = copies.select(F.col("row").alias("taken_row"), F.col("copies").alias("times"))
    columns = [numbered[c] for c in docs.columns]
    return numbered.join(taken, numbered[row] == taken["taken_row"]).select(*columns, taken["times"].alias(free_name(docs, "copies")))


STAGES = [
    ("quality rules", keep_prose),
    ("line dedup", cut_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_test_items),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of `folder`."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
