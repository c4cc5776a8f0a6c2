"""The text operators applied to a folder of Parquet tables.

Each function takes a session and a folder that holds documents.parquet and, where named,
labels.parquet and benchmark.parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lootlake.llm import (
    centroid_clustering,
    decontamination,
    line_chunks,
    mixing,
    near_duplicates,
    packing,
    pseudonyms,
    quality_cascade,
    secret_scan,
    substring_chunks,
    toxicity,
)
from lootlake.llm.common import small_side

#: Session setting with the secret key for pseudonyms.
KEY_SETTING = "spark.lootlake.pseudonymKey"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts by kind, a digest of the fixed kinds' spans, and all spans."""
    docs = read(spark, folder, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.train(secret_scan.labelled_strings(docs)))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    fixed = F.filter("spans", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select(
        "doc_id", *map(of, secret_scan.PATTERNS), F.sha2(told(fixed), 256).alias("base_sha256"), told(F.col("spans")).alias("spans")
    )


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, learned from four fifths of the labelled ones.

    Of those, one part fits the curve and the others the models.
    """
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").where("toxic is not null").select("doc_id", F.col("toxic").alias("label"))
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    known = docs.join(small_side(labels), "doc_id").withColumn("fold", fold)
    scores = toxicity.toxicity_scores(docs, known.where("fold > 1"), known.where("fold = 1"))
    return scores.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with personal numbers, dates and addresses replaced.

    The key is the session setting KEY_SETTING; without one, a public example key is used,
    which hides nothing from readers of this file.
    """
    key = spark.conf.get(KEY_SETTING, "example key").encode()
    return pseudonyms.pseudonymise(read(spark, folder, "documents"), key)


def repeated_line_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks of lines that documents repeat, with the document that keeps each."""
    chunks = line_chunks.repeated_chunks(read(spark, folder, "documents"))
    return chunks.select(F.col("id").alias("doc_id"), "position", "chunk", F.col("first_id").alias("first_doc_id"))


def weights_in_turn(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 1, 2, 3, 1, 2, 3 and so on for the sources by code point, a missing one last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: float(k % 3 + 1) for k, s in enumerate(ordered)}


def documents_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with weights_in_turn takes."""
    sized = mixing.measured(read(spark, folder, "documents"))
    sizes = mixing.source_sizes(sized)
    target = mixing.budgets(sizes, weights_in_turn(list(sizes)))
    of = {s: (sizes[s], target[s]) for s in sizes}
    table = spark.createDataFrame([(s, *v) for s, v in of.items()], "source string, source_size long, target double")
    mixed = mixing.mixed_copies(sized, target).withColumnRenamed("source", "own_source")
    return mixed.join(F.broadcast(table), F.col("own_source").eqNullSafe(table["source"])).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of each document, and whether the quality rules keep it."""
    docs = quality_cascade.with_text_counts(read(spark, folder, "documents").select("doc_id", "text"))
    rules = quality_cascade.rank_rules(docs, quality_cascade.surface_rules(counted=True))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        docs.withColumn("base_failed", failed)
        .withColumn("kept", ~failed & quality_cascade.first_rejection(rules).isNull())
        .drop("text")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of the item that they contain."""
    return decontamination.contained_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near-duplicates of each document, and the one of each group that stays."""
    return near_duplicates.near_duplicate_groups(read(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages that stand elsewhere too: what is left of them, and the removed spans."""
    return substring_chunks.trimmed_documents(read(spark, folder, "documents"))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of each embedding, its squared distance to the centroid, and what the clusters add up to."""
    clusters = centroid_clustering.cluster_vectors(read(spark, folder, "embeddings"), seed=2)
    inertia = {r[0]: r[1] for r in clusters.members.groupBy("cluster").agg(F.sum("distance")).collect()}  # a row for each centroid
    rows = [(k, inertia.get(k), sum(inertia.values()), ",".join(map(str, c))) for k, c in enumerate(clusters.centroids)]
    table = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid string")
    return clusters.members.join(F.broadcast(table), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256")
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The pieces of documents that fill training sequences of 2048 tokens, with a checksum of each piece's ids.

    `tokenizer` is a file for the tokenizers library; by default word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer or f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", encoding="utf-8") as file:
        queued = packing.tokenised(read(spark, folder, "documents"), file.read())
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return packing.pack(queued).select(
        F.col("id").alias("doc_id"), "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
