"""Reading feeds: per-source CSV folders for bronze, and stored tables in delivery order."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lootlake.functions.text import source_key

log = logging.getLogger(__name__)

CONSOLES = ("playstation", "steam", "xbox")

# CSV options: every column is text, doubled quotes are escapes, and quoted
# line breaks stay inside their value.  multiLine stops Spark from splitting a
# file between tasks, so it is a per-feed choice.
CSV_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
}


def read_csv(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """A header CSV with every column as text."""
    return spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower()).csv(path)


#: Holds the text of a record whose number of fields differs from the header's.
DAMAGED = "_damaged_record"

#: One CSV field with the comma before it.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def read_csv_marked(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """`read_csv` with one more column, DAMAGED: null where a record has as many fields as the header."""
    columns = [*read_csv(spark, path, multiline).columns, DAMAGED]
    schema = StructType([StructField(c, StringType()) for c in columns])
    reader = spark.read.schema(schema).options(**CSV_OPTIONS).option("columnNameOfCorruptRecord", DAMAGED)
    marked = reader.option("multiLine", str(multiline).lower()).csv(path)
    # Always true, but it makes Spark read all columns; it counts only the fields of those that a query reads.
    return marked.where(F.length(F.concat_ws("", *columns[:-1])) >= 0)


def record_fields(record: Column) -> Column:
    """The fields of a CSV record without their quotes; empty ones are null."""
    delivered = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1))

    def text(field: Column) -> Column:
        inside = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.nullif(F.when(field.startswith('"'), inside).otherwise(field), F.lit(""))

    return F.transform(delivered, text)


def rejected_records(spark: SparkSession, root: str, file_name: str, sources: Iterable[str] = CONSOLES, multiline: bool = True) -> DataFrame:
    """(source, feed, reason, fields) of each record with too many or too few fields, in all source folders."""
    parts = []
    for source in sources:
        df = _read_if_there(spark, f"{root.rstrip('/')}/{source}/{file_name}", multiline, marked=True)
        if df is not None:
            fields = record_fields(F.col(DAMAGED))
            reason = F.when(F.size("fields") > len(df.columns) - 1, "too_many").otherwise("too_few")
            damaged = df.where(F.col(DAMAGED).isNotNull()).select(F.lit(source).alias("source"), F.lit(file_name).alias("feed"), fields.alias("fields"))
            parts.append(damaged.select("source", "feed", reason.alias("reason"), "fields"))
    if not parts:
        raise ValueError(f"no source could be loaded for {file_name} under {root}")
    return reduce(DataFrame.unionByName, parts)


def _read_if_there(spark: SparkSession, path: str, multiline: bool, marked: bool) -> DataFrame | None:
    """The feed at `path`; None, with a warning, if there is none."""
    try:
        return (read_csv_marked if marked else read_csv)(spark, path, multiline)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
        log.warning("skipping %s: not found", path)
        return None


def read_sources(
    spark: SparkSession,
    root: str,
    file_name: str,
    sources: tuple[str, ...] | list[str] = CONSOLES,
    multiline: bool = True,
    ingested_at: Column | None = None,
    sound_only: bool = False,
) -> DataFrame:
    """Union one feed file across source folders `<root>/<source>/<file_name>`.

    Sources are read one by one, never with a single glob, because Spark would
    apply one file's header to every file by position.  Columns are aligned by
    name; a column absent from a source is NULL for its rows.  Lineage columns
    are added per source before the union: `source_file` (the row's file),
    `ingestion_timestamp` (one instant per run) and `source_folder`.

    A missing source folder or file is skipped with a warning; any other read
    error is raised, and so is the case where no source loads at all.  With
    `sound_only`, records with too many or too few fields are left out;
    `rejected_records` gives them.
    """
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    parts: list[DataFrame] = []
    for source in sources:
        path = f"{root.rstrip('/')}/{source}/{file_name}"
        df = _read_if_there(spark, path, multiline, marked=sound_only)
        if df is None:
            continue
        columns = [c for c in df.columns if c != DAMAGED]
        if sound_only:
            df = df.where(F.col(DAMAGED).isNull())
        parts.append(
            df.select(
                *columns,
                F.col("_metadata.file_path").alias("source_file"),
                stamp.alias("ingestion_timestamp"),
                F.lit(source).alias("source_folder"),
            )
        )
    if not parts:
        raise ValueError(f"no source could be loaded for {file_name} under {root}")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def with_source_key(df: DataFrame, id_column: str, source: str = "source_folder") -> DataFrame:
    """Add `unique_<id>` = `<id>-<source>` when the id column exists."""
    if id_column not in df.columns:
        return df
    return df.withColumn(f"unique_{id_column}", source_key(id_column, source))


def read_table(spark: SparkSession, root: str, name: str, ordered: bool = False) -> DataFrame:
    """A stored Parquet table `<root>/<name>.parquet`.

    With `ordered`, column `_order` records the delivery order of each row
    (file, then row within the file), which later steps use to find the last
    delivered version of a key without moving rows to one place.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    if ordered:
        df = df.withColumn(
            "_order", F.struct(F.col("_metadata.file_name"), F.col("_metadata.row_index"))
        )
    return df
