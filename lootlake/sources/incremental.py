"""Incremental table maintenance: append by name, merge by key, exactly-once batch appends.

Parquet has no transaction log, so the two guarantees a rerun needs are
built from plain files and the catalog:

* A merge writes the new table version to a fresh folder and then points the
  catalog at it; readers see the old or the new version, never a mix, and a
  rerun of the merge starts again from the version the catalog names.
* A batch append writes the batch's rows into the batch's own partition
  folder (dynamic partition overwrite, so a retried batch replaces its own
  partial files) and then writes a commit marker.  Readers only look at
  committed batches, and a committed batch is never written again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lootlake.operators.history import latest_by_key
from lootlake.sources.versions import VersionedTable

BATCH_COLUMN = "batch_id"
#: Parts into which the new rows with one value of the store's column are cut.
SLICES = 8


def append_by_name(df: DataFrame, name: str, allow_new_columns: bool = False) -> None:
    """Append `df` to table `name`, matching columns by name, never by position.

    A column the batch lacks is NULL for its rows.  A column the table lacks
    fails the append unless `allow_new_columns`, in which case the table's
    schema grows first.
    """
    spark = df.sparkSession
    target = spark.table(name)
    extra = [f for f in df.schema.fields if f.name not in target.columns]
    if extra and not allow_new_columns:
        raise ValueError(f"batch has columns {[f.name for f in extra]} that table {name} lacks")
    if extra:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in extra)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
        spark.catalog.refreshTable(name)
        target = spark.table(name)
    aligned = df.select(
        *[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.schema.fields
        ]
    )
    aligned.write.mode("append").saveAsTable(name)


def merge_by_key(
    spark: SparkSession,
    name: str,
    batch: DataFrame,
    key: list[str],
    order: Column | str,
    base_path: str,
) -> DataFrame:
    """Upsert: every key of `batch` replaces the table's row; new keys are inserted.

    Within the batch the row with the greatest `order` wins per key.  Running
    the same merge again yields the same table.
    """
    order_name = order if isinstance(order, str) else "_merge_order"
    if not isinstance(order, str):
        batch = batch.withColumn(order_name, order)
    latest = latest_by_key(batch, key, order_name).drop(order_name)
    current = spark.table(name)
    kept = current.join(latest.select(*key), key, "left_anti")
    return VersionedTable(spark, name, base_path).write(kept.unionByName(latest.select(*current.columns)))


class BatchStore:
    """A folder of rows appended in numbered batches, each written exactly once.

    Rows live in `<path>/data/batch_id=<n>/`; a committed batch has a marker
    row in `<path>/commits/`.  Only committed batches are visible.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    @property
    def commit_path(self) -> str:
        return f"{self.path}/commits"

    def last_committed(self) -> int:
        """The highest committed batch number; -1 before the first commit.

        Batches are committed in the order of their numbers, so this one
        number says which rows are visible, however many batches there are.
        """
        try:
            marks = self.spark.read.schema(f"{BATCH_COLUMN} int").parquet(self.commit_path)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return -1
        last = marks.agg(F.max(BATCH_COLUMN)).first()[0]
        return -1 if last is None else last

    def rows(self) -> DataFrame | None:
        """Rows of committed batches (None before the first commit)."""
        last = self.last_committed()
        if last < 0:
            return None
        return self.spark.read.parquet(self.data_path).where(F.col(BATCH_COLUMN) <= last)

    def write(self, batch_id: int, rows: DataFrame, by: str | None = None) -> bool:
        """Write `rows` as batch `batch_id` unless it is committed; True if written now.

        With `by`, a batch's rows lie in one folder for each value of that
        column, so later reads can leave out the others.
        """
        if batch_id <= self.last_committed():
            return False
        self.prepare(batch_id, rows, by)
        self.commit(batch_id)
        return True

    def prepare(self, batch_id: int, rows: DataFrame, by: str | None = None) -> DataFrame:
        """Write `rows` as batch `batch_id`, which stays invisible until `commit`, and return them as stored."""
        (
            rows.withColumn(BATCH_COLUMN, F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN, *([by] if by else []))
            .parquet(self.data_path)
        )
        schema = StructType([*rows.schema, StructField(BATCH_COLUMN, IntegerType())])
        return self.spark.read.schema(schema).parquet(self.data_path).where(F.col(BATCH_COLUMN) == batch_id).drop(BATCH_COLUMN)

    def commit(self, batch_id: int) -> None:
        """Make a prepared batch visible."""
        self.spark.range(1).select(F.lit(batch_id).alias(BATCH_COLUMN)).write.mode("append").parquet(self.commit_path)


def new_rows(batch: DataFrame, store: BatchStore, columns: list[str], within: str) -> DataFrame:
    """Rows of `batch` not identical (NULLs equal) to a committed row, each once.

    Column `within` follows from `columns`, so a repeat has its original's
    value.  Only stored rows with a value that the batch has are looked at; with
    the store written by that column, the others aren't read.
    """
    both = batch.withColumn("_seen", F.lit(False))
    seen = store.rows()
    if seen is not None:
        present = [r[0] for r in batch.select(within).distinct().collect()]
        known = F.col(within).isin([v for v in present if v is not None])
        seen = seen.where(known | F.col(within).isNull() if None in present else known)
        both = both.unionByName(seen.select(*columns, within, F.lit(True).alias("_seen")), allowMissingColumns=True)
    # One grouping finds repeats inside the batch and those of stored rows; a join would shuffle the batch twice.
    # It leaves each slice of a value in one task, so the store gets as many files for a value as it has slices, not one for each task.
    sliced = both.withColumn("_slice", F.pmod(F.xxhash64(*columns), F.lit(SLICES))).repartition(within, "_slice")
    others = [F.first(c).alias(c) for c in batch.columns if c not in (*columns, within)]
    fresh = sliced.groupBy(*columns, within, "_slice").agg(F.max("_seen").alias("_seen"), *others).where(~F.col("_seen"))
    return fresh.select(*batch.columns)
