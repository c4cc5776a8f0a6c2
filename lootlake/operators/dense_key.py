"""Dense surrogate keys 1..N in a global order, without a single-partition window.

`ROW_NUMBER() OVER (ORDER BY ...)` with no PARTITION BY moves every row into
one task.  Instead the rows are range-partitioned on the order (Spark samples
the cut points), sorted within each range and checkpointed, so that each range
keeps its rows and their order when read again.  Each range then counts its
rows; a running sum over those counts (one row per range, a size fixed by the
range count we chose) gives every range its offset, and a row's key is its
offset plus its position inside the range.

Rows equal in every order column are interchangeable: which of them gets which
key is not defined, exactly as for `row_number`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lootlake.session import checkpoint_dir, stored


def with_file_position(files: DataFrame, key: str) -> DataFrame:
    """Add column `key` = 1..N to rows read from files, in the order of file paths and then of rows in a file.

    Nothing is sorted or shuffled but one row for each file, so it costs no more than reading the files.
    """
    placed = files.withColumns({"_dk_file": F.col("_metadata.file_path"), "_dk_row": F.col("_metadata.row_index")})
    before = Window.orderBy("_dk_file").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("_dk_file").agg(F.count(F.lit(1)).alias("_dk_rows"))
    offsets = counts.select("_dk_file", F.coalesce(F.sum("_dk_rows").over(before), F.lit(0)).alias("_dk_offset"))
    keyed = placed.join(F.broadcast(stored(offsets)), "_dk_file").withColumn(key, F.col("_dk_offset") + F.col("_dk_row") + 1)
    return keyed.select(*files.columns, key)


def with_dense_key(
    df: DataFrame,
    order: list[Column | str],
    key: str,
    ranges: int | None = None,
) -> DataFrame:
    """Add column `key` = 1..N following `order` (ascending, NULLs first unless stated).

    The number of ranges is `ranges`, or by default the session's shuffle
    partitioning, which adaptive execution may coalesce (merging neighbouring
    ranges keeps the order).  The input is read twice (Spark samples the cut
    points, then shuffles), so it must be deterministic.  The result is cut
    from its lineage with a reliable checkpoint, which keeps keys stable
    between reads of the returned frame.
    """
    checkpoint_dir(df.sparkSession)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    by_range = df.repartitionByRange(ranges, *order_cols) if ranges else df.repartitionByRange(*order_cols)
    ordered = by_range.sortWithinPartitions(*order_cols)
    stable = ordered.checkpoint(eager=True)

    positioned = stable.withColumns(
        {"_dk_range": F.spark_partition_id(), "_dk_row": F.monotonically_increasing_id()}
    )
    counts = positioned.groupBy("_dk_range").agg(
        F.count(F.lit(1)).alias("_dk_rows"), F.min("_dk_row").alias("_dk_first")
    )
    # One row per range; the window spans only as many rows as there are ranges.
    before = Window.orderBy("_dk_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_dk_range", "_dk_first", F.coalesce(F.sum("_dk_rows").over(before), F.lit(0)).alias("_dk_offset")
    )
    keyed = positioned.join(F.broadcast(offsets), "_dk_range").withColumn(
        key, (F.col("_dk_offset") + F.col("_dk_row") - F.col("_dk_first") + 1).cast("bigint")
    )
    return keyed.drop("_dk_range", "_dk_row", "_dk_first", "_dk_offset")
