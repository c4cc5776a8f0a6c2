"""Top-n and rank-with-ties per group, in two stages so a large group is never one task.

A plain `row_number() OVER (PARTITION BY group ...)` sorts every row of a
group in one task; with few groups (three consoles) or one hot group that is
a single-task sort of most of the data.  Here rows are first ranked inside
(group, salt) slices, keeping only rows that can still make the cut, and the
survivors, at most `n` per slice, are ranked per group.  The result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _salt(df: DataFrame) -> Column:
    """A slice for each row; a group has as many slices as the session has shuffle partitions."""
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(slices))


def top_n(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first `n` rows per group in `order` (a total order), numbered 1..n."""
    salted = df.withColumn("_slice", _salt(df))
    local = Window.partitionBy(*group, "_slice").orderBy(*order)
    survivors = salted.withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= n)
    final = Window.partitionBy(*group).orderBy(*order)
    ranked = survivors.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= n)
    return ranked.drop("_slice", "_local").withColumn(rank_col, F.col(rank_col).cast("int"))


def top_ranked(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows whose `rank()` per group is at most `n`; ties at the cut are all kept.

    A row's rank inside its slice never exceeds its rank in the group, and
    every row ranked above a survivor also survives, so ranking the survivors
    gives the true group rank.
    """
    salted = df.withColumn("_slice", _salt(df))
    local = Window.partitionBy(*group, "_slice").orderBy(*order)
    survivors = salted.withColumn("_local", F.rank().over(local)).where(F.col("_local") <= n)
    final = Window.partitionBy(*group).orderBy(*order)
    ranked = survivors.withColumn(rank_col, F.rank().over(final)).where(F.col(rank_col) <= n)
    return ranked.drop("_slice", "_local").withColumn(rank_col, F.col(rank_col).cast("int"))
