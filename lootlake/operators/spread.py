"""Rows dealt to many tasks, for steps that make much more of them than was shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """`df` dealt by `keys` over all of the session's shuffle partitions.

    Otherwise Spark merges partitions into tasks by their compressed size, and a task that then explodes,
    sorts or groups its rows may need fifty times as much memory.  Grouping by `keys` needs no further shuffle.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
