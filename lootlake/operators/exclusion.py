"""Leaving out the rows of a large table whose key is on a list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numbers to which keys are hashed, and so the most rows that are broadcast.
SLOTS = 1 << 21


def without_listed(df: DataFrame, key: Column, listed: DataFrame) -> DataFrame:
    """The rows of `df` whose `key` is not in the only column of `listed`; rows without a key stay.

    Most rows differ from all listed keys already in their hash.  They stay where they are; only the others are shuffled
    to be compared exactly.  `df` is read once for each of the two parts, so it must be deterministic.
    """
    listed = listed.toDF("_listed")
    hashed = lambda of: F.when(of.isNotNull(), F.pmod(F.xxhash64(of), F.lit(SLOTS)))
    taken = F.broadcast(listed.select(hashed(F.col("_listed")).alias("_slot")).distinct())
    rows = df.withColumn("_key", key).withColumn("_slot", hashed(F.col("_key")))
    others = rows.join(taken, "_slot", "left_anti")
    alike = rows.join(taken, "_slot", "left_semi")
    alike = alike.join(listed, alike["_key"] == listed["_listed"], "left_anti")
    return others.select(*df.columns).unionByName(alike.select(*df.columns))
