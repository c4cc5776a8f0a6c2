"""Incremental loads of the unlock history and the player table.

`load_unlock_batch` appends one delivery of unlock rows to a history store,
skipping rows already loaded (identical in all raw columns, NULLs equal) and
repeats inside the delivery; reloading a batch, or restarting one that
stopped midway, adds nothing.  `merge_players` upserts a later batch of player
profiles into the cleaned player table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lootlake.functions import day_of
from lootlake.operators.history import latest_by_key
from lootlake.plans.silver import clean_players, clean_unlocks
from lootlake.sources.incremental import BatchStore, merge_by_key, new_rows
from lootlake.sources.versions import VersionedTable

RAW_UNLOCK_COLUMNS = ["source", "playerid", "achievementid", "date_acquired"]


def with_unlock_month(raw: DataFrame) -> DataFrame:
    """Raw unlock rows with `month` (yyyy-MM, NULL without a date): the part of the history where a repeat can lie."""
    return raw.select(*RAW_UNLOCK_COLUMNS, F.date_format(day_of("date_acquired"), "yyyy-MM").alias("month"))


def load_unlock_batch(store: BatchStore, batch_id: int, batch: DataFrame) -> bool:
    """Append the not-yet-loaded rows of `batch` as batch `batch_id`; False if already loaded."""
    if batch_id <= store.last_committed():
        return False
    return store.write(batch_id, new_rows(with_unlock_month(batch), store, RAW_UNLOCK_COLUMNS, "month"), by="month")


def loaded_unlocks(store: BatchStore) -> DataFrame:
    """The loaded history, typed as the silver unlock table."""
    rows = store.rows()
    if rows is None:
        empty = store.spark.createDataFrame([], ", ".join(f"{c} string" for c in RAW_UNLOCK_COLUMNS))
        return clean_unlocks(empty)
    return clean_unlocks(rows)


def _latest_players(batch: DataFrame, order: str) -> DataFrame:
    """Cleaned players, one row per unique_playerid: the last row of the batch in `order`."""
    keyed = batch.withColumn("_key", F.concat_ws("-", "playerid", "source"))
    return clean_players(latest_by_key(keyed, ["_key"], order).drop("_key", order))


def load_players_initial(spark: SparkSession, name: str, batch: DataFrame, order: str, base_path: str) -> DataFrame:
    """First load of the cleaned player table: one row per player key, the last in `order`."""
    return VersionedTable(spark, name, base_path).write(_latest_players(batch, order))


def merge_players(spark: SparkSession, name: str, batch: DataFrame, order: str, base_path: str) -> DataFrame:
    """Upsert a later batch of raw player rows into the cleaned player table by unique_playerid.

    Known players take the batch's values, new ones are inserted, the rest
    stay; running the same merge again changes nothing.
    """
    return merge_by_key(spark, name, _latest_players(batch, order), ["unique_playerid"], F.lit(0), base_path)
