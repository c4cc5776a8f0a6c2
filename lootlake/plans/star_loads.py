"""Incremental loads of the star schema: keys are given once and never change.

A delivery can bring players, games, achievements and unlocks.  Members that no delivery has had
before get the keys after the last one.  New unlocks are added with the keys of their members.  An unlock may
come before its member; such facts are looked up again with every delivery until they are complete.
Only they are written anew, so the cost of a load follows the delivery, not the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lootlake.functions import day_of, prefix_before, source_key
from lootlake.operators.dense_key import with_dense_key
from lootlake.plans.layers import Warehouse
from lootlake.plans.loads import RAW_UNLOCK_COLUMNS, with_unlock_month
from lootlake.session import stored
from lootlake.sources.incremental import BATCH_COLUMN, BatchStore, new_rows

#: Feed and id column of each dimension's members, its key table and its key.
MEMBERS = {
    "players": ("playerid", "player_keys", "player_key"),
    "games": ("gameid", "game_keys", "game_key"),
    "achievements": ("achievementid", "achievement_keys", "achievement_key"),
}
STAR_COLUMNS = ["delivery", "date_acquired", "console", *(key for _, _, key in MEMBERS.values())]


def add_members(wh: Warehouse, feed: str, delivered: DataFrame) -> DataFrame:
    """Give keys to the (source, id) of `delivered` that the key table lacks; returns the whole table.

    Ids compare as text after trimming spaces.  New keys follow the last one, in code-point order of `<id>-<source>`.
    """
    id_column, table, key = MEMBERS[feed]
    keys = wh.stored("gold", table)
    members = delivered.select(F.col("source").alias("console"), F.trim(id_column).alias("id")).where("id is not null").distinct()
    if not keys.exists():
        return keys.write(with_dense_key(members, [source_key("id", "console")], key))
    known = keys.read()
    new = members.join(known, ["console", "id"], "left_anti").transform(stored)
    if new.isEmpty():
        return known
    last = known.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    return keys.write(known.unionByName(with_dense_key(new, [source_key("id", "console")], key).withColumn(key, F.col(key) + last)))


def member_ids() -> dict[str, Column]:
    """The trimmed id of each member that an unlock names, by its key."""
    achievement = F.trim("achievementid")
    return {"player_key": F.trim("playerid"), "game_key": F.trim(prefix_before(achievement)), "achievement_key": achievement}


class StarLoads:
    """The unlock fact of a warehouse, loaded delivery by delivery."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.store = BatchStore(wh.spark, wh.path("gold", "fact_unlocks"))

    def load(self, delivery: int, feeds: dict[str, DataFrame]) -> bool:
        """Load delivery number `delivery`, with a frame for each of the four feeds; False if it is loaded already.

        Deliveries are numbered in the order of their arrival.  Rows that an earlier delivery had, identical in all raw
        columns, add nothing, so a delivery sent again under a new number changes no fact.  A load that stopped midway can be
        started again: its members keep their keys, and its facts count only once all are written.
        """
        if delivery <= self.store.last_committed():
            return False
        keys = {MEMBERS[feed][2]: add_members(self.wh, feed, feeds[feed]) for feed in MEMBERS}
        fresh = new_rows(with_unlock_month(feeds["unlocks"]), self.store, RAW_UNLOCK_COLUMNS, "month")
        facts = fresh.withColumn("delivery", F.lit(delivery))
        if (earlier := self._incomplete()) is not None:
            facts = facts.unionByName(earlier.select(*facts.columns))
        missing = F.lit(False)
        for key, member in member_ids().items():
            members = keys[key].select(F.col("console").alias("source"), F.col("id").alias("_id"), key)
            facts = facts.withColumn("_id", member).join(members, ["source", "_id"], "left").drop("_id")
            missing |= F.col(key).isNull() & member.isNotNull()
        return self.store.write(delivery, facts.withColumn("incomplete", missing), by="month")

    def _incomplete(self) -> DataFrame | None:
        """Facts that lack a member; each load writes all of them anew, so the last one's count."""
        rows = self.store.rows()
        return None if rows is None else rows.where(F.col("incomplete") & (F.col(BATCH_COLUMN) == self.store.last_committed()))

    def facts(self) -> DataFrame:
        """The fact: (delivery, date_acquired, console, player_key, game_key, achievement_key), a row for each different unlock row."""
        rows = self.store.rows()
        if rows is None:
            raise LookupError("no delivery has been loaded")
        current = ~F.col("incomplete") | (F.col(BATCH_COLUMN) == self.store.last_committed())
        return rows.where(current).select(
            "delivery", day_of("date_acquired").alias("date_acquired"), F.col("source").alias("console"), *STAR_COLUMNS[3:]
        )
