"""Rows left out by a list of keys."""

from __future__ import annotations

import pytest

from lootlake.operators import exclusion
from lootlake.plans.privacy import player_digest, without_players


@pytest.mark.parametrize("slots", [1, exclusion.SLOTS])
def test_only_listed_keys_are_left_out_also_when_hashes_are_equal(spark, monkeypatch, slots):
    monkeypatch.setattr(exclusion, "SLOTS", slots)
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3), (None, 3)], "key string, n int")
    listed = spark.createDataFrame([("a",), ("a",), (None,), ("c",)], "k string")
    kept = exclusion.without_listed(rows, rows["key"], listed)
    assert sorted(r.n for r in kept.collect()) == [2, 3, 3] and kept.columns == ["key", "n"]


def test_rows_of_other_players_are_not_shuffled(spark, scratch):
    spark.range(1000).selectExpr("id AS playerid", "'steam' AS console").write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    erased = rows.where("playerid < 10").select(player_digest("playerid", "console").alias("player"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the list were long
    try:
        kept = without_players(rows, erased, "playerid", "console")
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin [_slot" in plan and "LeftAnti, BuildRight" in plan
        assert kept.count() == 990
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
