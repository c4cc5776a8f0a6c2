"""Unlock quarantine on hand-written rows: each different row is checked once, with its copies."""

from __future__ import annotations

from lootlake.plans.quality import quarantine_unlocks


def test_copies_are_duplicates_and_need_no_delivery_order(spark):
    good, undated, unknown = ("steam", "7", "10_1", "2024-01-05"), ("steam", "7", "10_1", None), ("steam", "8", "10_1", "2024-01-05")
    schema = "source string, playerid string, achievementid string, date_acquired string"
    unlocks = spark.createDataFrame([good, good, good, undated, undated, unknown], schema)
    achievements = spark.createDataFrame([("steam", "10_1")], "source string, achievementid string")
    players = spark.createDataFrame([("steam", "7")], "source string, playerid string")
    passing, failing = quarantine_unlocks(unlocks, achievements, players)
    assert [tuple(r) for r in passing.collect()] == [good]
    got = sorted((tuple(r) for r in failing.collect()), key=str)
    expected = [(*good, "duplicate")] * 2 + [(*undated, "bad_date")] * 2 + [(*unknown, "unknown_player")]
    assert got == sorted(expected, key=str)
