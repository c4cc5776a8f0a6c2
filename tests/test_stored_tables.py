"""Table versions, star loads, views, erasure and damaged feed records on small tables; all rows are made up for the tests."""

from __future__ import annotations

import os
import threading

import pytest
from lootlake.plans import layers, privacy, star_loads
from lootlake.sources.feeds import read_sources, rejected_records
from lootlake.sources.tables import publish_view
from lootlake.sources.versions import VersionedTable

FEEDS = {
    "games.csv": "gameid,title,release_date,developers,publishers,genres,supported_languages\n"
    "10,Alpha,2020-01-01,['Dev A'],\"['Pub A', 'Pub B']\",['Action'],['English']\n",
    "achievements.csv": "achievementid,gameid,title,description\n10_1,10,Win,Do it\n",
    "history.csv": "playerid,achievementid,date_acquired\n7,10_1,2024-01-05\n 07,10_1,2024-01-06\n8,10_1,2024-01-07\n",
    "players.csv": "playerid,country\n7,France\n8,Chad\n",
    "prices.csv": "gameid,usd,date_acquired\n10,9.99,2024-01-01\n",
    "purchased_games.csv": "playerid,library\n7,[10]\n",
}


def write_feeds(root: str, sources=("steam",), **changed: str) -> str:
    for source in sources:
        os.makedirs(os.path.join(root, source), exist_ok=True)
        for name, text in (FEEDS | changed).items():
            with open(os.path.join(root, source, name), "w", encoding="utf-8") as file:
                file.write(text)
    return root


def test_a_reader_keeps_its_version_while_a_table_is_rewritten(spark, scratch):
    table = VersionedTable(spark, "bronze.versions", os.path.join(scratch, "t"))
    with pytest.raises(LookupError, match="bronze.versions"):
        table.read()
    first = table.write(spark.range(3).toDF("a"))
    begun = spark.table("bronze.versions")
    old = table.history()[-1]
    table.write(table.read().selectExpr("a + 1 AS a", "'x' AS b").where("a > 1"))  # reads the table that it replaces
    assert begun.count() == first.count() == 3
    assert {tuple(r) for r in spark.table("bronze.versions").collect()} == {(2, "x"), (3, "x")}
    assert VersionedTable(spark, "bronze.other", table.base).read().count() == 2  # as a session that doesn't know the table
    assert table.changes(old, old) == (0, 0)
    assert table.restore(old).count() == spark.table("bronze.versions").count() == 3
    assert len(table.history()) == 3 and table.remove_old() == []
    assert table.read().count() == 3 and len([f for f in os.listdir(table.base) if f.startswith("v-")]) == 1


def test_a_new_schema_lies_where_its_tables_do(spark, scratch):
    VersionedTable(spark, "placed.numbers", os.path.join(scratch, "placed", "numbers")).write(spark.range(1))
    assert spark.catalog.getDatabase("placed").locationUri.endswith(os.path.join(scratch, "placed"))


def test_versions_of_an_earlier_run_are_not_removed(spark, scratch):
    table = VersionedTable(spark, "bronze.kept", os.path.join(scratch, "t"))
    spark.range(1).write.parquet(f"{table.base}/v-earlier")
    table.write(spark.range(2))
    assert [os.path.basename(f) for f in table.remove_old()] == ["v-earlier"]
    assert os.path.exists(f"{table.base}/v-earlier")


def test_an_unfinished_version_does_not_count(spark, scratch):
    table = VersionedTable(spark, "bronze.stopped", os.path.join(scratch, "t"))
    table.write(spark.range(2))
    with pytest.raises(Exception):
        table.write(spark.range(5).selectExpr("raise_error('stopped') AS id"))
    assert table.read().count() == spark.table("bronze.stopped").count() == 2


def test_view_follows_its_tables_in_another_session(spark, scratch):
    feeds = write_feeds(os.path.join(scratch, "feeds"))
    wh = layers.Warehouse(spark, os.path.join(scratch, "wh"), "v_bronze", "v_silver", "v_gold")
    layers.warehouse_refresh(spark, feeds, wh)
    stored = sorted(map(tuple, wh.table("gold", "games_flat").collect()))
    view = layers.publish_games_flat(spark, wh)
    assert layers.publish_games_flat(spark, wh) == view  # replaces itself
    assert sorted(map(tuple, spark.table(view).collect())) == stored and len(stored) == 2
    more = FEEDS["games.csv"] + "11,Beta,unknown,[],[],[],[]\n"
    write_feeds(feeds, **{"games.csv": more})
    layers.bronze_load(spark, feeds, wh)
    layers.silver_load(spark, wh)
    wh.write("gold", "dim_games", wh.table("gold", "dim_games").limit(0))
    assert spark.newSession().table(view).count() == 0
    publish_view(spark, view, "SELECT 1 AS one")
    layers.gold_load(spark, wh)  # stores games_flat as a table again
    assert spark.table(view).count() == 3


def unlocks(spark, rows):
    return spark.createDataFrame(rows, "source string, playerid string, achievementid string, date_acquired string")


def test_star_loads_keep_keys_and_complete_earlier_facts(spark, scratch):
    wh = layers.Warehouse(spark, os.path.join(scratch, "wh"), gold="star_gold")
    of = lambda column, *ids: spark.createDataFrame([(s, i) for s, i in ids], f"source string, {column} string")
    first = {
        "players": of("playerid", ("steam", "9"), ("steam", " 9 "), ("xbox", "9"), ("steam", "10")),
        "games": of("gameid", ("steam", "5")),
        "achievements": of("achievementid", ("steam", "5_1")),
        "unlocks": unlocks(spark, [("steam", "9", "5_1", "2024-01-01"), ("steam", "9", "5_1", "2024-01-01"), ("steam", "2", "5_1", None), ("steam", None, "6_1", "x")]),
    }
    second = {
        "players": of("playerid", ("steam", "2"), ("steam", "9"), ("steam", "1")),
        "games": of("gameid", ("steam", "6")),
        "achievements": of("achievementid"),
        "unlocks": unlocks(spark, [("steam", "9", "5_1", "2024-01-01"), ("steam", " 9", "5_1", "2024-01-01")]),
    }
    star = star_loads.StarLoads(wh)
    assert star.load(1, first)
    keys = {(r["console"], r["id"]): r["player_key"] for r in wh.table("gold", "player_keys").collect()}
    assert keys == {("steam", "10"): 1, ("steam", "9"): 2, ("xbox", "9"): 3}
    facts = lambda: sorted(((r[0], str(r[1]), *r[2:]) for r in star.facts().collect()), key=str)
    assert facts() == [(1, "2024-01-01", "steam", 2, 1, 1), (1, "None", "steam", None, 1, 1), (1, "None", "steam", None, None, None)]
    assert star.load(2, second) and not star.load(2, second)
    expected = [(1, "2024-01-01", "steam", 2, 1, 1), (1, "None", "steam", 5, 1, 1), (1, "None", "steam", None, 2, None), (2, "2024-01-01", "steam", 2, 1, 1)]
    assert facts() == sorted(expected, key=str)
    assert star.load(3, second) and facts() == sorted(expected, key=str)  # sent again under a new number
    now = {(r["console"], r["id"]): r["player_key"] for r in wh.table("gold", "player_keys").collect()}
    assert now == keys | {("steam", "1"): 4, ("steam", "2"): 5}


def test_star_load_restarts_after_a_stop(spark, scratch):
    """The members were stored, but not the facts."""
    wh = layers.Warehouse(spark, os.path.join(scratch, "wh"), gold="restart_gold")
    players = spark.createDataFrame([("steam", "1"), ("steam", "2")], "source string, playerid string")
    before = star_loads.add_members(wh, "players", players).collect()
    feeds = {
        "players": players,
        "games": spark.createDataFrame([("steam", "5")], "source string, gameid string"),
        "achievements": spark.createDataFrame([("steam", "5_1")], "source string, achievementid string"),
        "unlocks": unlocks(spark, [("steam", "2", "5_1", "2024-01-01")]),
    }
    star = star_loads.StarLoads(wh)
    assert star.load(1, feeds) and star.facts().first()["player_key"] == 2
    assert sorted(before) == sorted(wh.table("gold", "player_keys").collect())


def test_erased_players_stay_away_and_leave_no_file(spark, scratch):
    feeds = write_feeds(os.path.join(scratch, "feeds"))
    wh = layers.Warehouse(spark, os.path.join(scratch, "wh"), "e_bronze", "e_silver", "e_gold")
    layers.warehouse_refresh(spark, feeds, wh)
    kept = wh.table("gold", "fact_achievement").where("date_acquired = '2024-01-07'").collect()
    asked = spark.createDataFrame([("steam", "7"), ("xbox", "8"), ("steam", None)], "console string, playerid string")
    report = {(r["layer"], r["table_name"]): tuple(r)[2:] for r in privacy.erase_players(wh, asked).collect()}
    assert len(report) == 8
    assert report["silver", "achievements_history"] == (3, 2, 1) and report["gold", "fact_achievement"] == (3, 2, 1)
    assert report["bronze", "players"] == report["gold", "dim_players"] == (2, 1, 1)
    assert wh.table("gold", "fact_achievement").collect() == kept
    again = privacy.erase_players(wh, asked).collect()
    assert {r["removed"] for r in again} == {0}
    for folder, _, files in os.walk(wh.location):
        if files and "playerid" in (rows := spark.read.parquet(folder) if any(f.endswith(".parquet") for f in files) else spark.range(0)).columns:
            assert rows.where("trim(playerid) IN ('7', '07')").count() == 0, folder
    layers.warehouse_refresh(spark, feeds, wh)
    assert wh.counts["bronze", "players"] == wh.counts["gold", "dim_players"] == wh.counts["gold", "fact_achievement"] == 1


@pytest.mark.parametrize("multiline", [True, False])
def test_damaged_records_are_set_aside(spark, scratch, multiline):
    text = 'id,txt,n\n1,a,2\n2,b\n3,"c, ""d""",4,5\n4,"x,y",\n,,\n5,"",, \n6\n'
    for source in ("steam", "xbox"):
        os.makedirs(os.path.join(scratch, source))
        with open(os.path.join(scratch, source, "f.csv"), "w", encoding="utf-8") as file:
            file.write(text)
    rejected = rejected_records(spark, scratch, "f.csv", multiline=multiline)
    rows = [("too_few", ["2", "b"]), ("too_few", ["6"]), ("too_many", ["3", 'c, "d"', "4", "5"]), ("too_many", ["5", None, None, " "])]
    assert sorted((tuple(r) for r in rejected.collect()), key=str) == sorted(((s, "f.csv", *r) for s in ("steam", "xbox") for r in rows), key=str)
    sound = read_sources(spark, scratch, "f.csv", multiline=multiline, sound_only=True)
    assert sound.count() == 6 and sound.select("source_folder").distinct().count() == 2
    assert {(r["id"], r["txt"], r["n"]) for r in sound.collect()} == {("1", "a", "2"), ("4", "x,y", None), (None, None, None)}


def test_tables_of_a_layer_are_written_at_the_same_time(spark, scratch):
    class Meeting(layers.Warehouse):
        """Each write waits until all six have begun."""

        begun = threading.Barrier(6)

        def write(self, layer, table, df):
            self.begun.wait(timeout=60)
            return super().write(layer, table, df)

    wh = Meeting(spark, os.path.join(scratch, "lake"), "met_bronze", "met_silver", "met_gold")
    counts = {r.table_name: r.row_count for r in layers.bronze_load(spark, write_feeds(scratch), wh).collect()}
    assert counts == {table: wh.table("bronze", table).count() for table in layers.BRONZE_FEED_BY_TABLE}
    assert len(layers.silver_load(spark, wh).collect()) == 6
