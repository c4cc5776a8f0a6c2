"""Feed ingest, table writes and the layer jobs on small CSV feeds written by the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from lootlake.plans import layers
from lootlake.plans.silver import clean_achievements, clean_games
from lootlake.sources.feeds import read_sources
from lootlake.sources.incremental import BatchStore, append_by_name
from lootlake.sources.tables import write_table
from lootlake.plans.loads import load_unlock_batch, loaded_unlocks, with_unlock_month


def write_csv(root: str, source: str, name: str, text: str) -> None:
    folder = os.path.join(root, source)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_sources_align_by_name_and_keep_lineage(spark, scratch):
    write_csv(scratch, "steam", "f.csv", "id,txt,extra\n10,a,x\n")
    write_csv(scratch, "xbox", "f.csv", "txt,id\nb,10\n")
    df = read_sources(spark, scratch, "f.csv", ["steam", "xbox"])
    rows = {(r.id, r.txt, r.extra, r.source_folder) for r in df.collect()}
    assert rows == {("10", "a", "x", "steam"), ("10", "b", None, "xbox")}
    files = {r.source_file.split("/")[-2] for r in df.collect()}
    assert files == {"steam", "xbox"}
    assert df.select(F.countDistinct("ingestion_timestamp")).first()[0] == 1


def test_missing_source_is_skipped_and_none_fails(spark, scratch):
    write_csv(scratch, "steam", "f.csv", "id\n1\n")
    assert read_sources(spark, scratch, "f.csv", ["steam", "xbox"]).count() == 1
    with pytest.raises(ValueError):
        read_sources(spark, scratch, "absent.csv", ["steam", "xbox"])


def test_quoted_commas_quotes_and_newlines_survive(spark, scratch):
    # Made-up feed text with a doubled quote, a comma and a line break in one cell.
    write_csv(scratch, "steam", "f.csv", 'id,txt\n1,"say ""hi"", then\nleave"\n2,plain\n')
    rows = sorted((r.id, r.txt) for r in read_sources(spark, scratch, "f.csv", ["steam"]).collect())
    assert rows == [("1", 'say "hi", then\nleave'), ("2", "plain")]


def test_overwrite_replaces_schema_and_append_matches_by_name(spark, scratch):
    name = "bronze.test_write"
    path = os.path.join(scratch, "t")
    write_table(spark.createDataFrame([(1, "a")], "id int, v string"), name, "overwrite", path)
    write_table(spark.createDataFrame([(2, "b", "c")], "id int, v string, w string"), name, "overwrite", path)
    assert spark.table(name).columns == ["id", "v", "w"]
    append_by_name(spark.createDataFrame([("z", "y", 3)], "w string, v string, id int"), name)
    append_by_name(spark.createDataFrame([(4,)], "id int"), name)
    rows = sorted(tuple(r) for r in spark.table(name).collect())
    assert rows == [(2, "b", "c"), (3, "y", "z"), (4, None, None)]
    with pytest.raises(ValueError):
        append_by_name(spark.createDataFrame([(5, "q")], "id int, extra string"), name)
    append_by_name(spark.createDataFrame([(5, "q")], "id int, extra string"), name, allow_new_columns=True)
    assert spark.table(name).where("id = 5").first().extra == "q"


def test_optional_columns_fill_and_required_ones_fail(spark):
    ach = spark.createDataFrame([("steam", "10_1", "10")], "source string, achievementid string, gameid string")
    row = clean_achievements(ach).first()
    assert (row.title, row.description) == ("N/A", "N/A")
    games = spark.createDataFrame([("steam", "10")], "source string, gameid string")
    with pytest.raises(ValueError, match="title"):
        clean_games(games)


def test_batch_loads_skip_loaded_rows_and_reloads(spark, scratch):
    rows = [("steam", "7", "10_1", "2024-01-01 10:00:00"), ("steam", None, "10_1", None)]
    batch0 = spark.createDataFrame(rows + rows, "source string, playerid string, achievementid string, date_acquired string")
    batch1 = spark.createDataFrame(
        rows + [("xbox", "8", "10_2", "2024-01-02")],
        "source string, playerid string, achievementid string, date_acquired string",
    )
    store = BatchStore(spark, os.path.join(scratch, "store"))
    assert load_unlock_batch(store, 0, batch0)
    assert load_unlock_batch(store, 1, batch1)
    assert not load_unlock_batch(store, 1, batch1)
    got = sorted((r.unique_achievementid, r.playerid) for r in loaded_unlocks(store).collect())
    assert got == [("10_1-steam", None), ("7_10_1-steam", 7), ("8_10_2-xbox", 8)]


def test_large_history_file_is_split_between_tasks(spark, scratch):
    rows = "".join(f"{k},10_1,2024-01-05\n" for k in range(60000))
    write_csv(scratch, "steam", "history.csv", "playerid,achievementid,date_acquired\n" + rows)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        history = layers.bronze_table(spark, scratch, layers.BRONZE_FEED_BY_TABLE["achievements_history"])
        assert history.select(F.spark_partition_id()).distinct().count() > 3
        assert history.count() == 60000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_layer_jobs_end_to_end_twice(spark, scratch):
    feeds = os.path.join(scratch, "feeds")
    write_csv(feeds, "steam", "games.csv",
              "gameid,title,release_date,developers,publishers,genres,supported_languages\n"
              "10,Alpha,2020-01-01,['Dev A'],['Pub A'],\"['Action', 'Indie']\",['English']\n")
    write_csv(feeds, "playstation", "games.csv",
              "gameid,title,platform,release_date,developers,publishers,genres,supported_languages\n"
              "10,Beta,PS5,unknown,['Dev B'],[],['Action'],\n")
    write_csv(feeds, "steam", "achievements.csv", "achievementid,gameid,title,description\n10_1,10,\"\"\"Win\"\"\",Do it\n")
    write_csv(feeds, "steam", "history.csv", "playerid,achievementid,date_acquired\n7,10_1,2024-01-05 10:00:00\n")
    write_csv(feeds, "steam", "players.csv", "playerid,country\n7,France\n")
    write_csv(feeds, "steam", "prices.csv", "gameid,usd,date_acquired\n10,9.99,2024-01-01\n")
    write_csv(feeds, "steam", "purchased_games.csv", "playerid,library\n7,\"[10, 11]\"\n")
    wh = layers.Warehouse(spark, location=os.path.join(scratch, "warehouse"), bronze="b1", silver="s1", gold="g1")
    first = {(r.layer, r.table_name): r.row_count for r in layers.warehouse_refresh(spark, feeds, wh).collect()}
    second = {(r.layer, r.table_name): r.row_count for r in layers.warehouse_refresh(spark, feeds, wh).collect()}
    assert first == second
    assert len(first) == 26
    assert first[("gold", "fact_achievement")] == 1
    fact = spark.table("g1.fact_achievement").first()
    assert fact.console == "steam" and fact.price_key is not None
    assert first[("gold", "dim_genres")] == 2
    assert spark.table("g1.dim_players").first().total_owned_games == 2


def test_refresh_after_a_stop_midway_gives_one_clean_run(spark, scratch):
    feeds = os.path.join(scratch, "feeds")
    write_csv(feeds, "steam", "games.csv",
              "gameid,title,release_date,developers,publishers,genres,supported_languages\n"
              "10,Alpha,2020-01-01,['Dev A'],['Pub A'],['Action'],['English']\n")
    write_csv(feeds, "steam", "achievements.csv", "achievementid,gameid,title,description\n10_1,10,Win,Do it\n")
    write_csv(feeds, "steam", "history.csv", "playerid,achievementid,date_acquired\n7,10_1,2024-01-05\n7,10_1,2024-01-05\n")
    write_csv(feeds, "steam", "players.csv", "playerid,country\n7,France\n")
    write_csv(feeds, "steam", "prices.csv", "gameid,usd,date_acquired\n10,9.99,2024-01-01\n")
    write_csv(feeds, "steam", "purchased_games.csv", "playerid,library\n7,[10]\n")
    wh = layers.Warehouse(spark, location=os.path.join(scratch, "warehouse"), bronze="b2", silver="s2", gold="g2")
    # A run that stopped after bronze, silver and two gold tables.
    layers.bronze_load(spark, feeds, wh)
    layers.silver_load(spark, wh)
    silver = {n: wh.table("silver", n) for n, _, _ in layers.SILVER_TABLES}
    from lootlake.plans import gold

    wh.write("gold", "dim_players", gold.dim_players(silver["players"], silver["purchased_games"]))
    wh.write("gold", "dim_prices", gold.dim_prices(silver["games_prices"]))
    counts = {(r.layer, r.table_name): r.row_count for r in layers.warehouse_refresh(spark, feeds, wh).collect()}
    assert counts[("bronze", "achievements_history")] == 2
    assert counts[("gold", "fact_achievement")] == 2
    assert spark.table("g2.dim_players").count() == 1
    assert spark.table("b2.achievements_history").count() == 2


def test_batch_store_replaces_a_partial_uncommitted_batch(spark, scratch):
    rows = spark.createDataFrame(
        [("steam", "7", "10_1", "2024-01-01")], "source string, playerid string, achievementid string, date_acquired string"
    )
    store = BatchStore(spark, os.path.join(scratch, "partial"))
    # A batch that wrote its rows but stopped before committing.
    partial = with_unlock_month(rows).withColumn("batch_id", F.lit(0))
    partial.write.partitionBy("batch_id", "month").parquet(store.data_path)
    assert store.rows() is None
    assert load_unlock_batch(store, 0, rows)
    assert loaded_unlocks(store).count() == 1
    assert not load_unlock_batch(store, 0, rows)
    assert loaded_unlocks(store).count() == 1


def test_stream_restart_from_checkpoint_matches_batch(spark, scratch):
    from lootlake.plans import activity
    from lootlake.streaming import jobs as streams

    schema = "source string, playerid string, achievementid string, date_acquired string"
    first = [("steam", "7", "10_1", "2024-01-05 10:00:00"), ("steam", "7", "10_1", "2024-01-05 10:00:00"),
             ("xbox", None, "3_1", "2024-01-06"), ("xbox", "4", "3_1", "2019-02-01"), ("xbox", "4", "3_2", "2099-01-01")]
    # The second delivery repeats three rows, one of them years old, and brings a row 60 days late.
    second = [("steam", "7", "10_1", "2024-01-05 10:00:00"), ("steam", "8", "10_2", "2023-11-06"),
              ("xbox", "4", "3_1", "2019-02-01"), ("xbox", "4", "3_2", "2099-01-01"),
              ("steam", "9", "10_2", "unknown")]
    source = os.path.join(scratch, "arrivals")
    store = os.path.join(scratch, "daily")
    ckpt = os.path.join(scratch, "ckpt")
    spark.createDataFrame(first, schema).coalesce(1).write.mode("append").parquet(source)
    stream_schema = spark.createDataFrame([], schema).schema
    streams.count_daily_unlocks(streams.file_stream(spark, source, stream_schema), store, ckpt)
    spark.createDataFrame(second, schema).coalesce(1).write.mode("append").parquet(source)
    streams.count_daily_unlocks(streams.file_stream(spark, source, stream_schema), store, ckpt)
    got = sorted(tuple(r) for r in streams.daily_unlocks(spark, store).collect())
    batch = activity.daily_unlocks_by_console(spark.createDataFrame(first + second, schema))
    assert got == sorted(tuple(r) for r in batch.select("console", "day", "unlocks", "players").collect())
    assert len(got) == 5
