"""Rows that a store of batches doesn't have yet."""

from __future__ import annotations

import os

from lootlake.plans.loads import RAW_UNLOCK_COLUMNS, load_unlock_batch, with_unlock_month
from lootlake.sources.incremental import SLICES, BatchStore, new_rows


def test_one_shuffle_finds_repeats_in_the_batch_and_in_the_store(spark, scratch):
    old, new = ("steam", None, "10_1", "2024-01-05"), ("steam", "8", "10_1", "2024-01-05")
    schema = "source string, playerid string, achievementid string, date_acquired string"
    store = BatchStore(spark, os.path.join(scratch, "store"))
    load_unlock_batch(store, 0, spark.createDataFrame([old], schema))
    fresh = new_rows(with_unlock_month(spark.createDataFrame([old, new, new], schema)), store, RAW_UNLOCK_COLUMNS, "month")
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert [tuple(r) for r in fresh.collect()] == [(*new, "2024-01")]


def test_a_month_gets_no_file_for_each_task(spark, scratch):
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        day = spark.range(2000).selectExpr("'steam' AS source", "string(id) AS playerid", "'10_1' AS achievementid", "'2024-01-05' AS date_acquired")
        day.write.parquet(os.path.join(scratch, "day"))
        load_unlock_batch(BatchStore(spark, os.path.join(scratch, "store")), 0, spark.read.parquet(os.path.join(scratch, "day")))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    files = [f for f in os.listdir(os.path.join(scratch, "store/data/batch_id=0/month=2024-01")) if f.endswith(".parquet")]
    assert 1 <= len(files) <= SLICES


def test_a_prepared_batch_is_invisible_until_it_is_committed(spark, scratch):
    store = BatchStore(spark, os.path.join(scratch, "prepared"))
    rows = spark.createDataFrame([("a", "2024-01"), ("b", "2024-02")], "v string, month string")
    for _ in range(2):  # the second time is a retry after a stop
        assert sorted(map(tuple, store.prepare(0, rows, by="month").collect())) == [("a", "2024-01"), ("b", "2024-02")]
        assert store.rows() is None
    store.commit(0)
    assert store.rows().count() == 2
    assert store.prepare(1, rows.limit(0), by="month").count() == 0
