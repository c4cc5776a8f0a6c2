"""Operators on hand-written rows: dense keys, validity ranges, point-in-time join, ranking."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from lootlake.operators.dense_key import with_dense_key
from lootlake.operators.history import as_of_join, latest_by_key
from lootlake.operators.ranking import top_n, top_ranked
from lootlake.plans.silver import clean_prices


def test_dense_key_orders_text_by_code_point(spark):
    df = spark.createDataFrame([("2-steam",), ("10-steam",)], "k string").repartition(2)
    rows = with_dense_key(df, ["k"], "key").orderBy("key").collect()
    assert [(r.k, r.key) for r in rows] == [("10-steam", 1), ("2-steam", 2)]


def test_dense_key_equals_global_row_number_across_ranges(spark):
    random.seed(3)
    data = [(random.choice(["a", "b", None]), random.randint(0, 50)) for _ in range(3000)]
    df = spark.createDataFrame(data, "s string, n int").repartition(7)
    # Small ranges force many range partitions.
    keyed = with_dense_key(df, [F.col("s").asc_nulls_first(), "n"], "key", ranges=23)
    got = sorted((r.key, r.s, r.n) for r in keyed.collect())
    assert [k for k, _, _ in got] == list(range(1, 3001))
    expected = sorted(data, key=lambda r: ((r[0] is not None), r[0] or "", r[1]))
    assert [(s, n) for _, s, n in got] == expected


def _quotes(spark, rows):
    return spark.createDataFrame(rows, "source string, gameid string, usd string, date_acquired string")


def test_validity_ranges_with_gaps_and_returns(spark):
    quotes = _quotes(
        spark,
        [
            ("steam", "1", "9.99", "2025-01-01"),
            ("steam", "1", "9.99", "2025-01-05"),
            ("steam", "1", None, "2025-01-08"),
            ("steam", "1", "4.99", "2025-01-10"),
            ("steam", "1", "9.99", "2025-01-20"),
        ],
    )
    got = [(r.price, r.start_date, r.end_date) for r in clean_prices(quotes).orderBy("start_date").collect()]
    d = dt.date
    assert got == [
        (Decimal("9.99"), d(2025, 1, 1), d(2025, 1, 9)),
        (Decimal("4.99"), d(2025, 1, 10), d(2025, 1, 19)),
        (Decimal("9.99"), d(2025, 1, 20), None),
    ]


def test_short_price_forms_are_one_range_and_same_day_keeps_highest(spark):
    quotes = _quotes(
        spark,
        [
            ("xbox", "2", "9.9", "2025-01-01"),
            ("xbox", "2", "9.90", "2025-01-02"),
            ("xbox", "3", "4.99", "2025-01-01"),
            ("xbox", "3", "9.99", "2025-01-01"),
            ("xbox", "4", "1.00", "2025-01-01 08:00:00"),
            ("xbox", "4", "2.00", "2025-01-01"),
        ],
    )
    got = {(r.gameid, r.price, r.end_date) for r in clean_prices(quotes).collect()}
    assert got == {(2, Decimal("9.90"), None), (3, Decimal("9.99"), None), (4, Decimal("1.00"), None)}


def test_as_of_join_keeps_every_event(spark):
    ranges = clean_prices(
        _quotes(
            spark,
            [
                ("steam", "1", "9.99", "2025-01-01"),
                ("steam", "1", "4.99", "2025-01-10"),
            ],
        )
    ).select("console", "gameid", "price", "start_date", "end_date")
    events = spark.createDataFrame(
        [("steam", 1, dt.date(2024, 12, 31)), ("steam", 1, dt.date(2025, 1, 9)), ("steam", 1, dt.date(2025, 1, 10)),
         ("steam", 1, None)],
        "console string, gameid bigint, day date",
    )
    got = sorted(
        ((r.day, r.price) for r in as_of_join(events, ranges, ["console", "gameid"], "day").collect()),
        key=lambda x: (x[0] is not None, x[0] or dt.date.min),
    )
    assert got == [
        (None, None),
        (dt.date(2024, 12, 31), None),
        (dt.date(2025, 1, 9), Decimal("9.99")),
        (dt.date(2025, 1, 10), Decimal("4.99")),
    ]


def test_latest_by_key_takes_last_delivered(spark):
    df = spark.createDataFrame(
        [("a", 1, "old"), ("a", 3, "new"), ("a", 2, "mid"), ("b", 1, None)], "k string, o int, v string"
    )
    got = {(r.k, r.v) for r in latest_by_key(df, ["k"], "o").collect()}
    assert got == {("a", "new"), ("b", None)}


def test_two_stage_ranking_matches_plain_window(spark):
    random.seed(5)
    data = [(random.choice("xyz"), i, random.randint(0, 30)) for i in range(2000)]
    df = spark.createDataFrame(data, "g string, id int, v int")
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), "id")
    plain = df.withColumn("r", F.row_number().over(w)).where("r <= 10")
    staged = top_n(df, ["g"], [F.col("v").desc(), F.col("id")], 10, "r")
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, staged.select("g", "id", "v", "r").collect()))
    wr = Window.partitionBy("g").orderBy(F.col("v").desc())
    plain_rank = df.withColumn("r", F.rank().over(wr)).where("r <= 25")
    staged_rank = top_ranked(df, ["g"], [F.col("v").desc()], 25, "r")
    assert sorted(map(tuple, plain_rank.collect())) == sorted(map(tuple, staged_rank.select("g", "id", "v", "r").collect()))
