"""Column functions on small hand-written rows, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from lootlake.functions import (
    day_of,
    event_key,
    fill_then_trim,
    parse_id_list,
    parse_list_lossy,
    parse_quoted_list,
    plain_decimal,
    recode_prefix,
    source_key,
    strip_outer_quotes,
    wall_clock_time,
    whole_number,
)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_day_of_accepts_a_valid_day_prefix_only(spark):
    got = one_column(
        spark,
        ["2024-03-05 10:11:12", "2024-03-05T10:11:12Z", "2024-03-05", "unknown", "Coming soon", "2024-02-30", None, " 2024-03-05"],
        day_of,
    )
    d = dt.date(2024, 3, 5)
    assert got == [d, d, d, None, None, None, None, None]


def test_wall_clock_time_reads_three_spellings(spark):
    got = one_column(
        spark,
        ["2024-03-05 10:11:12", "2024-03-05T10:11:12Z", "2024-03-05", "2024-03-05 25:00:00", "unknown", None],
        wall_clock_time,
    )
    t = dt.datetime(2024, 3, 5, 10, 11, 12)
    assert got == [t, t, dt.datetime(2024, 3, 5), None, None, None]


def test_plain_decimal_equates_short_forms_and_rejects_signs(spark):
    got = one_column(spark, ["19.99", "9.9", "9.90", "10", "$9.99", "", "N/A", None], plain_decimal)
    assert got == [Decimal("19.99"), Decimal("9.90"), Decimal("9.90"), Decimal("10.00"), None, None, None, None]


def test_whole_number_trims_spaces_only(spark):
    got = one_column(spark, ["7", " 76561198000015018 ", "deleted_user", "1.5", "", None, "\t7"], whole_number)
    assert got == [7, 76561198000015018, None, None, None, None, None]


def test_strip_outer_quotes_each_end_once(spark):
    got = one_column(spark, ['"Win"', '"Win', '""Win""', ' "Win"', "Win ", None, ""], strip_outer_quotes)
    assert got == ["Win", "Win", '"Win"', '"Win', "Win", None, ""]


def test_fill_then_trim_keeps_blank_as_empty(spark):
    got = one_column(spark, [None, "   ", " France ", " x ", ""], fill_then_trim)
    assert got == ["N/A", "", "France", " x ", ""]


def test_recode_prefix_is_case_sensitive(spark):
    got = one_column(spark, ["PS5", "ps5", "Other", None, "PS Vita"], lambda c: recode_prefix(c, "PS"))
    assert got == ["PS5", "N/A", "N/A", "N/A", "PS Vita"]


def test_quoted_list_keeps_items_intact(spark):
    got = one_column(
        spark,
        ["['Blue Sky', 'Acme, Inc.']", '["Bob\'s Shop"]', "['a', None]", "[]", None, "['x', 'x']", "['Été']"],
        parse_quoted_list,
    )
    assert got == [["Blue Sky", "Acme, Inc."], ["Bob's Shop"], ["a"], [], ["N/A"], ["x", "x"], ["Été"]]


def test_lossy_list_splits_inside_items(spark):
    got = one_column(spark, ["['Blue Sky', 'Acme, Inc.']", "['a', None]", "[]", None], parse_list_lossy)
    assert got == [["BlueSky", "Acme", "Inc."], ["a", "None"], [], ["N/A"]]


def test_id_list_drops_malformed_items(spark):
    got = one_column(spark, ["[10, 20, 30]", "[10, x, 30]", "[10,,30]", "[]", "[ ]", None, "[4411, 4411]"], parse_id_list)
    assert got == [[10, 20, 30], [10, 30], [10, 30], [], [], None, [4411, 4411]]


def test_keys(spark):
    df = spark.createDataFrame(
        [("10", "steam", "7", "10_1"), ("10", "xbox", None, "10_1"), (None, "steam", "7", "10_2")],
        "id string, source string, player string, ach string",
    )
    rows = df.select(source_key("id", "source"), event_key("player", "ach", "source")).collect()
    assert [tuple(r) for r in rows] == [
        ("10-steam", "7_10_1-steam"),
        ("10-xbox", "10_1-xbox"),
        ("steam", "7_10_2-steam"),
    ]
