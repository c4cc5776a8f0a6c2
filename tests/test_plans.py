"""Physical plans: no nested-loop or cartesian joins, no Python evaluation, no global window over data."""

from __future__ import annotations

import re

import pytest

from lootlake.plans import churn, reports, warehouse

QUERIES = {
    "prices": lambda spark, root: warehouse.FeedWarehouse(spark, root).prices,
    "dim_games": lambda spark, root: warehouse.FeedWarehouse(spark, root).dim_games,
    "bridge_game_genres": lambda spark, root: warehouse.FeedWarehouse(spark, root).bridge("genres"),
    "fact_achievement": lambda spark, root: warehouse.FeedWarehouse(spark, root).fact_achievement,
    "console_genre_summary": warehouse.console_genre_summary,
    "player_sessions": reports.player_sessions,
    "top_games_per_console": reports.top_games_per_console,
    "player_leaderboard": reports.player_leaderboard,
    "monthly_unlock_value": reports.monthly_unlock_value,
    "frequent_game_pairs": reports.frequent_game_pairs,
    "unlock_quarantine": reports.unlock_quarantine,
    "library_value": reports.library_value,
    "approx_top_achievements": reports.approx_top_achievements,
}


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_slow_path(spark, data_dir, name):
    plan = executed_plan(QUERIES[name](spark, f"{data_dir}/sf0.001"))
    for node in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert node not in plan, f"{name} plans {node}"
    # A window with no partition columns runs in one task.  The only one
    # allowed is the running sum over one count per key range.
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
        if "specifiedwindowframe" in spec.split(",")[0]:
            raise AssertionError(f"{name} has an unpartitioned window: {spec}")
    for m in re.finditer(r"Window \[.*?\], \[(.*?)\], \[(.*?)\]", plan):
        partition, order = m.group(1), m.group(2)
        if not partition.strip():
            assert order.startswith("_dk_range"), f"{name} has a global window ordered by {order}"


def test_scans_read_only_needed_columns(spark, data_dir):
    df = reports.current_price_catalog(spark, f"{data_dir}/sf0.001")
    plan = executed_plan(df)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("source" in s and "usd" in s for s in schemas)
    top = reports.top_games_per_console(spark, f"{data_dir}/sf0.001")
    for s in re.findall(r"ReadSchema: struct<([^>]*)>", executed_plan(top)):
        assert s.count(":") <= 4


def test_genre_summary_reads_each_unlock_once(spark, data_dir):
    final = executed_plan(warehouse.console_genre_summary(spark, f"{data_dir}/sf0.001")).split("== Initial Plan ==")[0]
    assert final.count("/unlocks.parquet") == 1


def test_hot_keys_of_the_fact_are_split(spark, data_dir):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.shuffle.partitions": "64",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        fact = warehouse.FeedWarehouse(spark, f"{data_dir}/sf0.1").fact_achievement
        execution = fact._jdf.queryExecution()
        execution.toRdd().count()  # runs this very plan, so that it shows what adaptive execution made of it
        plan = execution.executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert plan.count("SortMergeJoin(skew=true)") == 3  # games, achievements and players; prices are joined by day


def test_recommendations_broadcast_no_exploded_libraries(spark, data_dir):
    """Spark takes exploded lists for as small as the lists, so a broadcast right above an explode may be of any size."""
    lines = reports.game_recommendations(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString().splitlines()
    node = re.compile(r"^[ :]*(?:\+- )?(?:\*\(\d+\) )?")
    for k, line in enumerate(lines):
        if "BroadcastExchange" in line:
            below = next(text for text in lines[k + 1 :] if re.match(r"Exchange|Generate|FileScan", text[node.match(text).end() :]))
            assert "Generate explode" not in below


GROWING = {
    "game_price_index": reports.game_price_index,
    "genre_monthly_unlocks": reports.genre_monthly_unlocks,
    "fact_achievement_all_prices": warehouse.fact_achievement_all_prices,
    "console_genre_summary": warehouse.console_genre_summary,
    "churn_risk_scores": lambda spark, root: churn.player_histories(spark.read.parquet(f"{root}/unlocks.parquet")),
    **{name: getattr(reports, name) for name in ("unlock_streaks", "player_sessions", "player_game_progress", "library_value")},
}


@pytest.mark.parametrize("name", GROWING)
def test_growing_rows_are_dealt_to_all_partitions(spark, data_dir, name):
    assert "REPARTITION_BY_NUM" in GROWING[name](spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
