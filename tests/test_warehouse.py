"""Silver and gold relations against reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from lootlake.plans import warehouse, warehouse_sql
from tests.compare import assert_same, duck

CASES = {
    "silver_games": warehouse_sql.SILVER_GAMES,
    "silver_games_strip_lists": warehouse_sql.SILVER_GAMES_STRIP_LISTS,
    "games_current_version": warehouse_sql.GAMES_CURRENT_VERSION,
    "silver_achievements": warehouse_sql.SILVER_ACHIEVEMENTS,
    "achievements_any_suffix": warehouse_sql.ACHIEVEMENTS_ANY_SUFFIX,
    "silver_prices": warehouse_sql.SILVER_PRICES,
    "silver_players": warehouse_sql.SILVER_PLAYERS,
    "silver_libraries": warehouse_sql.SILVER_LIBRARIES,
    "silver_unlocks": warehouse_sql.SILVER_UNLOCKS,
    "dim_games": warehouse_sql.DIM_GAMES,
    "dim_players": warehouse_sql.DIM_PLAYERS,
    "dim_prices": warehouse_sql.DIM_PRICES,
    "dim_achievement": warehouse_sql.DIM_ACHIEVEMENT,
    "dim_genres": warehouse_sql.DIM_GENRES,
    "dim_publishers": warehouse_sql.DIM_PUBLISHERS,
    "dim_developers": warehouse_sql.DIM_DEVELOPERS,
    "dim_languages": warehouse_sql.DIM_LANGUAGES,
    "bridge_game_genres": warehouse_sql.BRIDGE_GAME_GENRES,
    "bridge_game_publishers": warehouse_sql.BRIDGE_GAME_PUBLISHERS,
    "bridge_game_developers": warehouse_sql.BRIDGE_GAME_DEVELOPERS,
    "bridge_game_languages": warehouse_sql.BRIDGE_GAME_LANGUAGES,
    "games_flat": warehouse_sql.GAMES_FLAT,
    "fact_achievement": warehouse_sql.FACT_ACHIEVEMENT,
    "fact_achievement_all_prices": warehouse_sql.FACT_ACHIEVEMENT_ALL_PRICES,
    "console_genre_summary": warehouse_sql.CONSOLE_GENRE_SUMMARY,
    "dim_date": warehouse_sql.DIM_DATE,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_relation_matches_reference_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    df = getattr(warehouse, name)(spark, root)
    assert_same(df, duck(root), CASES[name])


def test_genre_summary_from_star_equals_direct_plan(spark, data_dir):
    from tests.compare import rows_of_spark

    w = warehouse.FeedWarehouse(spark, f"{data_dir}/odd")
    cols = ["console", "genre", "unlocks", "players", "total_price"]
    assert rows_of_spark(w.console_genre_summary, cols) == rows_of_spark(w.console_genre_summary_from_star, cols)


def test_flat_view_equals_bridge_chain_join(spark, data_dir):
    from lootlake.plans import gold
    from tests.compare import rows_of_spark

    w = warehouse.FeedWarehouse(spark, f"{data_dir}/odd")
    columns = ("publishers", "developers", "genres", "supported_languages")
    joined = gold.games_flat_by_joins(
        w.dim_games, {c: w.bridge(c) for c in columns}, {c: w.value_dimension(c) for c in columns}
    )
    cols = joined.columns
    assert rows_of_spark(joined, cols) == rows_of_spark(w.games_flat, cols)


@pytest.mark.parametrize(
    "name,table",
    [
        ("silver_games", "silver.games_titles"),
        ("games_current_version", "silver.games_current"),
        ("dim_languages", "gold.dim_supported_languages"),
        ("bridge_game_genres", "gold.bridge_game_genres"),
        ("games_flat", "gold.games_flat"),
        ("fact_achievement", "gold.fact_achievement"),
    ],
)
def test_relation_is_stored_by_name(spark, data_dir, name, table):
    returned = getattr(warehouse, name)(spark, f"{data_dir}/sf0.001")
    stored = spark.table(table)
    assert stored.columns == returned.columns
    assert stored.count() == returned.count() > 0
