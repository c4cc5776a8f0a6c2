"""Reports as functions of (session, folder of feed tables).

Each reads the feed tables it needs from `<root>/<feed>.parquet` and returns
the report as a DataFrame; see the modules they call for what is computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lootlake.plans import activity, catalog, churn, ownership, quality, silver
from lootlake.session import checkpoint_dir
from lootlake.sources.feeds import read_table

FEEDS = ("games", "achievements", "unlocks", "players", "price_quotes", "libraries")


def _t(spark: SparkSession, root: str, name: str, ordered: bool = False) -> DataFrame:
    return read_table(spark, root, name, ordered)


def _ranges(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_prices(_t(spark, root, "price_quotes"))


def _current(spark: SparkSession, root: str) -> DataFrame:
    return ownership.current_libraries(_t(spark, root, "libraries", ordered=True))


# Unlock activity


def player_achievements(spark: SparkSession, root: str) -> DataFrame:
    return activity.player_achievements(_t(spark, root, "unlocks"))


def monthly_active_players(spark: SparkSession, root: str) -> DataFrame:
    return activity.monthly_active_players(_t(spark, root, "unlocks"))


def daily_unlocks_by_console(spark: SparkSession, root: str) -> DataFrame:
    return activity.daily_unlocks_by_console(_t(spark, root, "unlocks"))


def top_games_per_console(spark: SparkSession, root: str) -> DataFrame:
    return activity.top_games_per_console(_t(spark, root, "unlocks"))


def player_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return activity.player_leaderboard(_t(spark, root, "unlocks"))


def achievement_rarity(spark: SparkSession, root: str) -> DataFrame:
    achievements = silver.clean_achievements(_t(spark, root, "achievements"))
    return activity.achievement_rarity(_t(spark, root, "unlocks"), achievements)


def first_unlockers(spark: SparkSession, root: str) -> DataFrame:
    return activity.first_unlockers(_t(spark, root, "unlocks"))


def unlock_streaks(spark: SparkSession, root: str) -> DataFrame:
    return activity.unlock_streaks(_t(spark, root, "unlocks"))


def player_sessions(spark: SparkSession, root: str) -> DataFrame:
    return activity.player_sessions(_t(spark, root, "unlocks"))


def retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return activity.retention_cohorts(_t(spark, root, "unlocks"))


def churn_risk_scores(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_dir(spark)
    return churn.churn_risk_scores(_t(spark, root, "unlocks"))


def achievement_unlock_velocity(spark: SparkSession, root: str) -> DataFrame:
    return activity.achievement_unlock_velocity(_t(spark, root, "unlocks"))


def sale_response(spark: SparkSession, root: str) -> DataFrame:
    return activity.sale_response(_t(spark, root, "unlocks"), catalog.sale_episodes(_ranges(spark, root)))


def player_churn(spark: SparkSession, root: str) -> DataFrame:
    return activity.player_churn(_t(spark, root, "unlocks"))


def game_completion(spark: SparkSession, root: str) -> DataFrame:
    achievements = silver.clean_achievements(_t(spark, root, "achievements"))
    return activity.game_completion(_t(spark, root, "unlocks"), achievements)


def player_game_progress(spark: SparkSession, root: str) -> DataFrame:
    achievements = silver.clean_achievements(_t(spark, root, "achievements"))
    return activity.player_game_progress(_t(spark, root, "unlocks"), achievements)


def country_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity.country_activity(_t(spark, root, "unlocks"), _t(spark, root, "players", ordered=True))


def release_year_activity(spark: SparkSession, root: str) -> DataFrame:
    return activity.release_year_activity(_t(spark, root, "unlocks"), _t(spark, root, "games", ordered=True))


def genre_monthly_unlocks(spark: SparkSession, root: str) -> DataFrame:
    games = silver.clean_games(_t(spark, root, "games"))
    return activity.genre_monthly_unlocks(_t(spark, root, "unlocks"), games)


def publisher_portfolio(spark: SparkSession, root: str) -> DataFrame:
    games = silver.clean_games(_t(spark, root, "games"))
    return activity.publisher_portfolio(_t(spark, root, "unlocks"), games)


def monthly_unlock_value(spark: SparkSession, root: str) -> DataFrame:
    return activity.monthly_unlock_value(_t(spark, root, "unlocks"), _ranges(spark, root))


def price_at_unlock_distribution(spark: SparkSession, root: str) -> DataFrame:
    return activity.price_at_unlock_distribution(_t(spark, root, "unlocks"), _ranges(spark, root))


def next_game_flow(spark: SparkSession, root: str) -> DataFrame:
    return activity.next_game_flow(_t(spark, root, "unlocks"))


def approx_players_per_game(spark: SparkSession, root: str) -> DataFrame:
    return activity.approx_players_per_game(_t(spark, root, "unlocks"))


def approx_top_achievements(spark: SparkSession, root: str) -> DataFrame:
    return activity.approx_top_achievements(_t(spark, root, "unlocks"))


# Catalogue and prices


def language_coverage(spark: SparkSession, root: str) -> DataFrame:
    return catalog.language_coverage(silver.clean_games(_t(spark, root, "games")))


def cross_platform_titles(spark: SparkSession, root: str) -> DataFrame:
    return catalog.cross_platform_titles(silver.clean_games(_t(spark, root, "games")))


def price_change_stats(spark: SparkSession, root: str) -> DataFrame:
    return catalog.price_change_stats(_ranges(spark, root))


def sale_episodes(spark: SparkSession, root: str) -> DataFrame:
    return catalog.sale_episodes(_ranges(spark, root))


def game_price_index(spark: SparkSession, root: str) -> DataFrame:
    return catalog.game_price_index(_ranges(spark, root))


def current_price_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog.current_price_catalog(_ranges(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    games = silver.clean_games(_t(spark, root, "games"))
    return catalog.approx_price_quantiles(games, _ranges(spark, root))


# Ownership


def library_value(spark: SparkSession, root: str) -> DataFrame:
    prices = catalog.current_price_catalog(_ranges(spark, root))
    return ownership.library_value(_current(spark, root), prices)


def library_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    return ownership.library_size_histogram(_current(spark, root))


def owned_never_played(spark: SparkSession, root: str) -> DataFrame:
    return ownership.owned_never_played(_current(spark, root), _t(spark, root, "unlocks"))


def unlocks_without_ownership(spark: SparkSession, root: str) -> DataFrame:
    return ownership.unlocks_without_ownership(_current(spark, root), _t(spark, root, "unlocks"))


def frequent_game_pairs(spark: SparkSession, root: str) -> DataFrame:
    return ownership.frequent_game_pairs(_current(spark, root))


def ownership_rules(spark: SparkSession, root: str) -> DataFrame:
    return ownership.ownership_rules(_current(spark, root))


def game_coownership_rank(spark: SparkSession, root: str) -> DataFrame:
    return ownership.game_coownership_rank(_current(spark, root))


def game_recommendations(spark: SparkSession, root: str) -> DataFrame:
    current = ownership.current_libraries(_t(spark, root, "active_libraries", ordered=True))
    return ownership.game_recommendations(current, _t(spark, root, "unlocks"))


def player_segments(spark: SparkSession, root: str) -> DataFrame:
    return ownership.player_segments(_t(spark, root, "unlocks"), _t(spark, root, "libraries", ordered=True))


# Data quality


def _feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: _t(spark, root, name) for name in FEEDS}


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.feed_quality_report(_feeds(spark, root))


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.schema_drift_report(_feeds(spark, root))


def referential_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.referential_integrity_report(_feeds(spark, root))


def unlock_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write passing unlocks to `silver.unlocks_clean` and failing ones to `silver.unlocks_quarantine`."""
    passing, failing = quality.quarantine_unlocks(
        _t(spark, root, "unlocks"), _t(spark, root, "achievements"), _t(spark, root, "players")
    )
    from lootlake.plans.layers import Warehouse

    wh = Warehouse(spark)
    wh.write("silver", "unlocks_clean", passing)
    return wh.write("silver", "unlocks_quarantine", failing)


def studio_components(spark: SparkSession, root: str) -> DataFrame:
    return catalog.studio_components(silver.clean_games(_t(spark, root, "games")))
