"""Reports against reference SQL on the sf0.01 tables and on the odd-rows tables."""

from __future__ import annotations

import pytest

from lootlake.plans import reports, reports_sql
from tests.compare import assert_same, duck

CASES = {
    "player_achievements": reports_sql.PLAYER_ACHIEVEMENTS,
    "monthly_active_players": reports_sql.MONTHLY_ACTIVE_PLAYERS,
    "daily_unlocks_by_console": reports_sql.DAILY_UNLOCKS_BY_CONSOLE,
    "top_games_per_console": reports_sql.TOP_GAMES_PER_CONSOLE,
    "player_leaderboard": reports_sql.PLAYER_LEADERBOARD,
    "achievement_rarity": reports_sql.ACHIEVEMENT_RARITY,
    "first_unlockers": reports_sql.FIRST_UNLOCKERS,
    "unlock_streaks": reports_sql.UNLOCK_STREAKS,
    "player_sessions": reports_sql.PLAYER_SESSIONS,
    "retention_cohorts": reports_sql.RETENTION_COHORTS,
    "player_churn": reports_sql.PLAYER_CHURN,
    "achievement_unlock_velocity": reports_sql.ACHIEVEMENT_UNLOCK_VELOCITY,
    "sale_response": reports_sql.SALE_RESPONSE,
    "price_at_unlock_distribution": reports_sql.PRICE_AT_UNLOCK_DISTRIBUTION,
    "next_game_flow": reports_sql.NEXT_GAME_FLOW,
    "game_completion": reports_sql.GAME_COMPLETION,
    "player_game_progress": reports_sql.PLAYER_GAME_PROGRESS,
    "country_activity": reports_sql.COUNTRY_ACTIVITY,
    "release_year_activity": reports_sql.RELEASE_YEAR_ACTIVITY,
    "genre_monthly_unlocks": reports_sql.GENRE_MONTHLY_UNLOCKS,
    "publisher_portfolio": reports_sql.PUBLISHER_PORTFOLIO,
    "monthly_unlock_value": reports_sql.MONTHLY_UNLOCK_VALUE,
    "language_coverage": reports_sql.LANGUAGE_COVERAGE,
    "cross_platform_titles": reports_sql.CROSS_PLATFORM_TITLES,
    "price_change_stats": reports_sql.PRICE_CHANGE_STATS,
    "sale_episodes": reports_sql.SALE_EPISODES,
    "game_price_index": reports_sql.GAME_PRICE_INDEX,
    "current_price_catalog": reports_sql.CURRENT_PRICE_CATALOG,
    "library_value": reports_sql.LIBRARY_VALUE,
    "library_size_histogram": reports_sql.LIBRARY_SIZE_HISTOGRAM,
    "owned_never_played": reports_sql.OWNED_NEVER_PLAYED,
    "unlocks_without_ownership": reports_sql.UNLOCKS_WITHOUT_OWNERSHIP,
    "frequent_game_pairs": reports_sql.FREQUENT_GAME_PAIRS,
    "ownership_rules": reports_sql.OWNERSHIP_RULES,
    "feed_quality_report": reports_sql.FEED_QUALITY_REPORT,
    "schema_drift_report": reports_sql.SCHEMA_DRIFT_REPORT,
    "referential_integrity_report": reports_sql.REFERENTIAL_INTEGRITY_REPORT,
    "unlock_quarantine": reports_sql.UNLOCK_QUARANTINE,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    df = getattr(reports, name)(spark, root)
    assert_same(df, duck(root), CASES[name])
