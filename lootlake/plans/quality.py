"""Data-quality reports on the raw feeds, and a quarantine for unusable unlock rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lootlake.functions import day_of, parse_id_list, whole_number
from lootlake.session import stored

# Key columns of each feed, as raw text.
FEED_KEYS = {
    "games": ["gameid"],
    "achievements": ["achievementid"],
    "unlocks": ["playerid", "achievementid"],
    "players": ["playerid"],
    "price_quotes": ["gameid", "date_acquired"],
    "libraries": ["playerid"],
}


def feed_quality(feed: str, df: DataFrame) -> DataFrame:
    """rows, distinct rows, rows lacking a key, distinct keys and keys with conflicting rows."""
    keys = FEED_KEYS[feed]
    cols = [c for c in df.columns if not c.startswith("_")]
    has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    totals = df.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(has_key, 0).otherwise(1)).cast("bigint").alias("null_keys"),
    )
    distinct = df.select(*cols).distinct()
    distinct_rows = distinct.groupBy("source").agg(F.count(F.lit(1)).alias("distinct_rows"))
    versions = distinct.where(has_key).groupBy("source", *keys).agg(F.count(F.lit(1)).alias("_versions"))
    key_stats = versions.groupBy("source").agg(
        F.count(F.lit(1)).alias("keys"),
        F.sum(F.when(F.col("_versions") >= 2, 1).otherwise(0)).cast("bigint").alias("conflicting_keys"),
    )
    return (
        totals.join(distinct_rows, "source")
        .join(key_stats, "source", "left")
        .select(
            F.lit(feed).alias("feed"),
            "source",
            "rows",
            "distinct_rows",
            "null_keys",
            F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"),
            F.coalesce("conflicting_keys", F.lit(0)).cast("bigint").alias("conflicting_keys"),
        )
    )


def feed_quality_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """`feed_quality` for every feed, as one table."""
    parts = [feed_quality(name, df) for name, df in feeds.items()]
    return reduce(DataFrame.unionByName, parts)


def schema_drift_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Non-null values of every column per feed and source; zero means the source lacks it."""
    parts = []
    for name, df in feeds.items():
        cols = [c for c in df.columns if c != "source" and not c.startswith("_")]
        counts = df.groupBy("source").agg(*[F.count(c).alias(c) for c in cols])
        long = counts.unpivot("source", cols, "column_name", "non_null")
        parts.append(
            long.select(
                F.lit(name).alias("feed"),
                "source",
                "column_name",
                F.col("non_null").cast("bigint"),
                (F.col("non_null") > 0).alias("present"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _check(name: str, refs: DataFrame, targets: DataFrame, keys: list[str]) -> DataFrame:
    """checked (non-null references) and orphans (matching nothing) per source."""
    matched = refs.join(
        targets.distinct().withColumn("_hit", F.lit(True)), keys, "left"
    )
    return matched.groupBy("source").agg(
        F.count(F.lit(1)).alias("checked"),
        F.sum(F.when(F.col("_hit").isNull(), 1).otherwise(0)).cast("bigint").alias("orphans"),
    ).select(F.lit(name).alias("check_name"), "source", "checked", "orphans")


def referential_integrity_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """References between feeds that point at nothing, per check and source.

    Ids are compared as whole numbers after trimming spaces (text that is not
    a number never matches), achievement ids exactly, always within a source.
    Repeated rows and repeated list items count each time.
    """
    games, players = feeds["games"], feeds["players"]
    achievements, unlocks = feeds["achievements"], feeds["unlocks"]
    prices, libraries = feeds["price_quotes"], feeds["libraries"]

    def numbers(df: DataFrame, column: str, alias: str) -> DataFrame:
        return df.select("source", whole_number(column).alias(alias)).where(F.col(alias).isNotNull())

    def refs(df: DataFrame, column: str, alias: str, numeric: bool = True) -> DataFrame:
        value = whole_number(column) if numeric else F.col(column)
        return df.where(F.col(column).isNotNull()).select("source", value.alias(alias))

    player_ids = numbers(players, "playerid", "_player")
    game_ids = numbers(games, "gameid", "_game")
    achievement_ids = achievements.where(F.col("achievementid").isNotNull()).select(
        "source", F.col("achievementid").alias("_ach")
    )
    items = libraries.select("source", F.explode(parse_id_list("library")).alias("_game"))
    checks = [
        _check("unlock_player", refs(unlocks, "playerid", "_player"), player_ids, ["source", "_player"]),
        _check("unlock_achievement", refs(unlocks, "achievementid", "_ach", False), achievement_ids, ["source", "_ach"]),
        _check("achievement_game", refs(achievements, "gameid", "_game"), game_ids, ["source", "_game"]),
        _check("price_game", refs(prices, "gameid", "_game"), game_ids, ["source", "_game"]),
        _check("library_player", refs(libraries, "playerid", "_player"), player_ids, ["source", "_player"]),
        _check("library_game", items, game_ids, ["source", "_game"]),
    ]
    return reduce(DataFrame.unionByName, checks)


QUARANTINE_REASONS = (
    "null_player",
    "bad_player",
    "bad_date",
    "unknown_achievement",
    "unknown_player",
    "duplicate",
)


def quarantine_unlocks(unlocks: DataFrame, achievements: DataFrame, players: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split unlock rows into (passing, failing); failing rows carry their first failing reason.

    Identical rows (NULLs equal) pass or fail together, except that only the first one can pass; the
    others are duplicates.  So each different row is checked once, with its number of copies.
    """
    raw = ["source", "playerid", "achievementid", "date_acquired"]
    known_ach = achievements.select("source", "achievementid", F.lit(True).alias("_known_ach")).distinct()
    known_players = (
        players.select("source", whole_number("playerid").alias("_p"), F.lit(True).alias("_known_player"))
        .where(F.col("_p").isNotNull())
        .distinct()
    )
    checked = (
        unlocks.groupBy(*raw)
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("_p", whole_number("playerid"))
        .join(known_ach, ["source", "achievementid"], "left")
        .join(known_players, ["source", "_p"], "left")
    )
    reason = (
        F.when(F.col("playerid").isNull(), "null_player")
        .when(F.col("_p").isNull(), "bad_player")
        .when(day_of("date_acquired").isNull(), "bad_date")
        .when(F.col("_known_ach").isNull(), "unknown_achievement")
        .when(F.col("_known_player").isNull(), "unknown_player")
    )
    # Both outputs come from one evaluation of the checks.
    tagged = stored(checked.select(*raw, "copies", reason.alias("reason")))
    passing = tagged.where(F.col("reason").isNull()).select(*raw)
    failing = tagged.withColumn("failed", F.col("copies") - F.when(F.col("reason").isNull(), 1).otherwise(0)).where("failed > 0")
    each = failing.withColumn("_copy", F.explode(F.sequence(F.lit(1), "failed")))
    return passing, each.select(*raw, F.coalesce("reason", F.lit("duplicate")).alias("reason"))
