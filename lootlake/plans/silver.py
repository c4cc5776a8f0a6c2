"""Silver layer: clean and type each feed.

Every function takes a feed as delivered (all columns text, plus the column
naming its source folder) and returns the cleaned table.  All but the price
history are row-local projections and filters, which Spark fuses into the
scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lootlake.functions import (
    MISSING,
    conform_columns,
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
from lootlake.operators.history import latest_by_key, validity_ranges

LIST_COLUMNS = ("developers", "publishers", "genres", "supported_languages")
# Achievement ids are `<gameid>_<n>`; the wider pattern also keeps word
# suffixes such as `_WIN` or `_PLATINUM`.
NUMERIC_ACHIEVEMENT_ID = r"^[0-9]+_[0-9]+\z"
ANY_SUFFIX_ACHIEVEMENT_ID = r"^[0-9]+_[A-Za-z0-9]+\z"
CURRENCY = "USD"

# Required and optional columns of each feed.  A missing optional column is
# read as NULL; a missing required one stops the job with its name.
FEED_COLUMNS = {
    "games": (["gameid", "title", "release_date"], ["platform", *LIST_COLUMNS]),
    "achievements": (["achievementid", "gameid"], ["title", "description", "rarity"]),
    "unlocks": (["playerid", "achievementid", "date_acquired"], []),
    "players": (["playerid"], ["nickname", "country"]),
    "prices": (["gameid", "usd", "date_acquired"], []),
    "libraries": (["playerid", "library"], []),
}


def _conform(df: DataFrame, feed: str) -> DataFrame:
    required, optional = FEED_COLUMNS[feed]
    return conform_columns(df, required, optional, feed)


def clean_games(
    games: DataFrame,
    source: str = "source",
    parse_list: Callable[[Column | str], Column] = parse_quoted_list,
) -> DataFrame:
    """Titled games with typed release date and the four list literals as arrays.

    `platform` becomes the source folder and the feed's own platform becomes
    `subplatform`, kept only when it starts with `PS`.  A NULL list becomes
    `[N/A]`.  `parse_list` picks the list parser (quote-aware by default).
    """
    games = _conform(games, "games")
    return games.where(F.col("title").isNotNull()).select(
        source_key("gameid", source).alias("unique_gameid"),
        F.col("gameid"),
        F.col("title"),
        F.col(source).alias("platform"),
        recode_prefix("platform", "PS").alias("subplatform"),
        day_of("release_date").alias("release_date"),
        *[parse_list(c).alias(c) for c in LIST_COLUMNS],
    )


def clean_games_lossy(games: DataFrame, source: str = "source") -> DataFrame:
    """`clean_games` with the lossy list parser (delete brackets, quotes, spaces; split)."""
    return clean_games(games, source, parse_list_lossy)


def current_games(games: DataFrame, order: str = "_order", source: str = "source") -> DataFrame:
    """The last delivered row per (source, gameid), then cleaned as `clean_games`.

    Corrections and repeats are superseded by the later row; if that row has no
    title the game is dropped (an older titled row does not come back).
    """
    latest = latest_by_key(games, [source, "gameid"], order).drop(order)
    return clean_games(latest, source)


def clean_achievements(
    achievements: DataFrame, source: str = "source", id_pattern: str = NUMERIC_ACHIEVEMENT_ID
) -> DataFrame:
    """Well-formed achievements of known games, with stray quotes stripped.

    Kept: ids matching `id_pattern` whose gameid is present.  Title and
    description lose one leading and one trailing double quote and outer
    spaces; a NULL becomes `N/A`.  `rarity` is dropped.
    """
    achievements = _conform(achievements, "achievements")
    return achievements.where(
        F.col("achievementid").rlike(id_pattern) & F.col("gameid").isNotNull()
    ).select(
        source_key("achievementid", source).alias("unique_achievementid"),
        F.col("achievementid"),
        F.col("gameid"),
        F.coalesce(strip_outer_quotes("title"), F.lit(MISSING)).alias("title"),
        F.coalesce(strip_outer_quotes("description"), F.lit(MISSING)).alias("description"),
        F.col(source).alias("console"),
    )


def clean_players(players: DataFrame, source: str = "source") -> DataFrame:
    """Players with NULL nickname and country filled with `N/A`, then spaces trimmed."""
    players = _conform(players, "players")
    return players.select(
        source_key("playerid", source).alias("unique_playerid"),
        F.col("playerid"),
        fill_then_trim("nickname").alias("nickname"),
        fill_then_trim("country").alias("country"),
        F.col(source).alias("console"),
    )


def clean_libraries(libraries: DataFrame, source: str = "source") -> DataFrame:
    """Owned-game lists parsed to arrays of ids, with their element count."""
    libraries = _conform(libraries, "libraries")
    lib = parse_id_list("library")
    return libraries.select(
        source_key("playerid", source).alias("unique_playerid"),
        F.col("playerid"),
        lib.alias("library"),
        F.when(lib.isNotNull(), F.size(lib)).cast("int").alias("no_purchased_games"),
        F.col(source).alias("console"),
    )


def clean_unlocks(unlocks: DataFrame, source: str = "source") -> DataFrame:
    """Typed unlock history: numeric player id, unlock day and a player-qualified key."""
    unlocks = _conform(unlocks, "unlocks")
    return unlocks.select(
        event_key("playerid", "achievementid", source).alias("unique_achievementid"),
        whole_number("playerid").alias("playerid"),
        F.col("achievementid"),
        day_of("date_acquired").alias("date_acquired"),
        F.col(source).alias("console"),
    )


def price_observations(quotes: DataFrame, source: str = "source") -> DataFrame:
    """Typed price quotes (console, gameid text, price, day, time of day); unusable ones dropped."""
    quotes = _conform(quotes, "prices")
    day = day_of("date_acquired")
    return quotes.select(
        F.col(source).alias("console"),
        F.col("gameid"),
        plain_decimal("usd").alias("price"),
        day.alias("day"),
        F.coalesce(wall_clock_time("date_acquired"), day.cast("timestamp_ntz")).alias("_at"),
    ).where(F.col("price").isNotNull() & F.col("day").isNotNull())


def clean_prices(quotes: DataFrame, source: str = "source") -> DataFrame:
    """Price validity ranges per game and console (a type-2 history).

    One quote per game and day (latest time, then highest price); each change
    of price starts a range that ends the day before the next change.
    """
    ranges = validity_ranges(
        price_observations(quotes, source), ["console", "gameid"], "day", "price", tiebreak=["_at"]
    )
    return price_ranges_columns(ranges)


def price_ranges_columns(ranges: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Final columns of the price history from (console, gameid text, price, start, end)."""
    return ranges.select(
        *keep,
        source_key("gameid", "console").alias("unique_gameid"),
        whole_number("gameid").alias("gameid"),
        F.col("console"),
        F.col("price").cast("decimal(12,2)").alias("price"),
        F.lit(CURRENCY).alias("currency"),
        F.col("start_date"),
        F.col("end_date"),
    )
