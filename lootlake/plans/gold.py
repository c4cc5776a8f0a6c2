"""Gold layer: a star schema over the silver tables.

Dimensions get dense surrogate keys (1..N in a documented order) from
`with_dense_key`, which never funnels a relation through one task.  Keyed
relations are computed once per build and reused, so bridges, the flat view
and the fact always agree with the dimensions they point at.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lootlake.functions import prefix_before, whole_number
from lootlake.operators.dense_key import with_dense_key
from lootlake.operators.history import as_of_join
from lootlake.operators.spread import spread


@dataclass(frozen=True)
class ValueDimension:
    """A value dimension and bridge built from one array column of the games."""

    array_column: str
    table: str
    value: str
    key: str
    bridge: str


VALUE_DIMENSIONS = (
    ValueDimension("publishers", "dim_publishers", "publisher_name", "publishers_key", "bridge_game_publishers"),
    ValueDimension("genres", "dim_genres", "genre", "genres_key", "bridge_game_genres"),
    ValueDimension("developers", "dim_developers", "developer_name", "developers_key", "bridge_game_developers"),
    ValueDimension(
        "supported_languages",
        "dim_supported_languages",
        "language",
        "languages_key",
        "bridge_game_supported_languages",
    ),
)
VALUE_DIMENSION_BY_COLUMN = {d.array_column: d for d in VALUE_DIMENSIONS}

GAME_COLUMNS = ["game_key", "gameid", "title", "console", "platform", "release_date"]
FACT_COLUMNS = ["fact_key", "date_acquired", "console", "game_key", "player_key", "price_key", "achievement_key"]
#: Of one game, in one task, when each unlock is paired with all price ranges.
UNLOCKS_IN_SLICE = 100_000


def key_games(silver_games: DataFrame) -> DataFrame:
    """Silver game rows with `game_key`, in unique_gameid, title, release date, lists order."""
    order = [
        F.col("unique_gameid"),
        F.col("title"),
        F.col("release_date").asc_nulls_first(),
        *[F.col(c).cast("string") for c in ("developers", "publishers", "genres", "supported_languages")],
    ]
    return with_dense_key(silver_games, order, "game_key")


def value_dimension(silver_games: DataFrame, dim: ValueDimension) -> DataFrame:
    """Each distinct element of one array column once, keyed in value order."""
    values = silver_games.select(F.explode(dim.array_column).alias(dim.value)).distinct()
    return with_dense_key(values, [dim.value], dim.key).select(dim.value, dim.key)


def bridge(keyed_games: DataFrame, values: DataFrame, dim: ValueDimension) -> DataFrame:
    """(game_key, value key) pairs; a value listed twice in one game row counts once."""
    pairs = keyed_games.select(
        "game_key", F.explode(F.array_distinct(dim.array_column)).alias(dim.value)
    )
    return pairs.join(values, dim.value).select("game_key", dim.key)


def games_flat(keyed_games: DataFrame) -> DataFrame:
    """One row per game and combination of distinct publisher, developer, genre and language.

    Generated from the arrays of each row, with no joins; an empty attribute
    gives one NULL.  Equal to dim_games left-joined through each bridge.
    """
    flat = dim_games_with_arrays(keyed_games)
    for column, value in (
        ("publishers", "publisher_name"),
        ("developers", "developer_name"),
        ("genres", "genre"),
        ("supported_languages", "language"),
    ):
        flat = flat.withColumn(value, F.explode_outer(F.array_distinct(column))).drop(column)
    return flat


def dim_games_with_arrays(keyed_games: DataFrame) -> DataFrame:
    """dim_games columns plus the four attribute arrays of each game row."""
    return keyed_games.select(
        "game_key",
        whole_number("gameid").alias("gameid"),
        "title",
        F.col("platform").alias("console"),
        F.col("subplatform").alias("platform"),
        "release_date",
        *[d.array_column for d in VALUE_DIMENSIONS],
    )


def dim_games(keyed_games: DataFrame) -> DataFrame:
    """Game dimension: `console` is the source folder, `platform` the sub-platform."""
    return dim_games_with_arrays(keyed_games).select(*GAME_COLUMNS)


def player_rows(silver_players: DataFrame, silver_libraries: DataFrame) -> DataFrame:
    """Players left-joined to their library rows (k matching rows give k rows), before keys."""
    owned = silver_libraries.select("unique_playerid", "no_purchased_games")
    return silver_players.join(owned, "unique_playerid", "left").select(
        "unique_playerid",
        whole_number("playerid").alias("playerid"),
        "nickname",
        "country",
        "console",
        F.coalesce("no_purchased_games", F.lit(0)).cast("int").alias("total_owned_games"),
    )


def dim_players(silver_players: DataFrame, silver_libraries: DataFrame) -> DataFrame:
    """Players left-joined to their library rows, with the number of owned games."""
    rows = player_rows(silver_players, silver_libraries)
    keyed = with_dense_key(
        rows, ["unique_playerid", "nickname", "country", "total_owned_games"], "player_key"
    )
    return keyed.select("player_key", "playerid", "nickname", "country", "console", "total_owned_games")


def dim_prices(silver_prices: DataFrame) -> DataFrame:
    """One row per price validity range, keyed in (unique_gameid, start_date) order."""
    keyed = with_dense_key(silver_prices, ["unique_gameid", "start_date"], "price_key")
    return keyed.select("price_key", "gameid", "console", "price", "currency", "start_date", "end_date")


def dim_achievement(silver_achievements: DataFrame) -> DataFrame:
    """Cleaned achievements keyed by unique_achievementid, title, description, gameid."""
    keyed = with_dense_key(
        silver_achievements,
        ["unique_achievementid", "title", "description", "gameid"],
        "achievement_key",
    )
    return keyed.select("achievement_key", "achievementid", "console", "title", "description")


def number_unlocks(silver_unlocks: DataFrame) -> DataFrame:
    """Unlocks with `fact_key`, numbered by date, console, player and achievement."""
    order = [
        F.col("date_acquired").asc_nulls_first(),
        F.col("console"),
        F.col("playerid").asc_nulls_first(),
        F.col("achievementid"),
    ]
    events = silver_unlocks.select("date_acquired", "console", "playerid", "achievementid")
    return with_dense_key(events, order, "fact_key")


def fact_rows(
    silver_unlocks: DataFrame,
    players: DataFrame,
    games: DataFrame,
    achievements: DataFrame,
    prices: DataFrame,
    price_match: str = "in_force",
) -> DataFrame:
    """Unlock fact with its keys, plus `playerid` and `price` for reports built on it.

    Each unlock inner-matches dim_players, dim_games and dim_achievement within
    its console (several matches fan out, a missing one drops the unlock).  With
    `price_match="in_force"` the price range in force on the unlock day is
    attached (NULL if none); with `"all"` the unlock pairs with every range of
    its game regardless of dates and is dropped when the game has none.
    """
    events = number_unlocks(silver_unlocks).withColumn(
        "gameid", whole_number(prefix_before("achievementid"))
    )
    # Joins in a row have different keys, so each reads freshly shuffled rows and adaptive
    # execution can split a hot game, achievement or player in any of them.
    matched = (
        events.join(games.select("console", "gameid", "game_key"), ["console", "gameid"])
        .join(achievements.select("console", "achievementid", "achievement_key"), ["console", "achievementid"])
        .join(players.select("console", "playerid", "player_key"), ["console", "playerid"])
    )
    ranges = prices.select("console", "gameid", "price_key", "price", "start_date", "end_date")
    if price_match == "in_force":
        # The range is looked up once for each day of a game, not for each unlock.  The days come from the unlocks as they
        # were before they were numbered, since reading checkpointed rows costs far more than reading three stored columns.
        game_day = ["console", "gameid", "date_acquired"]
        days = silver_unlocks.select("console", whole_number(prefix_before("achievementid")).alias("gameid"), "date_acquired").distinct()
        in_force = as_of_join(days, ranges, game_day[:2], game_day[2], how="inner")
        priced = matched.join(in_force, game_day, "left")
    elif price_match == "all":
        # Each unlock becomes as many rows as its game has ranges, so much-played games are cut into slices.
        played = events.groupBy("console", "gameid").agg(F.count(F.lit(1)).alias("_n"))
        slices = played.select("console", "gameid", F.ceil(F.col("_n") / UNLOCKS_IN_SLICE).alias("_slices"))
        slice_key = ["console", "gameid", "_slice"]
        cut = matched.join(slices, ["console", "gameid"]).withColumn("_slice", F.col("fact_key") % F.col("_slices"))
        copies = ranges.join(slices, ["console", "gameid"]).withColumn("_slice", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)))
        priced = spread(cut, *slice_key).join(copies.drop("_slices"), slice_key)
    else:
        raise ValueError(f"unknown price_match {price_match!r}")
    return priced.select(*FACT_COLUMNS, "playerid", "price")


def fact_achievement(fact: DataFrame) -> DataFrame:
    """The stored fact columns of `fact_rows`."""
    return fact.select(*FACT_COLUMNS)


def console_genre_summary(fact: DataFrame, genre_bridge: DataFrame, genres: DataFrame) -> DataFrame:
    """Unlocks, distinct players and total in-force price per console and genre.

    The fact is first reduced to one row per (console, game, player), with a
    map-side partial aggregate, so the join to the bridge and the hot games it
    holds move far fewer rows than the fact has.
    """
    per_player = fact.groupBy("console", "game_key", "playerid").agg(
        F.count(F.lit(1)).alias("unlocks"), F.sum("price").alias("price")
    )
    tagged = per_player.join(genre_bridge, "game_key").join(genres, "genres_key")
    return tagged.groupBy("console", "genre").agg(
        F.sum("unlocks").cast("bigint").alias("unlocks"),
        F.count_distinct("playerid").alias("players"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(22,2)").alias("total_price"),
    )


def console_genre_summary_from_silver(
    silver_unlocks: DataFrame,
    players: DataFrame,
    silver_games: DataFrame,
    silver_achievements: DataFrame,
    silver_prices: DataFrame,
) -> DataFrame:
    """The same report as `console_genre_summary`, computed without surrogate keys.

    The fact has one row per unlock and combination of matching player, game
    and achievement rows (and in-force price ranges), so each unlock is
    weighted by the number of matching rows of each dimension instead of
    being fanned out.  Unlocks are read once and reduced to one row per
    player and game before they meet the genres; no key numbering or
    checkpoint is needed.  `players` are the player rows of `player_rows`.
    """
    events = silver_unlocks.select(
        "console",
        "playerid",
        "achievementid",
        F.col("date_acquired").alias("day"),
        whole_number(prefix_before("achievementid")).alias("gameid"),
    )
    ranges = silver_prices.select("console", "gameid", "price", "start_date", "end_date")
    n_players = players.groupBy("console", "playerid").agg(F.count(F.lit(1)).alias("_np"))
    n_achievements = silver_achievements.groupBy("console", "achievementid").agg(F.count(F.lit(1)).alias("_na"))
    weight = F.col("_np") * F.col("_na")
    # The price comes first: the joins after it shuffle again, which lets a hot game be split here.
    matched = as_of_join(events, ranges, ["console", "gameid"], "day").join(n_achievements, ["console", "achievementid"])
    per_player = (
        spread(matched.select("console", "gameid", "playerid", "price", "_na"), "console", "playerid")
        .join(n_players, ["console", "playerid"])
        .groupBy("console", "gameid", "playerid")
        .agg(F.sum(weight).alias("unlocks"), F.sum(weight * F.coalesce("price", F.lit(0))).alias("price"))
    )
    genre_rows = (
        silver_games.select(
            F.col("platform").alias("console"),
            whole_number("gameid").alias("gameid"),
            F.explode(F.array_distinct("genres")).alias("genre"),
        )
        .groupBy("console", "gameid", "genre")
        .agg(F.count(F.lit(1)).alias("_r"))
    )
    tagged = spread(per_player.join(genre_rows, ["console", "gameid"]), "console", "genre", "playerid")
    return tagged.groupBy("console", "genre").agg(
        F.sum(F.col("unlocks") * F.col("_r")).cast("bigint").alias("unlocks"),
        F.count_distinct("playerid").alias("players"),
        F.sum(F.col("price") * F.col("_r")).cast("decimal(22,2)").alias("total_price"),
    )


def dim_date(silver_unlocks: DataFrame, silver_prices: DataFrame) -> DataFrame:
    """Calendar dimension: one row per day between the first and last day seen.

    Days come from unlock days and price range starts and ends.  `date_key` is
    yyyymmdd.
    """
    days = (
        silver_unlocks.select(F.col("date_acquired").alias("d"))
        .unionByName(silver_prices.select(F.col("start_date").alias("d")))
        .unionByName(silver_prices.select(F.col("end_date").alias("d")))
    )
    span = days.agg(F.min("d").alias("first"), F.max("d").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("date"))
    return calendar.select(
        (F.year("date") * 10000 + F.month("date") * 100 + F.dayofmonth("date")).cast("int").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.quarter("date").alias("quarter"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day_of_month"),
        F.dayofweek("date").alias("day_of_week"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"),
    )


def games_flat_by_joins(games: DataFrame, bridges: dict[str, DataFrame], values: dict[str, DataFrame]) -> DataFrame:
    """games_flat from stored relations: dim_games left-joined through each bridge to its values.

    `bridges` and `values` are keyed by array column name (publishers, developers,
    genres, supported_languages).  Gives the same rows as `games_flat`; useful
    when only the stored gold tables are at hand.
    """
    flat = games
    for column in ("publishers", "developers", "genres", "supported_languages"):
        dim = VALUE_DIMENSION_BY_COLUMN[column]
        named = bridges[column].join(values[column], dim.key).select("game_key", dim.value)
        flat = flat.join(named, "game_key", "left")
    return flat.select(*GAME_COLUMNS, "publisher_name", "developer_name", "genre", "language")


def games_flat_query(names: dict[str, str]) -> str:
    """games_flat as SQL text over stored tables: dim_games left-joined through each bridge to its values.

    `names` gives the catalog name of dim_games and of each bridge and value dimension.  Gives the same
    rows as `games_flat`.
    """
    columns = [f"g.{c}" for c in GAME_COLUMNS]
    joins = []
    for column in ("publishers", "developers", "genres", "supported_languages"):
        dim = VALUE_DIMENSION_BY_COLUMN[column]
        named = f"SELECT game_key, {dim.value} FROM {names[dim.bridge]} JOIN {names[dim.table]} USING ({dim.key})"
        joins.append(f"LEFT JOIN ({named}) AS {column} ON g.game_key = {column}.game_key")
        columns.append(f"{column}.{dim.value}")
    return f"SELECT {', '.join(columns)} FROM {names['dim_games']} AS g {' '.join(joins)}"
