"""Player activity reports over the unlock history.

All reports start from `typed_unlocks`: the raw unlock rows typed as in the
silver layer (numeric player id, unlock day, wall-clock time, numeric game id
taken from the achievement id).  Reports that count "rows identical in all raw
columns once" drop exact repeats first; that is a hash aggregate over the
whole row, so a hot player or achievement spreads over many tasks.

Aggregations rely on Spark's partial (map-side) aggregation; windows are only
used over groups whose size is bounded by the calendar (days or hours of one
player), never over all rows of a player or an achievement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lootlake.functions import day_of, prefix_before, whole_number
from lootlake.functions.parse import parse_timestamp_text, timestamp_text
from lootlake.operators.history import as_of_join, latest_by_key
from lootlake.operators.ranking import top_n, top_ranked
from lootlake.operators.spread import spread

RAW_UNLOCK_COLUMNS = ["source", "playerid", "achievementid", "date_acquired"]
SESSION_GAP_SECONDS = 30 * 60


def typed_unlocks(unlocks: DataFrame, distinct_rows: bool = False) -> DataFrame:
    """console, playerid, achievementid, game (prefix text), gameid, day, at.

    With `distinct_rows`, rows identical in all raw columns count once.
    """
    rows = unlocks.dropDuplicates(RAW_UNLOCK_COLUMNS) if distinct_rows else unlocks
    # Two projections: the rewritten time text is computed once per row.
    staged = rows.select(
        F.col("source").alias("console"),
        whole_number("playerid").alias("playerid"),
        F.col("achievementid"),
        prefix_before("achievementid").alias("game"),
        day_of("date_acquired").alias("day"),
        timestamp_text("date_acquired").alias("_time_text"),
    )
    return staged.select(
        "console",
        "playerid",
        "achievementid",
        "game",
        whole_number("game").alias("gameid"),
        "day",
        parse_timestamp_text("_time_text").alias("at"),
    )


def player_achievements(unlocks: DataFrame) -> DataFrame:
    """One row per player and achievement: first day, reports and distinct days."""
    t = typed_unlocks(unlocks).where(F.col("playerid").isNotNull())
    return t.groupBy("console", "playerid", "achievementid").agg(
        F.min("day").alias("first_date"),
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("day").alias("distinct_dates"),
    )


def monthly_active_players(unlocks: DataFrame) -> DataFrame:
    """Active players, distinct unlocks and first-time players per console and month."""
    t = (
        typed_unlocks(unlocks, distinct_rows=True)
        .where(F.col("playerid").isNotNull() & F.col("day").isNotNull())
        .withColumn("month", F.trunc("day", "month"))
    )
    per_player_month = t.groupBy("console", "playerid", "month").agg(F.count(F.lit(1)).alias("n"))
    first = per_player_month.groupBy("console", "playerid").agg(F.min("month").alias("month"))
    new_players = first.groupBy("console", "month").agg(F.count(F.lit(1)).alias("new_players"))
    active = per_player_month.groupBy("console", "month").agg(
        F.count(F.lit(1)).alias("active_players"), F.sum("n").alias("unlocks")
    )
    return active.join(new_players, ["console", "month"], "left").select(
        "console",
        "month",
        "active_players",
        F.col("unlocks").cast("bigint"),
        F.coalesce("new_players", F.lit(0)).cast("bigint").alias("new_players"),
    )


def daily_unlocks_by_console(unlocks: DataFrame) -> DataFrame:
    """Distinct unlock rows and distinct players per console and day."""
    t = typed_unlocks(unlocks, distinct_rows=True).where(F.col("day").isNotNull())
    return t.groupBy("console", "day").agg(
        F.count(F.lit(1)).alias("unlocks"), F.count_distinct("playerid").alias("players")
    )


def top_games_per_console(unlocks: DataFrame, n: int = 10) -> DataFrame:
    """The `n` games per console with most distinct players (then unlocks, then lower id)."""
    t = typed_unlocks(unlocks, distinct_rows=True).where(
        F.col("playerid").isNotNull() & F.col("gameid").isNotNull()
    )
    per_game = t.groupBy("console", "gameid").agg(
        F.count_distinct("playerid").alias("players"), F.count(F.lit(1)).alias("unlocks")
    )
    order = [F.col("players").desc(), F.col("unlocks").desc(), F.col("gameid").asc()]
    return top_n(per_game, ["console"], order, n).select("console", "rank", "gameid", "players", "unlocks")


def player_leaderboard(unlocks: DataFrame, n: int = 100) -> DataFrame:
    """Players with the most distinct achievements per console; ties at the cut kept."""
    t = typed_unlocks(unlocks).where(F.col("playerid").isNotNull())
    per_player = t.groupBy("console", "playerid").agg(
        F.count_distinct("achievementid").alias("achievements")
    )
    return top_ranked(per_player, ["console"], [F.col("achievements").desc()], n).select(
        "console", "playerid", "achievements", "rank"
    )


def achievement_rarity(unlocks: DataFrame, achievements: DataFrame) -> DataFrame:
    """Share of a game's active players who unlocked each listed achievement.

    `achievements` is the cleaned achievements table (console, achievementid).
    """
    t = typed_unlocks(unlocks).where(F.col("playerid").isNotNull())
    pairs = t.select("console", "game", "achievementid", "playerid").distinct()
    game_players = pairs.groupBy("console", "game").agg(
        F.count_distinct("playerid").alias("game_players")
    )
    unlocked = pairs.groupBy("console", "achievementid").agg(F.count(F.lit(1)).alias("unlocked_by"))
    listed = (
        achievements.select("console", "achievementid")
        .distinct()
        .withColumn("game", prefix_before("achievementid"))
    )
    out = listed.join(unlocked, ["console", "achievementid"], "left").join(
        game_players, ["console", "game"], "left"
    )
    unlocked_by = F.coalesce("unlocked_by", F.lit(0)).cast("bigint")
    game_n = F.coalesce("game_players", F.lit(0)).cast("bigint")
    return out.select(
        "console",
        "achievementid",
        unlocked_by.alias("unlocked_by"),
        game_n.alias("game_players"),
        F.when(game_n > 0, unlocked_by / game_n).otherwise(F.lit(0.0)).alias("share"),
    )


def first_unlockers(unlocks: DataFrame) -> DataFrame:
    """Earliest unlock time of each achievement and who got it first."""
    t = typed_unlocks(unlocks).where(F.col("playerid").isNotNull() & F.col("at").isNotNull())
    per_player = t.groupBy("console", "achievementid", "playerid").agg(F.min("at").alias("first_at"))
    first = per_player.groupBy("console", "achievementid").agg(
        F.min("first_at").alias("first_time"), F.count(F.lit(1)).alias("total_players")
    )
    at_first = (
        per_player.join(first, ["console", "achievementid"])
        .where(F.col("first_at") == F.col("first_time"))
        .groupBy("console", "achievementid")
        .agg(F.count(F.lit(1)).alias("first_players"), F.min("playerid").alias("first_playerid"))
    )
    return first.join(at_first, ["console", "achievementid"]).select(
        "console", "achievementid", "first_time", "first_players", "first_playerid", "total_players"
    )


def unlock_streaks(unlocks: DataFrame) -> DataFrame:
    """Longest run of consecutive active days per player, with its first day."""
    t = typed_unlocks(unlocks).where(F.col("playerid").isNotNull() & F.col("day").isNotNull())
    days = spread(t.select("console", "playerid", "day").distinct(), "console", "playerid")
    # At most one row per calendar day of one player in each window partition.
    w = Window.partitionBy("console", "playerid").orderBy("day")
    islands = days.withColumn("_island", F.date_sub("day", F.row_number().over(w)))
    runs = islands.groupBy("console", "playerid", "_island").agg(
        F.count(F.lit(1)).alias("length"), F.min("day").alias("start")
    )
    best = F.min_by("start", F.struct(F.negative("length"), F.col("start")))
    return runs.groupBy("console", "playerid").agg(
        F.sum("length").cast("bigint").alias("active_days"),
        F.max("length").cast("int").alias("longest_streak"),
        best.alias("streak_start"),
    )


def player_sessions(unlocks: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per player: a new one starts after more than `gap_seconds` without an unlock.

    Unlocks are ordered inside (player, hour) slices, so a very active player
    is spread over many tasks.  One window pass over the slices finds the gaps
    inside each hour; a per-hour summary (one row per active hour of a player,
    so bounded by the calendar) links each hour to the one before it and
    carries the start of a session that runs on across hours.  The summary
    is joined back on the slice key, which the events are already
    partitioned by.
    """
    t = typed_unlocks(unlocks, distinct_rows=True).where(
        F.col("playerid").isNotNull() & F.col("at").isNotNull()
    )
    player = ["console", "playerid"]
    t = spread(t.select(*player, "achievementid", "at", F.date_trunc("hour", "at").alias("_hour")), *player, "_hour")
    gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")
    slice_ = Window.partitionBy(*player, "_hour")
    in_hour = slice_.orderBy("at")
    whole_hour = slice_.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    prev = F.lag("at").over(in_hour)
    events = t.withColumn("_inner_start", prev.isNotNull() & (F.col("at") > prev + gap))
    inner_start_at = F.when(F.col("_inner_start"), F.col("at"))
    events = events.withColumns(
        {
            "_run_start": F.max(inner_start_at).over(so_far),
            "_hour_first": F.min("at").over(whole_hour),
            "_hour_last": F.max("at").over(whole_hour),
            "_hour_inner_start": F.max(inner_start_at).over(whole_hour),
        }
    )
    hours = events.groupBy(*player, "_hour").agg(
        F.first("_hour_first").alias("_first"),
        F.first("_hour_last").alias("_last"),
        F.first("_hour_inner_start").alias("_inner"),
    )
    by_hour = Window.partitionBy(*player).orderBy("_hour")
    prev_last = F.lag("_last").over(by_hour)
    hours = hours.withColumn("_opens", prev_last.isNull() | (F.col("_first") > prev_last + gap))
    hours = hours.withColumn(
        "_latest_start", F.coalesce("_inner", F.when(F.col("_opens"), F.col("_first")))
    ).withColumn(
        "_carried", F.max("_latest_start").over(by_hour.rowsBetween(Window.unboundedPreceding, -1))
    )
    linked = events.join(hours.select(*player, "_hour", "_opens", "_carried"), [*player, "_hour"])
    start = F.coalesce(
        "_run_start", F.when(F.col("_opens"), F.col("_hour_first")), F.col("_carried")
    )
    return linked.withColumn("session_start", start).groupBy(*player, "session_start").agg(
        F.max("at").alias("session_end"),
        F.count(F.lit(1)).alias("unlocks"),
        F.count_distinct("achievementid").alias("achievements"),
    ).select("console", "playerid", "session_start", "session_end", "unlocks", "achievements")


def retention_cohorts(unlocks: DataFrame) -> DataFrame:
    """Players by month of first unlock, and how many are active k months later."""
    t = typed_unlocks(unlocks).where(F.col("playerid").isNotNull() & F.col("day").isNotNull())
    months = t.select("console", "playerid", F.trunc("day", "month").alias("month")).distinct()
    cohort = months.groupBy("console", "playerid").agg(F.min("month").alias("cohort_month"))
    sizes = cohort.groupBy("console", "cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = months.join(cohort, ["console", "playerid"]).withColumn(
        "month_offset", F.months_between("month", "cohort_month").cast("int")
    )
    active = offsets.groupBy("console", "cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active_players")
    )
    return active.join(sizes, ["console", "cohort_month"]).select(
        "console", "cohort_month", "month_offset", "cohort_size", "active_players"
    )


def player_churn(unlocks: DataFrame, days: int = 90) -> DataFrame:
    """Players by month of first unlock, and how many had none in the last `days` days of their console's history."""
    t = typed_unlocks(unlocks).where(F.col("playerid").isNotNull() & F.col("day").isNotNull())
    players = t.groupBy("console", "playerid").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    ends = players.groupBy("console").agg(F.max("last").alias("end"))
    churned = F.count_if(F.date_diff("end", "last") > days)
    return (
        players.join(ends, "console")
        .groupBy("console", F.trunc("first", "month").alias("cohort_month"))
        .agg(F.count("*").alias("players"), churned.alias("churned"), (churned / F.count("*")).alias("churn_rate"))
    )


def achievement_unlock_velocity(unlocks: DataFrame) -> DataFrame:
    """Days from a player's first unlock in a game to each achievement: exact median and 90th percentile of its players.

    Players are counted by number of days first, so the quantiles come from running sums over as many rows as
    the history has days, however many players an achievement has.
    """
    t = typed_unlocks(unlocks).where(F.col("playerid").isNotNull() & F.col("day").isNotNull())
    first = t.groupBy("console", "playerid", "game", "achievementid").agg(F.min("day").alias("day"))
    in_game = Window.partitionBy("console", "playerid", "game")  # as many rows as the game has achievements
    days = F.date_diff("day", F.min("day").over(in_game))
    counts = first.withColumn("days", days).groupBy("console", "achievementid", "days").agg(F.count("*").alias("n"))
    group = Window.partitionBy("console", "achievementid")
    sums = counts.withColumns({"upto": F.sum("n").over(group.orderBy("days")), "players": F.sum("n").over(group)})
    reached = lambda tenths: F.min(F.when(10 * F.col("upto") >= tenths * F.col("players"), F.col("days")))
    return sums.groupBy("console", "achievementid").agg(
        F.first("players").alias("players"), reached(5).alias("median_days"), reached(9).alias("p90_days")
    )


def sale_response(unlocks: DataFrame, sales: DataFrame) -> DataFrame:
    """Players who joined a game during each sale, and in the equally long time just before it.

    `sales` are ended episodes as `catalog.sale_episodes` gives them.  A player joins a game with the first unlock in it.  Joins
    are counted by day; what lies between two days is the difference of two running sums, so sales never meet single players.
    """
    t = typed_unlocks(unlocks).where("playerid is not null and gameid is not null and day is not null")
    joined = t.groupBy("console", "gameid", "playerid").agg(F.min("day").alias("day"))
    daily = joined.groupBy("console", "gameid", "day").agg(F.count("*").alias("n"))

    ended = sales.where("days is not null")
    game = whole_number(F.expr("left(unique_gameid, length(unique_gameid) - length(console) - 1)"))
    # Up to these days the sums are read: before both times, between them, and at the end.
    marks = [
        (F.date_sub("start_date", F.col("days") + 1), -1, 0),
        (F.date_sub("start_date", 1), 1, -1),
        (F.date_add("start_date", F.col("days") - 1), 0, 1),
    ]
    read = F.explode(F.array(*[F.struct(day.alias("day"), F.lit(b).alias("before"), F.lit(d).alias("during")) for day, b, d in marks]))
    keys = ["unique_gameid", "console", "start_date", "days", "depth"]
    points = ended.select(*keys, game.alias("gameid"), read.alias("at")).select(*keys, "gameid", "at.*")
    upto = Window.partitionBy("console", "gameid").orderBy("day")  # a game's days and sales
    return (
        points.unionByName(daily, allowMissingColumns=True)
        .withColumn("sum", F.coalesce(F.sum("n").over(upto), F.lit(0)))
        .where("unique_gameid is not null")
        .groupBy(*keys)
        .agg(*[F.sum(F.col("sum") * F.col(c)).alias(f"joined_{c}") for c in ("before", "during")])
    )


def _listed(achievements: DataFrame) -> DataFrame:
    """Distinct listed achievements with their game prefix."""
    return (
        achievements.select("console", "achievementid")
        .distinct()
        .withColumn("game", prefix_before("achievementid"))
    )


def game_completion(unlocks: DataFrame, achievements: DataFrame) -> DataFrame:
    """Players who unlocked every listed achievement of a game, against all its players."""
    listed = _listed(achievements)
    listed_n = listed.groupBy("console", "game").agg(F.count(F.lit(1)).alias("listed"))
    t = typed_unlocks(unlocks).where(F.col("playerid").isNotNull())
    pairs = t.select("console", "game", "playerid", "achievementid").distinct()
    players = pairs.groupBy("console", "game").agg(F.count_distinct("playerid").alias("players"))
    done = (
        pairs.join(listed.select("console", "achievementid"), ["console", "achievementid"], "left_semi")
        .groupBy("console", "game", "playerid")
        .agg(F.count(F.lit(1)).alias("got"))
        .join(listed_n, ["console", "game"])
        .where(F.col("got") == F.col("listed"))
        .groupBy("console", "game")
        .agg(F.count(F.lit(1)).alias("completers"))
    )
    out = listed_n.join(players, ["console", "game"], "left").join(done, ["console", "game"], "left")
    p = F.coalesce("players", F.lit(0)).cast("bigint")
    c = F.coalesce("completers", F.lit(0)).cast("bigint")
    return out.select(
        "console",
        whole_number("game").alias("gameid"),
        F.col("listed").cast("bigint"),
        p.alias("players"),
        c.alias("completers"),
        F.when(p > 0, c / p).otherwise(F.lit(0.0)).alias("completion_rate"),
    )


def player_game_progress(unlocks: DataFrame, achievements: DataFrame) -> DataFrame:
    """Per player and game: listed achievements unlocked, share, first and last day."""
    listed = _listed(achievements)
    listed_n = listed.groupBy("console", "game").agg(F.count(F.lit(1)).alias("listed"))
    t = typed_unlocks(unlocks).where(F.col("playerid").isNotNull())
    hits = t.join(listed.select("console", "achievementid"), ["console", "achievementid"], "left_semi")
    hits = hits.select("console", "playerid", "game", "achievementid", "day")
    per = spread(hits, "console", "playerid", "game").groupBy("console", "playerid", "game").agg(
        F.count_distinct("achievementid").alias("unlocked"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )
    return per.join(listed_n, ["console", "game"]).select(
        "console",
        "playerid",
        whole_number("game").alias("gameid"),
        "unlocked",
        F.col("listed").cast("bigint"),
        (F.col("unlocked") / F.col("listed")).alias("progress"),
        "first_date",
        "last_date",
    )


def country_activity(unlocks: DataFrame, players: DataFrame, order: str = "_order") -> DataFrame:
    """Players and unlocks per console and normalised country of the latest profile.

    `players` carries its delivery order in column `order`.
    """
    profiles = latest_by_key(
        players.select(
            F.col("source").alias("console"), whole_number("playerid").alias("playerid"), "country", order
        ).where(F.col("playerid").isNotNull()),
        ["console", "playerid"],
        order,
    )
    key = F.lower(F.trim("country"))
    profiles = profiles.select(
        "console", "playerid", F.when(key.isNull() | (key == ""), F.lit("n/a")).otherwise(key).alias("country_key")
    )
    t = typed_unlocks(unlocks, distinct_rows=True).where(F.col("playerid").isNotNull())
    per_player = t.groupBy("console", "playerid").agg(F.count(F.lit(1)).alias("n"))
    joined = per_player.join(profiles, ["console", "playerid"], "left").withColumn(
        "country_key", F.coalesce("country_key", F.lit("unknown"))
    )
    return joined.groupBy("console", "country_key").agg(
        F.count(F.lit(1)).alias("players"), F.sum("n").cast("bigint").alias("unlocks")
    )


def release_year_activity(unlocks: DataFrame, games: DataFrame, order: str = "_order") -> DataFrame:
    """Unlocks, players and games by release year of the latest game row, per console."""
    latest = latest_by_key(
        games.select(F.col("source").alias("console"), F.col("gameid").alias("game"), "release_date", order),
        ["console", "game"],
        order,
    ).select("console", "game", F.year(day_of("release_date")).alias("release_year"))
    t = typed_unlocks(unlocks, distinct_rows=True)
    per = t.groupBy("console", "game", "playerid").agg(F.count(F.lit(1)).alias("n"))
    joined = per.join(latest, ["console", "game"])
    return joined.groupBy("console", "release_year").agg(
        F.sum("n").cast("bigint").alias("unlocks"),
        F.count_distinct("playerid").alias("players"),
        F.count_distinct("game").alias("games"),
    )


def _game_values(silver_games: DataFrame, column: str, value: str) -> DataFrame:
    """Distinct (console, game, value) over all rows of a game."""
    return silver_games.select(
        F.col("platform").alias("console"), F.col("gameid").alias("game"), F.explode(column).alias(value)
    ).distinct()


def genre_monthly_unlocks(unlocks: DataFrame, silver_games: DataFrame) -> DataFrame:
    """Unlocks and distinct (console, player) per genre and month."""
    genres = _game_values(silver_games, "genres", "genre")
    t = typed_unlocks(spread(unlocks, *RAW_UNLOCK_COLUMNS), distinct_rows=True).where(F.col("day").isNotNull())
    per = t.groupBy("console", "game", F.trunc("day", "month").alias("month"), "playerid").agg(
        F.count(F.lit(1)).alias("n")
    )
    tagged = spread(per.join(genres, ["console", "game"]), "genre", "month", "console", "playerid")
    return tagged.groupBy("genre", "month").agg(
        F.sum("n").cast("bigint").alias("unlocks"),
        F.count_distinct("console", "playerid").alias("players"),
    )


def publisher_portfolio(unlocks: DataFrame, silver_games: DataFrame) -> DataFrame:
    """Games, consoles, players and unlocks per publisher name."""
    owned = _game_values(silver_games, "publishers", "publisher_name")
    t = typed_unlocks(unlocks, distinct_rows=True)
    per = t.groupBy("console", "game", "playerid").agg(F.count(F.lit(1)).alias("n"))
    activity = per.join(owned, ["console", "game"]).groupBy("publisher_name").agg(
        F.count_distinct("console", "playerid").alias("players"),
        F.sum("n").cast("bigint").alias("unlocks"),
    )
    catalog = owned.groupBy("publisher_name").agg(
        F.count_distinct("console", "game").alias("games"),
        F.count_distinct("console").cast("int").alias("consoles"),
    )
    return catalog.join(activity, "publisher_name", "left").select(
        "publisher_name",
        "games",
        "consoles",
        F.coalesce("players", F.lit(0)).cast("bigint").alias("players"),
        F.coalesce("unlocks", F.lit(0)).cast("bigint").alias("unlocks"),
    )


def monthly_unlock_value(unlocks: DataFrame, price_ranges: DataFrame) -> DataFrame:
    """Unlocks and the price in force at unlock, per console and month.

    Unlocks are first counted per (console, game, day), so the point-in-time
    join sees one row per game-day instead of one per unlock.
    """
    t = typed_unlocks(unlocks, distinct_rows=True).where(F.col("day").isNotNull())
    per_day = t.groupBy("console", "gameid", "day").agg(F.count(F.lit(1)).alias("n"))
    ranges = price_ranges.select("console", "gameid", "price", "start_date", "end_date")
    priced = as_of_join(per_day, ranges, ["console", "gameid"], "day")
    out = priced.groupBy("console", F.trunc("day", "month").alias("month")).agg(
        F.sum("n").cast("bigint").alias("unlocks"),
        F.sum(F.when(F.col("price").isNotNull(), F.col("n")).otherwise(0)).cast("bigint").alias("priced"),
        F.coalesce(F.sum(F.col("price") * F.col("n")), F.lit(0)).cast("decimal(22,2)").alias("total_price"),
    )
    return out.withColumn(
        "avg_price",
        F.when(F.col("priced") > 0, F.col("total_price").cast("double") / F.col("priced")),
    )


def price_at_unlock_distribution(unlocks: DataFrame, price_ranges: DataFrame) -> DataFrame:
    """Unlocks per console and month at the game's regular price, on sale, and without a price on their day.

    The regular price is the highest that the game ever had.
    """
    t = typed_unlocks(unlocks, distinct_rows=True).where(F.col("day").isNotNull())
    per_day = t.groupBy("console", "gameid", "day").agg(F.count("*").alias("n"))
    game = ["console", "gameid"]
    priced = as_of_join(per_day, price_ranges.select(*game, "price", "start_date", "end_date"), game, "day")
    regular = price_ranges.groupBy(*game).agg(F.max("price").alias("regular"))
    counted = lambda when, name: F.coalesce(F.sum(F.when(when, F.col("n"))), F.lit(0)).alias(name)
    return (
        priced.join(regular, game, "left")
        .groupBy("console", F.trunc("day", "month").alias("month"))
        .agg(
            F.sum("n").alias("unlocks"),
            counted(F.col("price") == F.col("regular"), "at_regular"),
            counted(F.col("price") < F.col("regular"), "at_sale"),
            counted(F.col("price").isNull(), "unpriced"),
        )
    )


def next_game_flow(unlocks: DataFrame) -> DataFrame:
    """For each game, which games its players start right after it, and what share of its players does.

    A player starts a game with the first unlock in it.  Unlocks are reduced to one row per player and
    game before they are put in order, so the order holds as many rows as the player has games.
    """
    t = typed_unlocks(unlocks).where(F.col("playerid").isNotNull() & F.col("at").isNotNull())
    starts = t.groupBy("console", "playerid", F.col("game").alias("from_gameid")).agg(F.min("at").alias("at"))
    following = F.lead("from_gameid").over(Window.partitionBy("console", "playerid").orderBy("at", "from_gameid"))
    flows = starts.withColumn("to_gameid", following).groupBy("console", "from_gameid", "to_gameid").agg(F.count("*").alias("players"))
    started = flows.groupBy("console", "from_gameid").agg(F.sum("players").alias("started"))
    return (
        flows.where("to_gameid is not null")
        .join(started, ["console", "from_gameid"])
        .select("console", "from_gameid", "to_gameid", "players", (F.col("players") / F.col("started")).alias("share"))
    )


def approx_players_per_game(unlocks: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct players per console, game and month (HLL sketches).

    Sketches are mergeable, so dashboards can roll months up without
    re-reading unlocks; small counts are exact in the sketch's list mode.
    """
    t = typed_unlocks(unlocks).where(
        F.col("playerid").isNotNull() & F.col("day").isNotNull() & F.col("gameid").isNotNull()
    )
    return t.groupBy("console", "gameid", F.trunc("day", "month").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("playerid", lg_config_k)).cast("double").alias("approx_players")
    )


def approx_top_achievements(unlocks: DataFrame, min_share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Achievements holding at least `min_share` of all unlock rows, from one bounded-memory pass.

    At most 1 / min_share achievements can hold that much.  With 10,000 tracked items a
    reported count is never below the true count and at most 0.05% of all rows above it.
    """
    key = F.concat_ws("\t", "source", "achievementid")
    summary = unlocks.agg(
        F.count(F.lit(1)).alias("rows"), F.call_function("approx_top_k", key, F.lit(int(1 / min_share)), F.lit(tracked)).alias("top")
    )
    found = summary.select("rows", F.explode("top").alias("top")).where(F.col("top.count") >= F.col("rows") * min_share)
    parts = F.split("top.item", "\t", 2)
    return found.select(
        parts[0].alias("source"),
        parts[1].alias("achievementid"),
        F.col("top.count").alias("approx_count"),
        (F.col("top.count") / F.col("rows")).alias("share"),
    )
