"""Game catalogue and price reports over the cleaned games and price ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lootlake.operators.history import as_of_join
from lootlake.operators.spread import spread

DEFAULT_AS_OF = dt.date(2025, 12, 31)
# Any Unicode white space or separator, for title normalisation.
WHITE_SPACE = r"[\s\p{Z}]+"


def language_coverage(silver_games: DataFrame) -> DataFrame:
    """Games supporting each language per console, and their share of the console's games."""
    games = silver_games.select(F.col("platform").alias("console"), F.col("gameid").alias("game"))
    per_console = games.groupBy("console").agg(F.count_distinct("game").alias("_all"))
    langs = silver_games.select(
        F.col("platform").alias("console"),
        F.col("gameid").alias("game"),
        F.explode("supported_languages").alias("language"),
    )
    per_lang = langs.groupBy("console", "language").agg(F.count_distinct("game").alias("games"))
    return per_lang.join(per_console, "console").select(
        "console", "language", "games", (F.col("games") / F.col("_all")).alias("share")
    )


def normalised_title(title) -> F.Column:
    """Lower-case title with outer white space removed and inner runs reduced to one space."""
    collapsed = F.regexp_replace(title, WHITE_SPACE, " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | \z", ""))


def cross_platform_titles(silver_games: DataFrame) -> DataFrame:
    """Normalised titles found on two or more consoles."""
    keyed = silver_games.select(
        normalised_title(F.col("title")).alias("title_key"),
        F.col("platform").alias("console"),
        F.col("gameid").alias("game"),
    ).where(F.col("title_key") != "")
    grouped = keyed.groupBy("title_key").agg(
        F.count_distinct("console").cast("int").alias("consoles"),
        F.count_distinct("console", "game").alias("games"),
        F.array_sort(F.collect_set("console")).alias("console_list"),
    )
    return grouped.where(F.col("consoles") >= 2)


def price_change_stats(ranges: DataFrame) -> DataFrame:
    """Ranges, lowest and highest price, first day and current price per game."""
    return ranges.groupBy("unique_gameid", "console", "gameid").agg(
        F.count(F.lit(1)).alias("ranges"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min("start_date").alias("first_start"),
        F.max(F.when(F.col("end_date").isNull(), F.col("price"))).alias("current_price"),
    )


def sale_episodes(ranges: DataFrame) -> DataFrame:
    """Each range cheaper than the one before it, with depth, length and recovery.

    The window holds one game's ranges, at most one per day of its history.
    """
    w = Window.partitionBy("unique_gameid").orderBy("start_date")
    r = ranges.withColumns(
        {"previous_price": F.lag("price").over(w), "_next_price": F.lead("price").over(w)}
    )
    drops = r.where(F.col("price") < F.col("previous_price"))
    return drops.select(
        "unique_gameid",
        "console",
        "start_date",
        "price",
        "previous_price",
        F.when(F.col("price") == 0, F.lit(1.0))
        .otherwise(1 - F.col("price").cast("double") / F.col("previous_price").cast("double"))
        .alias("depth"),
        (F.datediff("end_date", "start_date") + 1).alias("days"),
        F.when(F.col("_next_price").isNotNull(), F.col("_next_price") >= F.col("previous_price")).alias(
            "recovered"
        ),
    )


def game_price_index(ranges: DataFrame) -> DataFrame:
    """Monthly price index per console, 100 in its first month, that newly listed games don't move.

    Prices are those in force on the first day of a month.  The index follows the sum over the
    games that have a price both then and a month before; if their earlier sum is 0, it stays.
    Each console gets every month up to that of its latest price change.
    """
    month = lambda day: F.trunc(day, "month")
    first_of = F.when(F.col("start_date") == month("start_date"), F.col("start_date")).otherwise(F.add_months(month("start_date"), 1))
    last = ranges.groupBy("console").agg(month(F.max("start_date")).alias("last_month"))
    every = lambda start, end: F.explode(F.when(F.col(start) <= F.col(end), F.sequence(start, end, F.expr("interval 1 month"))))
    priced = (
        spread(ranges.join(last, "console"), "console", "unique_gameid")
        .select("console", "unique_gameid", "price", first_of.alias("from"), F.least(month("end_date"), "last_month").alias("to"))
        .select("console", "unique_gameid", "price", every("from", "to").alias("month"))
    )
    # A game has one price a month at most, so its window is as long as its history.
    by_game = Window.partitionBy("console", "unique_gameid").orderBy("month")
    earlier = F.when(F.lag("month").over(by_game) == F.add_months("month", -1), F.lag("price").over(by_game))
    sums = (
        priced.withColumn("earlier", earlier)
        .groupBy("console", "month")
        .agg(
            F.count("earlier").alias("games"),
            F.sum(F.when(F.col("earlier").isNotNull(), F.col("price"))).cast("double").alias("now"),
            F.sum("earlier").cast("double").alias("before"),
        )
    )
    months = sums.join(last, "console").groupBy("console").agg(F.min("month").alias("first_month"), F.first("last_month").alias("last_month"))
    steps = months.select("console", every("first_month", "last_month").alias("month")).join(sums, ["console", "month"], "left")
    change = F.when(F.col("before") > 0, F.col("now") / F.col("before")).otherwise(1.0)
    so_far = Window.partitionBy("console").orderBy("month")
    # A product with zeros in it: once all compared prices are 0, the index is 0 from then on.
    product = F.when(F.min("change").over(so_far) > 0, F.exp(F.sum(F.when(F.col("change") > 0, F.ln("change"))).over(so_far))).otherwise(0.0)
    return steps.withColumn("change", change).select(
        "console", "month", F.coalesce("games", F.lit(0)).alias("games"), (100 * product).alias("price_index")
    )


def current_price_catalog(ranges: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The range in force on `as_of` for each game that has one."""
    day = F.lit(as_of)
    return ranges.where(
        (F.col("start_date") <= day) & (F.col("end_date").isNull() | (F.col("end_date") >= day))
    ).select("console", "gameid", "price", "start_date", "end_date")


def approx_price_quantiles(
    silver_games: DataFrame, ranges: DataFrame, as_of: dt.date = DEFAULT_AS_OF, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 90th percentile of current prices per console and genre.

    `percentile_approx` keeps a bounded summary per group (rank error about
    1/accuracy of the group) and returns prices present in the group.
    """
    from lootlake.functions import whole_number

    genres = silver_games.select(
        F.col("platform").alias("console"),
        whole_number("gameid").alias("gameid"),
        F.explode("genres").alias("genre"),
    ).distinct()
    prices = current_price_catalog(ranges, as_of).select("console", "gameid", "price")
    joined = genres.join(prices, ["console", "gameid"])
    return joined.groupBy("console", "genre").agg(
        F.count(F.lit(1)).alias("games"),
        F.percentile_approx("price", 0.5, accuracy).cast("decimal(12,2)").alias("median_price"),
        F.percentile_approx("price", 0.9, accuracy).cast("decimal(12,2)").alias("p90_price"),
    )


def price_at(events: DataFrame, ranges: DataFrame, at: str) -> DataFrame:
    """Events with the price in force on their day (see `as_of_join`)."""
    return as_of_join(
        events, ranges.select("console", "gameid", "price", "start_date", "end_date"), ["console", "gameid"], at
    )


def studio_components(silver_games: DataFrame) -> DataFrame:
    """Clusters of games linked through shared developer or publisher names, across consoles.

    component_id is the smallest unique_gameid of the cluster; a game without
    names is a cluster of its own.
    """
    from lootlake.operators.graph import connected_components

    games = silver_games.select("unique_gameid").distinct()
    names = silver_games.select(
        "unique_gameid", F.explode(F.array_union("developers", "publishers")).alias("name")
    ).where(F.col("name") != "N/A")
    components = connected_components(games, names, "unique_gameid", "name")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component").select(
        "unique_gameid", F.col("component").alias("component_id"), "component_size"
    )
