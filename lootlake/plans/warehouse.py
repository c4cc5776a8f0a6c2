"""Named warehouse relations built straight from a folder of feed tables.

Each function takes a session and the folder holding the feeds as Parquet
tables (`<root>/<feed>.parquet`, all columns text plus `source`) and returns
the relation as a DataFrame.  The tables stand in for the bronze layer, so
these are the same silver and gold definitions the layer jobs store.  Silver
tables, dimensions, bridges, the flat view and the fact are also stored under
the names that the layer jobs give them; what is returned is the stored table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lootlake.plans import gold, layers, silver
from lootlake.sources.feeds import read_table

FEEDS = ("games", "achievements", "unlocks", "players", "price_quotes", "libraries")


class FeedWarehouse:
    """Silver and gold relations over one folder of feed tables, each built once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def feed(self, name: str, ordered: bool = False) -> DataFrame:
        return read_table(self.spark, self.root, name, ordered)

    # silver
    @cached_property
    def games(self) -> DataFrame:
        return silver.clean_games(self.feed("games"))

    @cached_property
    def achievements(self) -> DataFrame:
        return silver.clean_achievements(self.feed("achievements"))

    @cached_property
    def unlocks(self) -> DataFrame:
        return silver.clean_unlocks(self.feed("unlocks"))

    @cached_property
    def players(self) -> DataFrame:
        return silver.clean_players(self.feed("players"))

    @cached_property
    def prices(self) -> DataFrame:
        return silver.clean_prices(self.feed("price_quotes"))

    @cached_property
    def libraries(self) -> DataFrame:
        return silver.clean_libraries(self.feed("libraries"))

    # gold
    @cached_property
    def keyed_games(self) -> DataFrame:
        return gold.key_games(self.games)

    @cached_property
    def dim_games(self) -> DataFrame:
        return gold.dim_games(self.keyed_games)

    @cached_property
    def dim_players(self) -> DataFrame:
        return gold.dim_players(self.players, self.libraries)

    @cached_property
    def dim_prices(self) -> DataFrame:
        return gold.dim_prices(self.prices)

    @cached_property
    def dim_achievement(self) -> DataFrame:
        return gold.dim_achievement(self.achievements)

    def value_dimension(self, array_column: str) -> DataFrame:
        cache = self.__dict__.setdefault("_values", {})
        if array_column not in cache:
            cache[array_column] = gold.value_dimension(
                self.games, gold.VALUE_DIMENSION_BY_COLUMN[array_column]
            )
        return cache[array_column]

    def bridge(self, array_column: str) -> DataFrame:
        dim = gold.VALUE_DIMENSION_BY_COLUMN[array_column]
        return gold.bridge(self.keyed_games, self.value_dimension(array_column), dim)

    @cached_property
    def games_flat(self) -> DataFrame:
        return gold.games_flat(self.keyed_games)

    def fact_rows(self, price_match: str = "in_force") -> DataFrame:
        cache = self.__dict__.setdefault("_facts", {})
        if price_match not in cache:
            cache[price_match] = gold.fact_rows(
                self.unlocks,
                self.dim_players,
                self.dim_games,
                self.dim_achievement,
                self.dim_prices,
                price_match,
            )
        return cache[price_match]

    @cached_property
    def fact_achievement(self) -> DataFrame:
        return gold.fact_achievement(self.fact_rows())

    @cached_property
    def console_genre_summary(self) -> DataFrame:
        return gold.console_genre_summary_from_silver(
            self.unlocks,
            gold.player_rows(self.players, self.libraries),
            self.games,
            self.achievements,
            self.prices,
        )

    @cached_property
    def console_genre_summary_from_star(self) -> DataFrame:
        return gold.console_genre_summary(
            self.fact_rows(), self.bridge("genres"), self.value_dimension("genres")
        )


def _stored(df: DataFrame, layer: str, table: str) -> DataFrame:
    return layers.Warehouse(df.sparkSession).write(layer, table, df)


def _stored_values(spark: SparkSession, root: str, array_column: str) -> DataFrame:
    table = gold.VALUE_DIMENSION_BY_COLUMN[array_column].table
    return _stored(FeedWarehouse(spark, root).value_dimension(array_column), "gold", table)


def _stored_bridge(spark: SparkSession, root: str, array_column: str) -> DataFrame:
    table = gold.VALUE_DIMENSION_BY_COLUMN[array_column].bridge
    return _stored(FeedWarehouse(spark, root).bridge(array_column), "gold", table)


# One function per relation, taking (spark, root).


def silver_games(spark: SparkSession, root: str) -> DataFrame:
    return _stored(FeedWarehouse(spark, root).games, "silver", "games_titles")


def silver_games_strip_lists(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_games_lossy(read_table(spark, root, "games"))


def games_current_version(spark: SparkSession, root: str) -> DataFrame:
    return _stored(silver.current_games(read_table(spark, root, "games", ordered=True)), "silver", "games_current")


def silver_achievements(spark: SparkSession, root: str) -> DataFrame:
    return _stored(FeedWarehouse(spark, root).achievements, "silver", "achievements")


def achievements_any_suffix(spark: SparkSession, root: str) -> DataFrame:
    return silver.clean_achievements(
        read_table(spark, root, "achievements"), id_pattern=silver.ANY_SUFFIX_ACHIEVEMENT_ID
    )


def silver_prices(spark: SparkSession, root: str) -> DataFrame:
    return _stored(FeedWarehouse(spark, root).prices, "silver", "games_prices")


def silver_players(spark: SparkSession, root: str) -> DataFrame:
    return _stored(FeedWarehouse(spark, root).players, "silver", "players")


def silver_libraries(spark: SparkSession, root: str) -> DataFrame:
    return _stored(FeedWarehouse(spark, root).libraries, "silver", "purchased_games")


def silver_unlocks(spark: SparkSession, root: str) -> DataFrame:
    return _stored(FeedWarehouse(spark, root).unlocks, "silver", "achievements_history")


def dim_games(spark: SparkSession, root: str) -> DataFrame:
    return _stored(FeedWarehouse(spark, root).dim_games, "gold", "dim_games")


def dim_players(spark: SparkSession, root: str) -> DataFrame:
    return _stored(FeedWarehouse(spark, root).dim_players, "gold", "dim_players")


def dim_prices(spark: SparkSession, root: str) -> DataFrame:
    return _stored(FeedWarehouse(spark, root).dim_prices, "gold", "dim_prices")


def dim_achievement(spark: SparkSession, root: str) -> DataFrame:
    return _stored(FeedWarehouse(spark, root).dim_achievement, "gold", "dim_achievement")


def dim_genres(spark: SparkSession, root: str) -> DataFrame:
    return _stored_values(spark, root, "genres")


def dim_publishers(spark: SparkSession, root: str) -> DataFrame:
    return _stored_values(spark, root, "publishers")


def dim_developers(spark: SparkSession, root: str) -> DataFrame:
    return _stored_values(spark, root, "developers")


def dim_languages(spark: SparkSession, root: str) -> DataFrame:
    return _stored_values(spark, root, "supported_languages")


def bridge_game_genres(spark: SparkSession, root: str) -> DataFrame:
    return _stored_bridge(spark, root, "genres")


def bridge_game_publishers(spark: SparkSession, root: str) -> DataFrame:
    return _stored_bridge(spark, root, "publishers")


def bridge_game_developers(spark: SparkSession, root: str) -> DataFrame:
    return _stored_bridge(spark, root, "developers")


def bridge_game_languages(spark: SparkSession, root: str) -> DataFrame:
    return _stored_bridge(spark, root, "supported_languages")


def games_flat(spark: SparkSession, root: str) -> DataFrame:
    return _stored(FeedWarehouse(spark, root).games_flat, "gold", "games_flat")


def fact_achievement(spark: SparkSession, root: str) -> DataFrame:
    return _stored(FeedWarehouse(spark, root).fact_achievement, "gold", "fact_achievement")


def fact_achievement_all_prices(spark: SparkSession, root: str) -> DataFrame:
    return gold.fact_achievement(FeedWarehouse(spark, root).fact_rows("all"))


def console_genre_summary(spark: SparkSession, root: str) -> DataFrame:
    return FeedWarehouse(spark, root).console_genre_summary


# Layer jobs over the feed tables, which stand in for the bronze layer.

BRONZE_STAND_INS = {
    "games_titles": "games",
    "achievements": "achievements",
    "achievements_history": "unlocks",
    "players": "players",
    "games_prices": "price_quotes",
    "purchased_games": "libraries",
}


def silver_load(spark: SparkSession, root: str) -> DataFrame:
    """Clean the feed tables into the six silver tables; one row count per table."""
    bronze = {table: read_table(spark, root, feed) for table, feed in BRONZE_STAND_INS.items()}
    return layers.silver_load(spark, layers.Warehouse(spark), bronze, source="source")


def gold_load(spark: SparkSession, root: str) -> DataFrame:
    """Silver from the feed tables, then the fourteen gold relations; one row count each."""
    silver_load(spark, root)
    return layers.gold_load(spark, layers.Warehouse(spark))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension over every day from the first to the last unlock or price day."""
    w = FeedWarehouse(spark, root)
    return gold.dim_date(w.unlocks, w.prices)
