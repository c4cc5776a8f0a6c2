"""Layer jobs: bronze (files to tables), silver (clean), gold (star schema), and a full refresh.

Every job writes new versions of its tables, never appends, so a rerun, also one started
again after a stop midway, leaves exactly the tables of one uninterrupted run.
Each layer reads only the stored tables of the layer before it, which is what
makes a restart from any point safe.  Each job returns one row per table
written: its name and row count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lootlake.plans import gold, privacy, silver
from lootlake.session import at_once
from lootlake.sources.feeds import CONSOLES, read_sources, rejected_records, with_source_key
from lootlake.sources.tables import publish_view
from lootlake.sources.versions import VersionedTable


@dataclass(frozen=True)
class BronzeFeed:
    file_name: str
    table: str
    id_column: str
    multiline: bool = False  # values may hold line breaks; such files can't be split between tasks


# The six raw feeds: file in each source folder, bronze table, key column.
BRONZE_FEEDS = (
    BronzeFeed("games.csv", "games_titles", "gameid", multiline=True),
    BronzeFeed("achievements.csv", "achievements", "achievementid", multiline=True),
    BronzeFeed("history.csv", "achievements_history", "achievementid"),
    BronzeFeed("players.csv", "players", "playerid", multiline=True),
    BronzeFeed("prices.csv", "games_prices", "gameid"),
    BronzeFeed("purchased_games.csv", "purchased_games", "playerid"),
)
BRONZE_FEED_BY_TABLE = {f.table: f for f in BRONZE_FEEDS}

# Silver table name, cleaning function and the bronze table it reads.
SILVER_TABLES = (
    ("games_titles", silver.clean_games, "games_titles"),
    ("achievements", silver.clean_achievements, "achievements"),
    ("games_prices", silver.clean_prices, "games_prices"),
    ("achievements_history", silver.clean_unlocks, "achievements_history"),
    ("purchased_games", silver.clean_libraries, "purchased_games"),
    ("players", silver.clean_players, "players"),
)


class Warehouse:
    """Where the layer tables live: schema names and an optional storage root.

    With `location`, the versions of a table lie at `<location>/<schema>/<table>`;
    otherwise at `<warehouse dir>/<schema>.db/<table>` of the session.  The
    files say which version is current, so a new session whose catalog does
    not yet know the table reads it too.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        bronze: str = "bronze",
        silver: str = "silver",
        gold: str = "gold",
        fmt: str = "parquet",
    ):
        self.spark = spark
        self.location = location
        self.schemas = {"bronze": bronze, "silver": silver, "gold": gold}
        self.fmt = fmt
        self.counts: dict[tuple[str, str], int] = {}

    def name(self, layer: str, table: str) -> str:
        return f"{self.schemas[layer]}.{table}"

    def path(self, layer: str, table: str) -> str:
        schema = self.schemas[layer]
        if self.location:
            return f"{self.location.rstrip('/')}/{schema}/{table}"
        root = self.spark.conf.get("spark.sql.warehouse.dir")
        return f"{root.rstrip('/')}/{schema}.db/{table}"

    def stored(self, layer: str, table: str) -> VersionedTable:
        return VersionedTable(self.spark, self.name(layer, table), self.path(layer, table), self.fmt)

    def write(self, layer: str, table: str, df: DataFrame) -> DataFrame:
        """Replace the table by a new version and record its row count, observed during the write itself.

        Rows about players who had themselves erased are left out.
        """
        if (layer, table) in privacy.PLAYER_ROWS and self.erased_players.exists():
            df = privacy.without_players(df, self.erased_players.read(), *privacy.PLAYER_ROWS[layer, table])
        seen = Observation(f"rows_{layer}_{table}")
        written = self.stored(layer, table).write(df.observe(seen, F.count(F.lit(1)).alias("rows")))
        self.counts[(layer, table)] = int(seen.get["rows"])
        return written

    @property
    def erased_players(self) -> VersionedTable:
        """Who asked to be erased, as digests of their ids."""
        return self.stored("bronze", "erased_players")

    def transform(self, source: tuple[str, str], target: tuple[str, str], fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Read a stored table, apply a DataFrame function and store the result as a table of the next layer."""
        return self.write(*target, self.table(*source).transform(fn))

    def table(self, layer: str, table: str) -> DataFrame:
        """The current version of a stored table, also one that an earlier session wrote."""
        return self.stored(layer, table).read()

    def tables(self, layer: str, names: Iterable[str]) -> dict[str, DataFrame]:
        """Several tables of a layer; an error names the first that is missing."""
        return {name: self.table(layer, name) for name in names}


def _counts(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def bronze_table(
    spark: SparkSession,
    feed_root: str,
    feed: BronzeFeed,
    sources=CONSOLES,
    ingested_at: dt.datetime | None = None,
    sound_only: bool = False,
) -> DataFrame:
    """One feed unioned across source folders, with lineage and its source-qualified key."""
    stamp = F.lit(ingested_at or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    raw = read_sources(spark, feed_root, feed.file_name, sources, feed.multiline, stamp, sound_only)
    return with_source_key(raw, feed.id_column)


def bronze_load(
    spark: SparkSession, feed_root: str, wh: Warehouse | None = None, sources=CONSOLES, set_aside: bool = False
) -> DataFrame:
    """Load the six feeds from `<feed_root>/<source>/<file>` into bronze tables.

    With `set_aside`, damaged records, which have more or fewer fields than their file's header,
    go to bronze table `rejected_records` instead, with their file.  It costs a second reading of the feeds.
    """
    wh = wh or Warehouse(spark)
    stamp = dt.datetime.now(dt.timezone.utc)
    read = at_once(spark, (partial(bronze_table, spark, feed_root, feed, sources, stamp, set_aside) for feed in BRONZE_FEEDS))  # fails before any write
    found = dict(zip((feed.table for feed in BRONZE_FEEDS), read, strict=True))
    if set_aside:
        rejected = [rejected_records(spark, feed_root, feed.file_name, sources, feed.multiline) for feed in BRONZE_FEEDS]
        found["rejected_records"] = reduce(DataFrame.unionByName, rejected)
    at_once(spark, (partial(wh.write, "bronze", table, rows) for table, rows in found.items()))
    return _counts(spark, [(table, wh.counts["bronze", table]) for table in found])


def silver_load(
    spark: SparkSession,
    wh: Warehouse | None = None,
    bronze: dict[str, DataFrame] | None = None,
    source: str = "source_folder",
) -> DataFrame:
    """Clean the six bronze tables into silver tables.

    `bronze` may supply the inputs directly (keyed by bronze table name);
    otherwise the stored bronze tables are read.
    """
    wh = wh or Warehouse(spark)
    if bronze is None:
        wh.tables("bronze", BRONZE_FEED_BY_TABLE)  # all must be there before any is written

    def load(name: str, clean: Callable[..., DataFrame], raw: str) -> None:
        if bronze is None:
            wh.transform(("bronze", raw), ("silver", name), lambda df: clean(df, source))
        else:
            wh.write("silver", name, clean(bronze[raw], source))

    at_once(spark, (partial(load, *table) for table in SILVER_TABLES))
    return _counts(spark, [(name, wh.counts["silver", name]) for name, _, _ in SILVER_TABLES])


GOLD_TABLES = (
    "dim_players",
    "dim_prices",
    "dim_achievement",
    "dim_games",
    *[d.table for d in gold.VALUE_DIMENSIONS],
    *[d.bridge for d in gold.VALUE_DIMENSIONS],
    "games_flat",
    "fact_achievement",
)


def gold_load(spark: SparkSession, wh: Warehouse | None = None) -> DataFrame:
    """Build and store the fourteen gold relations from the stored silver tables.

    Dimensions come first; bridges, the flat view and the fact are built from
    the stored dimensions, so every key they hold points at a stored row.
    """
    wh = wh or Warehouse(spark)
    s = wh.tables("silver", [name for name, _, _ in SILVER_TABLES])
    stored: dict[str, DataFrame] = {}

    def put(name: str, df: DataFrame) -> None:
        stored[name] = wh.write("gold", name, df)

    def put_games() -> DataFrame:
        keyed = gold.key_games(s["games_titles"])
        put("dim_games", gold.dim_games(keyed))
        return keyed

    def put_fact() -> None:
        dims = [stored[name] for name in ("dim_players", "dim_games", "dim_achievement", "dim_prices")]
        put("fact_achievement", gold.fact_achievement(gold.fact_rows(s["achievements_history"], *dims)))

    keyed, *_ = at_once(
        spark,
        [
            put_games,
            lambda: put("dim_players", gold.dim_players(s["players"], s["purchased_games"])),
            lambda: put("dim_prices", gold.dim_prices(s["games_prices"])),
            lambda: put("dim_achievement", gold.dim_achievement(s["achievements"])),
            *[lambda dim=dim: put(dim.table, gold.value_dimension(s["games_titles"], dim)) for dim in gold.VALUE_DIMENSIONS],
        ],
    )
    at_once(
        spark,
        [
            put_fact,
            lambda: put("games_flat", gold.games_flat(keyed)),
            *[lambda dim=dim: put(dim.bridge, gold.bridge(keyed, stored[dim.table], dim)) for dim in gold.VALUE_DIMENSIONS],
        ],
    )
    return _counts(spark, [(name, wh.counts[("gold", name)]) for name in GOLD_TABLES])


def publish_games_flat(spark: SparkSession, wh: Warehouse | None = None) -> str:
    """Publish games_flat as a view over the stored gold tables, in place of a stored table; returns its name.

    It has one row per game and combination of its publisher, developer, genre and
    language, and follows every later rewrite of the tables by itself.
    """
    wh = wh or Warehouse(spark)
    stored = {"dim_games", *(t for d in gold.VALUE_DIMENSIONS for t in (d.table, d.bridge))}
    wh.tables("gold", sorted(stored))
    for table in stored:
        wh.stored("gold", table).register()  # a new session's catalog may not know them yet
    publish_view(spark, wh.name("gold", "games_flat"), gold.games_flat_query({t: wh.name("gold", t) for t in stored}))
    return wh.name("gold", "games_flat")


def warehouse_refresh(
    spark: SparkSession, feed_root: str, wh: Warehouse | None = None, sources=CONSOLES
) -> DataFrame:
    """Bronze, then silver, then gold; one row per relation written (26 in all)."""
    wh = wh or Warehouse(spark)
    bronze_load(spark, feed_root, wh, sources)
    silver_load(spark, wh)
    gold_load(spark, wh)
    written = {"bronze": BRONZE_FEED_BY_TABLE, "silver": [name for name, _, _ in SILVER_TABLES], "gold": GOLD_TABLES}
    rows = [(layer, table, wh.counts[layer, table]) for layer, tables in written.items() for table in tables]
    return spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")
