"""Players who ask to be forgotten: taken out of every stored layer, and kept out of later loads.

The warehouse keeps a list of them, which every later write of a table about players leaves out.  The
list itself holds digests of ids, so it names nobody.
"""

from __future__ import annotations

import logging
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lootlake.operators.exclusion import without_listed
from lootlake.session import stored

if TYPE_CHECKING:
    from lootlake.plans.layers import Warehouse

log = logging.getLogger(__name__)

#: The columns with player id and console of the tables that a load writes.
PLAYER_ROWS = {
    (layer, table): ("playerid", console)
    for layer, console in (("bronze", "source_folder"), ("silver", "console"))
    for table in ("players", "achievements_history", "purchased_games")
}


def player_digest(player: str, console: str) -> Column:
    """The same for all ways to write an id: as number or text, with spaces around it or zeros before it."""
    plain = F.regexp_replace(F.trim(F.col(player).cast("string")), "^0+(?=[0-9])", "")
    return F.sha2(F.concat(plain, F.lit("-"), F.col(console)), 256)


def without_players(df: DataFrame, erased: DataFrame, player: str, console: str) -> DataFrame:
    """The rows of `df` that are not about an erased player; rows without an id stay."""
    return without_listed(df, player_digest(player, console), erased.select("player"))


def erase_players(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Take the players of `requests` (console, playerid) out of bronze, silver and gold.

    Returns (layer, table_name, rows_before, removed, rows_after) for each table that holds
    players.  Other rows keep their values and keys.  Earlier versions of the tables are removed as far as this process has
    written them; a warning names those that an earlier run left.  A run that stopped midway can be started again.
    """
    listed = requests.select(player_digest("playerid", "console").alias("player")).where("player is not null")
    if wh.erased_players.exists():
        listed = listed.unionByName(wh.erased_players.read())
    erased = wh.erased_players.write(listed.distinct())

    counts = []

    def rewrite(layer: str, table: str, rows: DataFrame) -> None:
        before = wh.table(layer, table).count()
        wh.write(layer, table, rows)
        after = wh.counts[layer, table]
        counts.append((layer, table, before, before - after, after))

    for layer, table in PLAYER_ROWS:
        rewrite(layer, table, wh.table(layer, table))  # each write leaves out those on the list
    players, facts = wh.table("gold", "dim_players"), wh.table("gold", "fact_achievement")
    others = without_players(players, erased, "playerid", "console")
    gone = stored(players.join(erased, player_digest("playerid", "console") == erased["player"], "left_semi").select("player_key"))
    rewrite("gold", "fact_achievement", without_listed(facts, F.col("player_key"), gone))
    rewrite("gold", "dim_players", others)  # last, as it tells whose facts to remove
    for layer, table, *_ in counts:
        for folder in wh.stored(layer, table).remove_old():
            log.warning("an earlier run left %s, which may hold erased players", folder)
    return wh.spark.createDataFrame(counts, "layer string, table_name string, rows_before bigint, removed bigint, rows_after bigint")
