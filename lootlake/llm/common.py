"""What several text operators share: stored intermediates, joins on ids, word columns."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from math import ceil, comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lootlake.session import remove_scratch, scratch_path

#: Most rows of ids or hashes that are sent to every executor; larger tables are joined by a shuffle.
BROADCAST_ROWS = 500_000

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def store(df: DataFrame, name: str) -> DataFrame:
    """`df`, written to the shared scratch folder and read back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def forget(stored: DataFrame) -> None:
    """Removes the files of a table that `store` gave, once nothing reads it any more."""
    for folder in {file.rpartition("/")[0] for file in stored.inputFiles()}:
        remove_scratch(stored.sparkSession, folder)


def small_side(stored: DataFrame) -> DataFrame:
    """`stored` marked for broadcast if it has at most BROADCAST_ROWS rows."""
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def only_ids(docs: DataFrame, ids: DataFrame, id_col: str, keep: bool = True) -> DataFrame:
    """The rows of `docs` whose id is in the stored one-column table `ids`, or with keep=False the others.

    Rows without an id are in no such table.
    """
    listed = small_side(ids.toDF("_listed_id"))
    return docs.join(listed, docs[id_col] == listed["_listed_id"], "left_semi" if keep else "left_anti")


def free_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores before it until `df` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with `value` computed once, also where the body uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text: what white space separates. No text has no words."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def shingle_hashes(text: Column, length: int = 5) -> Column:
    """Distinct 64-bit hashes of every `length` consecutive words; empty for shorter texts."""

    def of(found: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(found) - length)
        hashed = F.transform(starts, lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(length)]))
        return F.when(F.size(found) >= length, F.array_distinct(hashed)).otherwise(F.array().cast("array<bigint>"))

    return let(words(text), of)


@lru_cache
def least_shared(size: int, share: float, miss: float = 1e-9) -> int:
    """How many of `size` sampled values are shared at least, if the sets share `share` of all values.

    Fewer are shared with a probability of at most `miss` (binomial tail, which bounds the
    tail of sampling without replacement).
    """
    tail, least = 0.0, 0
    while least < ceil(share * size):
        tail += comb(size, least) * share**least * (1 - share) ** (size - least)
        if tail > miss:
            break
        least += 1
    return max(1, least)
