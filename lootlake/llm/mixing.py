"""Mixing sources to target weights, to the word where the documents allow it.

Each source has a budget of words.  A source smaller than its budget is taken
whole as often as it fits; what remains is a subset-sum problem.  It is solved
on the counts of documents by exact length, so it doesn't grow with the number
of documents: an even share of each length first, then a bounded-knapsack
dynamic program for the last words.  Which documents of a length are taken is
decided by a seeded hash of their ids and texts.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import floor

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lootlake.llm.common import store, words

#: Words that the dynamic program fits; larger rests are first brought down by single documents.
LAST_WORDS = 1 << 15

#: Documents of one length and source that are ranked in one task.
RANKED = 1000


def budgets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], repeats: int = 3) -> dict[str | None, float]:
    """Words for each source: all words, shared by weight, at most `repeats` times a source's own.

    What is above that limit goes to the other sources by weight, until none is above.
    """
    given: dict[str | None, float] = {}
    while True:
        rest = sum(sizes.values()) - sum(given.values())
        free = {s: weights[s] for s in sizes if s not in given}
        share = {s: rest * w / sum(free.values()) for s, w in free.items()}
        above = {s: float(repeats * sizes[s]) for s in free if share[s] > repeats * sizes[s]}
        if not above:
            return given | share
        given |= above


def fill(lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int) -> np.ndarray:
    """How many of the counts[i] documents with lengths[i] words to take, to come near `budget` words.

    The sum misses the budget by less than any change of one document could mend.
    """
    total = int(lengths @ counts)
    taken = np.array([int(c) * budget // total for c in counts.tolist()], np.int64) if total else np.zeros_like(counts)
    rest = budget - int(lengths @ taken)
    order = np.random.default_rng(seed).permutation(len(lengths))
    for i in order:  # one more document of a length at a time
        if rest <= LAST_WORDS:
            break
        more = min(int(counts[i] - taken[i]), 1) if lengths[i] <= rest else 0
        taken[i] += more
        rest -= more * int(lengths[i])
    full, sums, steps = (1 << (rest + 1)) - 1, 1, []
    for i in order:  # bit b of sums: b words can be made
        length, left, part = int(lengths[i]), min(int(counts[i] - taken[i]), rest // max(1, int(lengths[i]))), 1
        while length and left and not sums >> rest & 1:
            part = min(part, left)
            steps.append((i, part, sums))
            sums |= sums << part * length & full
            left, part = left - part, part * 2
    made = sums.bit_length() - 1
    rest -= made
    for i, part, before in reversed(steps):
        if not before >> made & 1:
            taken[i] += part
            made -= part * int(lengths[i])
    over = [i for i in order if taken[i] < counts[i] and 0 < lengths[i] < 2 * rest]
    if over:
        taken[min(over, key=lambda i: abs(int(lengths[i]) - rest))] += 1
    return taken


def measured(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", row_col: str | None = None
) -> DataFrame:
    """(id, source, size, digest) of each row; size counts the words of its whole text, 0 without one.

    With `row_col`, which tells rows apart that share an id or have none, `row` is added.
    """
    size = F.size(words(F.col(text_col))).cast("long")
    columns = [F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), F.xxhash64(text_col).alias("digest")]
    return store(docs.select(*columns, *([F.col(row_col).alias("row")] if row_col else [])), "document-sizes")


def source_sizes(sized: DataFrame) -> dict[str | None, int]:
    """Words of each source.  People set the weights of sources, so there are few enough for a dict."""
    return {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}


def mixed_copies(sized: DataFrame, target: Mapping[str | None, float], seed: int = 0) -> DataFrame:
    """`sized`, as `measured` gives it, with copies: how often the mix takes each row.

    Reruns agree.  Rows with equal ids or none count and are taken one by one.  Empty documents are taken as
    often as their whole source.
    """
    counts = sized.groupBy("source", "size").agg(F.count("*").alias("n"))

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")
        source, lengths, n = rows["source"].iloc[0], rows["size"].to_numpy(), rows["n"].to_numpy()
        own, words_due = int(lengths @ n), target[source if isinstance(source, str) else None]
        whole = floor(words_due / own) if own else 0
        return rows.assign(whole=whole, part=fill(lengths, n, round(words_due - whole * own), seed))

    kept = counts.groupBy("source").applyInPandas(fitted, "source string, size bigint, n bigint, whole bigint, part bigint")
    kept = store(kept, "copies-by-length").toDF("_source", "_size", "n", "whole", "part")
    order = F.xxhash64(F.lit(seed), "id", "digest")
    ties = [c for c in sized.columns if c not in ("source", "size")]
    placed = sized.join(kept, sized["source"].eqNullSafe(kept["_source"]) & (sized["size"] == kept["_size"])).withColumn(
        "slot", F.pmod(order, F.ceil(F.col("n") / RANKED))
    )
    group = ["_source", "_size", "slot"]
    slots = placed.groupBy(*group).agg(F.count("*").alias("in_slot"))
    upto = Window.partitionBy("_source", "_size").orderBy("slot")
    before = slots.select(*[F.col(c).alias(f"b{c}") for c in group], (F.sum("in_slot").over(upto) - F.col("in_slot")).alias("before"))
    same = placed["_source"].eqNullSafe(before["b_source"]) & (placed["_size"] == before["b_size"]) & (placed["slot"] == before["bslot"])
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(order, *ties)) + F.col("before")
    return placed.join(before, same).select(*sized.columns, (F.col("whole") + (rank <= F.col("part")).cast("long")).alias("copies"))
