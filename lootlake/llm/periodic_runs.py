"""Runs of words that repeat with a period, such as a phrase said five times in a row.

A run is a longest stretch of words in which words one period apart are equal.  Two suffixes
of the text that start one period apart then share all words up to the run's end, and no
suffix between them shares as many.  So the suffixes are united into classes in order of
how many first words they share, most first (Kruskal's algorithm on the neighbours of the
suffix array).  Each class keeps its positions in order.  Two positions that become
neighbours when classes unite, closer together than the words they share, are the start of
a run and its period.

Only texts in which some stretch of words occurs twice have runs; the others stop there.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words.
LEAST_WORDS = 6

#: A run has at least this many periods.
LEAST_PERIODS = 4

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def least_shared(least_words: int, least_periods: int) -> int:
    """Words that the first two periods' suffixes share in any run."""
    return min(max(least_words - period, (least_periods - 1) * period) for period in range(1, least_words + 1))


def repeats(words: np.ndarray, length: int) -> bool:
    """Whether some `length` consecutive words occur twice; rarely also true if none do."""
    stretches = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for k in range(length):
        stretches = stretches * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(stretches)].astype(np.uint64)
        stretches ^= stretches >> np.uint64(29)
    stretches.sort()
    return bool((stretches[1:] == stretches[:-1]).any())


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in their order, by sorting on 1, 2, 4, ... first words."""
    n, rank, known = len(words), words.astype(np.int64), 1
    while True:
        following = np.zeros(n, np.int64)
        following[: max(0, n - known)] = rank[known:] + 1
        both = rank * (n + 1) + following
        order = np.argsort(both, kind="stable")
        ordered = both[order]
        place = np.concatenate([np.zeros(1, np.int64), np.cumsum(ordered[1:] != ordered[:-1])])
        if place[-1] == n - 1:
            return order
        rank[order] = place
        known *= 2


def shared_lengths(words: list[int], order: list[int]) -> list[int]:
    """Words that each suffix of `order` shares with the one before it; 0 for the first."""
    n = len(words)
    place, shared = [0] * n, [0] * n
    for k, start in enumerate(order):
        place[start] = k
    length = 0
    for start in range(n):
        if not place[start]:
            length = 0
            continue
        other = order[place[start] - 1]
        end = n - max(start, other)
        while length < end and words[start + length] == words[other + length]:
            length += 1
        shared[place[start]] = length
        length = max(0, length - 1)
    return shared


def find_runs(codes: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run, by start, then period; equal words have equal codes from 0 up."""
    least = least_shared(least_words, least_periods)
    if not repeats(codes, least):
        return []
    words, order = codes.tolist(), suffix_order(codes)
    shared = np.array(shared_lengths(words, order.tolist()))
    edges = np.flatnonzero(shared >= least)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    of: dict[int, list[int]] = {}  # the class of each position that has met another, in order
    runs = []

    for a, b, length in zip(order[edges - 1].tolist(), order[edges].tolist(), shared[edges].tolist(), strict=True):
        large, small = of.get(a) or [a], of.get(b) or [b]
        if len(large) < len(small):
            large, small = small, large
        neighbours, last = [], -1
        for position in small:
            at = bisect(large, position)
            if at != last:
                if last >= 0 and last < len(large):
                    neighbours.append((before, large[last]))
                if at:
                    neighbours.append((large[at - 1], position))
            before, last = position, at
        if last < len(large):
            neighbours.append((before, large[last]))
        for start, following in neighbours:
            period = following - start
            if length + period >= max(least_words, least_periods * period) and (not start or words[start - 1] != words[following - 1]):
                runs.append((start, length + period, period))
        if len(large) == 1:
            of[large[0]] = large
        if len(small) == 1:
            large.insert(last, small[0])
        else:
            large += small
            large.sort()
        for position in small:
            of[position] = large
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats; its first period stays, unless another run repeats it."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]


def periodic_runs(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_words: int = LEAST_WORDS,
    least_periods: int = LEAST_PERIODS,
) -> DataFrame:
    """(id, runs, collapsed) for each row of `docs`.

    White space (ASCII) separates words, which compare exactly.  `runs` has start (a word's number,
    from 0), length and smallest period of each run, by start, then period.  `collapsed` has
    the words that no run repeats, joined by one space.  Texts that are missing or have no words have
    no runs and collapse to an empty text.  Each row counts by itself, also if ids are missing or repeated.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found, collapsed = [], []
                for text in part.column(1):
                    words = (text.as_py() or "").encode().split()
                    runs = find_runs(pd.factorize(np.array(words, dtype=object))[0], least_words, least_periods) if words else []
                    found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                    collapsed.append(b" ".join(without_repeats(words, runs) if runs else words).decode())
                kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, kind), pa.array(collapsed, pa.string())], ["id", "runs", "collapsed"])

    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string"))
    return texts.mapInArrow(rows, f"id {id_type}, runs array<{RUN}>, collapsed string").withColumnRenamed("id", id_col)


def run_summaries(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """What periodic_runs found in each text: how many runs, the longest, and SHA-256 digests of runs and collapsed text.

    Of equally long runs the first is told, and of those the one with the smallest period; its columns are null
    without runs.  runs_sha256 covers `start,length,period` and a line feed for each run.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("early"), (-r["period"]).alias("short"), r["start"], r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    told = found.withColumn("_longest", longest)
    length, period = F.col("_longest")["length"], F.col("_longest")["period"]
    return told.select(
        id_col,
        F.size("runs").cast("long").alias("n_runs"),
        F.col("_longest")["start"].alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("1000 * _longest.length div _longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
