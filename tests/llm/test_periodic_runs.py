"""Periodic runs against a search over all periods and starts; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pandas as pd
import pytest

from lootlake.llm.periodic_runs import find_runs, periodic_runs, run_summaries


def all_runs(words: list, least_words: int = 6, least_periods: int = 4) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start : end + period]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if end > start and len(run) >= max(least_words, least_periods * period) and not smaller:
                found.append((start, len(run), period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (9, 3)])
def test_runs_equal_a_full_search(limits):
    rng, total = random.Random(3), 0
    for _ in range(1500):
        n, letters = rng.randrange(1, 60), rng.choice([1, 2, 2, 3, 6])
        words = [rng.randrange(letters) for _ in range(n)]
        if rng.random() < 0.5:
            start = rng.randrange(n)
            period = 1 + (n - start) // rng.randrange(3, 11)
            words = [words[i] if i < start else words[start + (i - start) % period] for i in range(n)]
        expected = all_runs(words, *limits)
        total += len(expected)
        assert find_runs(pd.factorize(pd.Series(words))[0], *limits) == expected
    assert total > 500


def test_texts_and_their_summaries(spark):
    rng = random.Random(4)
    prose = [rng.choice(["ba", "Ba", "li", "mo", "né"]) for _ in range(400)]
    texts = [None, "", " \t\n", "one", "no " * 5, "no " * 6, "a b " * 4, "x y " * 20000, " ".join(prose), " ".join(prose[:9] * 30), "no " * 6]
    rows = [(None if k == 3 else k % 9, t, "r", 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, length int")

    def told(doc_id, text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None, None, None)
        return (
            doc_id, len(runs), start, length, period, 1000 * length // period if runs else None,
            digest("".join(f"{s},{n},{p}\n" for s, n, p in runs)), digest(" ".join(w for i, w in enumerate(words) if i not in repeated)),
        )

    found = run_summaries(periodic_runs(docs)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(repr(told(r[0], r[1])) for r in rows)
    assert periodic_runs(docs.where("false")).count() == 0
