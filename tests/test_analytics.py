"""Approximate, graph and learned reports against brute-force results on the sf0.01 tables."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lootlake.plans import reports
from lootlake.plans.activity import typed_unlocks
from lootlake.plans.catalog import current_price_catalog
from lootlake.plans.silver import clean_games, clean_prices
from lootlake.sources.feeds import read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_approx_players_within_bounds(spark, root):
    approx = reports.approx_players_per_game(spark, root)
    t = typed_unlocks(read_table(spark, root, "unlocks")).where(
        F.col("playerid").isNotNull() & F.col("day").isNotNull() & F.col("gameid").isNotNull()
    )
    exact = t.groupBy("console", "gameid", F.trunc("day", "month").alias("month")).agg(
        F.count_distinct("playerid").alias("exact")
    )
    rows = approx.join(exact, ["console", "gameid", "month"], "full").collect()
    assert all(r.exact is not None and r.approx_players is not None for r in rows)
    errors = [abs(r.approx_players - r.exact) / r.exact for r in rows]
    assert all(r.approx_players == r.exact for r in rows if r.exact <= 100)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_top_achievements_bounds(spark, root):
    unlocks = read_table(spark, root, "unlocks")
    n = unlocks.count()
    exact = {(r.source, r.achievementid): r["count"] for r in unlocks.groupBy("source", "achievementid").count().collect()}
    got = {(r.source, r.achievementid): r.approx_count for r in reports.approx_top_achievements(spark, root).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    for k, c in got.items():
        assert exact[k] >= 0.005 * n
        assert exact[k] <= c <= exact[k] + 0.001 * n


def test_approx_price_quantiles_rank_tolerance(spark, root):
    games = clean_games(read_table(spark, root, "games"))
    catalog = current_price_catalog(clean_prices(read_table(spark, root, "price_quotes")))
    genres = games.select(
        F.col("platform").alias("console"), F.col("gameid").cast("bigint").alias("gameid"), F.explode("genres").alias("genre")
    ).distinct()
    prices = defaultdict(list)
    for r in genres.join(catalog, ["console", "gameid"]).collect():
        prices[(r.console, r.genre)].append(r.price)
    got = reports.approx_price_quantiles(spark, root).collect()
    assert {(r.console, r.genre) for r in got} == set(prices)
    for r in got:
        values = sorted(prices[(r.console, r.genre)])
        n = len(values)
        assert r.games == n
        slack = max(1, 0.01 * n)
        for q, v in ((0.5, r.median_price), (0.9, r.p90_price)):
            assert v in values
            ranks = [i for i, x in enumerate(values) if x == v]
            assert any(abs(i - q * n) <= slack + 1 for i in ranks)


def test_studio_components_match_union_find(spark, root):
    games = clean_games(read_table(spark, root, "games"))
    names = defaultdict(set)
    for r in games.select("unique_gameid", "developers", "publishers").collect():
        names[r.unique_gameid] |= {x for x in r.developers + r.publishers if x != "N/A"}
    parent = {g: g for g in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = defaultdict(list)
    for g, ns in names.items():
        for n in ns:
            by_name[n].append(g)
    for members in by_name.values():
        for g in members[1:]:
            a, b = find(members[0]), find(g)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = defaultdict(list)
    for g in names:
        comps[find(g)].append(g)
    expected = {g: (min(m), len(m)) for m in comps.values() for g in m}
    got = {r.unique_gameid: (r.component_id, r.component_size) for r in reports.studio_components(spark, root).collect()}
    assert got == expected


def test_player_segments_laws(spark, root):
    seg = reports.player_segments(spark, root)
    rows = seg.collect()
    keys = [(r.console, r.playerid) for r in rows]
    assert len(keys) == len(set(keys))
    assert {r.segment for r in rows} == set(range(6))
    cols = ["log_unlocks", "active_days", "games", "library_size"]
    x = np.array([[float(getattr(r, c)) for c in cols] for r in rows])
    z = (x - x.mean(axis=0)) / np.where(x.std(axis=0, ddof=1) > 0, x.std(axis=0, ddof=1), 1)
    labels = np.array([r.segment for r in rows])
    means = np.array([z[labels == k].mean(axis=0) for k in range(6)])
    nearest = np.argmin(((z[:, None, :] - means[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == labels).mean() >= 0.95
