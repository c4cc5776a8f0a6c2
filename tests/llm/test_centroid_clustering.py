"""Clusters of vectors against whole-number arithmetic in plain Python, with all distances computed anew."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from lootlake.llm.centroid_clustering import LARGEST, cluster_vectors


def clusters_of(rows, count, rounds, seed, dimensions):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1])
    centroids = [list(v) for _, v in sorted(kept, key=order)[:count]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    for k in range(rounds + 1):
        near = [min((distance(v, c), n) for n, c in enumerate(centroids)) for _, v in kept]
        for n in range(len(centroids) if k < rounds else 0):
            own = [v for (_, v), (_, of) in zip(kept, near, strict=True) if of == n]
            if own:
                centroids[n] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return [(i, n, d) for (i, _), (d, n) in zip(kept, near, strict=True)], centroids


def vectors(spark, rows):
    return spark.createDataFrame([(*r, "x", 2) for r in rows], "vec_id long, embedding array<float>, point string, cluster int")


@pytest.mark.parametrize("count", [3, 8, 500])
def test_equals_plain_arithmetic(spark, count):
    rng = random.Random(count)
    rows = [(k, [rng.choice([-0.5, 0.25, 1.0, 2.5]) + rng.randrange(5) / 64 for _ in range(4)]) for k in range(90)]
    rows += [(90 + k, rows[0][1]) for k in range(30)]  # equal vectors, and more centroids than different ones
    rows += [(7, rows[1][1]), (7, rows[2][1]), (None, rows[3][1]), (None, [0.0] * 4)]
    rows += [(200, None), (201, []), (202, [1.0] * 3), (203, [1.0, None, 1.0, 1.0]), (204, [math.nan] * 4), (205, [math.inf, 0.0, 0.0, 0.0])]
    found = cluster_vectors(vectors(spark, rows), count, rounds=4, seed=2, dimensions=4)
    expected, centroids = clusters_of(rows, count, 4, 2, 4)
    assert found.centroids == centroids
    assert sorted(map(repr, map(tuple, found.members.collect()))) == sorted(map(repr, expected))


def test_no_vectors(spark):
    found = cluster_vectors(vectors(spark, [(1, None)]), dimensions=4)
    assert found.members.columns == ["vec_id", "cluster", "distance"] and found.members.count() == 0 and found.centroids == []


def test_a_component_that_could_overflow_is_an_error(spark):
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(vectors(spark, [(1, [float(LARGEST), 0.0, 0.0, 0.0])]), dimensions=4)
