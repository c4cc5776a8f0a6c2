"""Clusters of vectors around centroids, in whole numbers, so that every run gives the same.

A vector's distance to a centroid follows from their dot product.  Each vector keeps its dot
products with all centroids in a stored table.  A round moves the centroids a little, and only
in some components; the dot products change by just those components.  All sums are of
integers and exact, so they never drift from products computed anew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lootlake.llm.common import forget, store

#: Components beyond this size could overflow a distance of 64 bits.
LARGEST = 1 << 27


class Clusters(NamedTuple):
    """Result of cluster_vectors."""

    members: DataFrame  # (id, cluster, distance): nearest centroid of each vector and the squared distance to it
    centroids: list[list[int]]


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int, scale: int) -> DataFrame:
    """(id, point): floor(scale * component) of each vector that has all its components, none missing or infinite."""
    component = lambda x: x.cast("double")
    bad = lambda x: x.isNull() | F.isnan(component(x)) | (F.abs(component(x)) == float("inf"))
    fits = lambda x: F.abs(component(x) * scale) < LARGEST
    whole = lambda x: F.when(fits(x), F.floor(component(x) * scale)).otherwise(F.raise_error(F.lit("a component is too large")).cast("bigint"))
    complete = F.when(F.size(vector_col) == dimensions, ~F.exists(vector_col, bad)).otherwise(False)
    return vectors.where(complete).select(F.col(id_col).alias("id"), F.transform(vector_col, whole).alias("point"))


def first_centroids(points: DataFrame, count: int, seed: int) -> np.ndarray:
    """The `count` points whose ids have the smallest SHA-256 with the seed before them, in that order."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.orderBy(drawn.asc_nulls_last(), "point").limit(count).collect()
    return np.array([r["point"] for r in first], np.int64)


def assign(state: DataFrame, centroids: np.ndarray, change: np.ndarray) -> DataFrame:
    """(id, point, dots, cluster, distance) after the centroids moved by `change` to where they are now."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moved = [(k, np.flatnonzero(step), step[step != 0]) for k, step in enumerate(change) if step.any()]
        for batch in batches:
            points, dots = (batch[name].flatten().to_numpy().reshape(batch.num_rows, -1) for name in ("point", "dots"))
            dots = dots.copy()
            for k, components, step in moved:
                dots[:, k] += points[:, components] @ step
            distances = (points * points).sum(1)[:, None] - 2 * dots + (centroids * centroids).sum(1)
            nearest = distances.argmin(1)  # the first of equally near ones
            offsets = pa.array(np.arange(0, dots.size + 1, dots.shape[1], dtype=np.int32))
            columns = [
                *(batch[name] for name in ("id", "point")),
                pa.ListArray.from_arrays(offsets, pa.array(dots.ravel())),
                pa.array(nearest.astype(np.int32)),
                pa.array(distances[np.arange(len(nearest)), nearest]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "point", "dots", "cluster", "distance"])

    id_type = state.schema["id"].dataType.simpleString()
    return state.select("id", "point", "dots").mapInArrow(
        rows, f"id {id_type}, point array<bigint>, dots array<bigint>, cluster int, distance bigint"
    )


def mean_points(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to its vectors' mean, rounded down; those without vectors stay."""
    sums = [F.sum(F.get("point", F.lit(j))).alias(f"s{j}") for j in range(centroids.shape[1])]
    moved = centroids.copy()
    for cluster, count, *total in state.groupBy("cluster").agg(F.count("*"), *sums).collect():
        moved[cluster] = [t // count for t in total]
    return moved


def cluster_vectors(
    vectors: DataFrame,
    count: int = 40,
    rounds: int = 5,
    seed: int = 0,
    dimensions: int = 64,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> Clusters:
    """Clusters of all vectors with `dimensions` components, none of them null, NaN or infinite; others are left out.

    Components count as floor(scale * component); one beyond LARGEST raises an error.  The centroids start
    as `count` of the vectors, chosen by a seeded hash of their ids, or as all if there are fewer; rows without an
    id are chosen last.  Each round assigns every vector to its nearest centroid and moves the
    centroids to the mean of their vectors; then the vectors are assigned once more.  Rows that share an id
    count one by one.
    """
    points = store(whole_vectors(vectors, id_col, vector_col, dimensions, scale), "whole-vectors")
    centroids = first_centroids(points, count, seed)
    if not len(centroids):
        none = points.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance"))
        return Clusters(none, [])
    state = points.withColumn("dots", F.array_repeat(F.lit(0).cast("bigint"), len(centroids)))
    change = centroids  # from 0, where all dot products are 0
    for k in range(rounds + 1):
        state, before = store(assign(state, centroids, change), "vector-clusters"), points if not k else state
        forget(before)
        if k < rounds:
            moved = mean_points(state, centroids)
            centroids, change = moved, moved - centroids
    return Clusters(state.select(F.col("id").alias(id_col), "cluster", "distance"), centroids.tolist())
