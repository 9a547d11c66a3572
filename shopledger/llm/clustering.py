"""Centroid clustering that rules out centroids by Ptolemy's inequality.

The distances of every vector to a few fixed pivots are worked out once.  For two pivots p
and s, a vector v and a centroid c, |vp * cs - vs * cp| / ps is never more than the distance
of v and c.  So most centroids are ruled out without looking at the vector, and only the
others are compared in full.  All results are exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.storage import stored

PIVOTS = 5

# Components up to this size keep squared distances of 4,096 dimensions within 63 bits.
LARGEST = 1 << 24

# Relative error that a bound may have picked up from rounding; it is taken off.
ROUNDING = 1e-12


def integer_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and the components times ``scale``, rounded down, of all vectors of that size.

    A vector with a null, infinite or undefined component, or with one that exceeds the
    largest allowed after scaling, is left out.
    """
    components = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) <= LARGEST, F.lit(False)))
    return vectors.where((F.size("embedding") == dimensions) & usable).select("vec_id", components.alias("vector"))


def distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances, exact."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def ptolemaic_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Lower bounds of the squared distances of vectors (rows) and centroids (columns), rounded down."""
    own = np.sqrt([distances(centroids, pivot) for pivot in pivots])
    bounds = np.zeros((len(to_pivots), len(centroids)))
    for p, s in combinations(range(len(pivots)), 2):
        apart = np.sqrt(distances(pivots[p:p + 1], pivots[s]))[0]
        if apart:
            a, b = np.outer(to_pivots[:, p], own[s]), np.outer(to_pivots[:, s], own[p])
            np.maximum(bounds, (np.abs(a - b) - ROUNDING * (a + b)) / apart, out=bounds)
    return bounds * bounds * (1 - ROUNDING)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray,
            pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equally near ones, and its squared distance."""
    bounds = ptolemaic_bounds(to_pivots, centroids, pivots)
    cluster = bounds.argmin(1)
    apart = vectors - centroids[cluster]
    distance = np.einsum("ij,ij->i", apart, apart)
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero((bounds[:, number] <= distance) & (cluster != number))
        found = distances(vectors[left], centroid)
        nearer = (found < distance[left]) | (found == distance[left]) & (number < cluster[left])
        cluster[left[nearer]], distance[left[nearer]] = number, found[nearer]
    return cluster, distance


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, dimensions)


def _with_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` and their distances ``to_pivots``."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch["vector"], pivots.shape[1])
            apart = np.sqrt([distances(own, pivot) for pivot in pivots]).T
            lists = pa.FixedSizeListArray.from_arrays(pa.array(apart.ravel()), len(pivots)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "to_pivots"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(measure, f"vec_id {kind}, vector array<long>, to_pivots array<double>")


def _moved(vectors: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The mean of every centroid's vectors, rounded down; a centroid without any stays."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            own = _matrix(batch["vector"], centroids.shape[1])
            cluster, _ = nearest(own, _matrix(batch["to_pivots"], len(pivots)), centroids, pivots)
            counts += np.bincount(cluster, minlength=len(centroids))
            for number in np.unique(cluster):
                sums[number] += own[cluster == number].sum(0)
        cluster, at = (x.ravel() for x in np.indices(centroids.shape))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (cluster, at, sums.ravel(), counts[cluster])],
                                         ["cluster", "at", "total", "n"])

    totals = vectors.select("vector", "to_pivots").mapInArrow(
        add_up, "cluster long, at long, total long, n long").groupBy("cluster", "at").agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0")
    moved = centroids.copy()
    for row in totals.collect():  # one row for each centroid and component
        moved[row.cluster, row.at] = row.total // row.n
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64,
                    scale: int = 64) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors (``vec_id, embedding``) to centroids that move ``rounds`` times.

    Components are multiplied by ``scale`` and rounded down.  The first centroids are the
    vectors whose ``1:<vec_id>`` has the least SHA-256; a null id comes last.  Returns
    ``vec_id, cluster, distance`` (squared, in scaled units) and the final centroids.
    Vectors of another size or with a component that is null, not finite or beyond 2**24
    after scaling are left out.  Repeated rows count as often as they occur.  Of equally near
    centroids the first is taken.  With fewer vectors than clusters there are fewer centroids,
    and without any the result is empty.
    """
    whole = integer_vectors(vectors, dimensions, scale)
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = whole.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row.vector for row in first], np.int64).reshape(-1, dimensions)
    if not len(centroids):
        return whole.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    pivots = centroids[:PIVOTS]
    measured = stored(_with_pivots(whole, pivots), "vectors")
    for _ in range(rounds):
        centroids = _moved(measured, centroids, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_matrix(batch["vector"], dimensions),
                                        _matrix(batch["to_pivots"], len(pivots)), centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    kind = measured.schema["vec_id"].dataType.simpleString()
    return measured.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), centroids
