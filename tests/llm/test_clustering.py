"""Clusters against comparing every vector with every centroid."""

from __future__ import annotations

import hashlib

import numpy as np

from shopledger.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, vector string, cluster string, to_pivots string"


def all_distances(vectors, centroids):
    return ((vectors[:, None] - centroids) ** 2).sum(2)


def test_clusters_equal_those_of_all_distances(spark):
    random_ = np.random.default_rng(4)
    centres = random_.normal(0, 1, (6, 8))
    values = (centres[random_.integers(0, 6, 400)] + random_.normal(0, 0.2, (400, 8))).astype(np.float32)
    values[50:60] = values[50]
    usable = [(i, value.tolist(), *["clash"] * 3) for i, value in enumerate(values)]
    odd = [[1.0] * 7, None, [], [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8, [3e30] * 8]
    rows = usable + [(1000 + i, value, None, None, None) for i, value in enumerate(odd)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found, centroids = clustering.cluster_vectors(df, clusters=5, rounds=3, dimensions=8, scale=64)

    vectors = np.floor(values.astype(float) * 64).astype(np.int64)
    order = sorted(range(400), key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    want = vectors[order[:5]]
    for _ in range(3):
        cluster = all_distances(vectors, want).argmin(1)
        want = np.array([vectors[cluster == c].sum(0) // max(1, (cluster == c).sum()) if (cluster == c).any() else old
                         for c, old in enumerate(want)])
    apart = all_distances(vectors, want)
    assert (centroids == want).all()
    assert sorted(map(tuple, found.collect())) == [(i, d.argmin(), d.min()) for i, d in enumerate(apart)]


def test_bounds_never_exceed_distances():
    vectors = np.random.default_rng(2).integers(-60, 60, (300, 64))
    centroids, pivots = vectors[:16], vectors[20:25]
    to_pivots = np.sqrt(all_distances(vectors, pivots))
    assert (clustering.ptolemaic_bounds(to_pivots, centroids, pivots) <= all_distances(vectors, centroids)).all()


def test_few_and_no_vectors(spark):
    same = [(i, [0.5, -0.5], None, None, None) for i in (1, 1, None)]
    found, centroids = clustering.cluster_vectors(spark.createDataFrame(same, SCHEMA), dimensions=2)
    assert [tuple(r) for r in found.orderBy("vec_id").collect()] == [(None, 0, 0), (1, 0, 0), (1, 0, 0)]
    assert len(centroids) == 3
    found, centroids = clustering.cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0 and len(centroids) == 0
