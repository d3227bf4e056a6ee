"""Centroid clustering against a plain version that measures every distance."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.llm import clustering

SCHEMA = "vec_id bigint, embedding array<float>, cluster int, cells string"


def brute_force(vectors, start, rounds):
    centroids = vectors[start].copy()

    def measure():
        distances = np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)
        return distances.argmin(axis=1), distances.min(axis=1)

    for _ in range(rounds):
        nearest, _ = measure()
        for k in set(nearest.tolist()):
            own = vectors[nearest == k]
            centroids[k] = own.sum(axis=0) // len(own)
    return (*measure(), centroids)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_clusters_match_brute_force(spark, spread):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(9, 10))[rng.integers(9, size=2000)] + spread * rng.normal(size=(2000, 10))).astype(np.float32)
    vectors[::5] = vectors[0]
    vectors[7] = 1e6
    rows = spark.createDataFrame([(i, v.tolist(), 1, "") for i, v in enumerate(vectors)], SCHEMA).repartition(6)
    found, centroids = clustering.cluster(clustering.whole_vectors(rows, 10), F.col("vec_id"), 12, 4, 10)
    whole = np.floor(256 * np.minimum(vectors.astype(float), clustering.LARGEST / 256)).astype(np.int64)
    clusters, distances, expected = brute_force(whole, np.arange(12), 4)
    assert sorted(map(tuple, found.collect())) == list(zip(range(2000), clusters.tolist(), distances.tolist()))
    assert centroids.tolist() == expected.tolist()


def test_bounds_hold_and_tell_clusters_apart():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-200, 200, size=(500, 6)) + np.repeat([[0], [2000]], 250, axis=0)
    centroids = vectors[[0, 300]]
    borders = np.linspace(vectors.min(axis=0), vectors.max(axis=0), 17)[1:-1].T.astype(int)
    cells = clustering.Approximation(borders, vectors.min(axis=0), vectors.max(axis=0))
    tables = cells.tables(centroids)
    own = cells.cells(vectors)
    least, greatest = (sum(t[d][own[:, d]] for d in range(6)) for t in tables)
    exact = np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    assert (least <= exact).all() and (exact <= greatest).all()
    assert (clustering.possible(own, tables).sum(axis=1) == 1).all()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    bad = [None, [], [1.0], [1.0, None], [nan, 1.0], [1.0, inf], [1.0, 2.0, 3.0]]
    good = [(20, [0.0, 0.0]), (21, [-0.001, 3e38]), (None, [5.0, 5.0]), (20, [0.0, 0.0])]
    rows = [(i, v, 0, "") for i, v in [*enumerate(bad), *good]]
    found, centroids = clustering.cluster(clustering.whole_vectors(spark.createDataFrame(rows, SCHEMA), 2), F.col("vec_id"), 4, 2, 2)
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in found.collect()), key=str) == [(20, 0, 0), (20, 0, 0), (21, 2, 0), (None, 3, 0)]
    assert centroids.tolist() == [[0, 0], [0, 0], [-1, clustering.LARGEST], [1280, 1280]]
    empty, none = clustering.cluster(clustering.whole_vectors(spark.createDataFrame([], SCHEMA), 2), F.col("vec_id"), 4, 2, 2)
    assert empty.count() == 0 and len(none) == 0
