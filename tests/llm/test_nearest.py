"""Vector search against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.llm import nearest

SCHEMA = "vec_id bigint, embedding array<float>, query int, list int"


def brute_force(ids, vectors, query, count=10):
    distances = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
    order = [i for i in np.lexsort((ids, distances)) if i != query]
    return [(int(ids[i]), float(distances[i])) for i in order[:count]]


def test_recall_and_equal_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "CHUNK", 300)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 24))
    vectors = (centres[rng.integers(12, size=3000)] + 0.5 * rng.normal(size=(3000, 24))).astype(np.float32)
    vectors[::4] = vectors[0]
    ids = rng.permutation(3000)
    rows = [(int(i), v.tolist(), 1, 1) for i, v in zip(ids, vectors)]
    found = {}
    for r in nearest.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    hits = 0
    for at in np.flatnonzero(ids % 20 == 0):
        own = sorted(found[int(ids[at])])
        assert [rank for rank, _, _ in own] == list(range(1, 11))
        expected = brute_force(ids, vectors.astype(float), at)
        if at % 4 == 0:
            assert [i for _, i, _ in own] == [i for i, _ in expected]
        hits += len({i for _, i, _ in own} & {i for i, _ in expected})
    assert hits >= 0.95 * 10 * len(found) and len(found) == 150


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    bad = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [1.0, inf], [1.0]]
    rows = [(i, v, 0, 0) for i, v in enumerate(bad)] + [(10, [1.0, 0.0], 0, 0), (11, [0.0, 1.0], 0, 0), (12, [1.0, 0.0], 0, 0),
                                                        (10, [1.0, 0.0], 0, 0), (None, [1.0, 1.0], 0, 0)]
    found = nearest.nearest(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == [
        (10, 1, 12), (10, 2, 11), (11, 1, 10), (11, 2, 12), (12, 1, 10), (12, 2, 11)]
    assert found[0].score == pytest.approx(0) or found[0].score == pytest.approx(2**0.5)
    assert nearest.nearest(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_ten_neighbours_though_a_list_holds_few_and_lengths_differ(spark):
    """Tight clusters far apart, most of them smaller than what a query asks for, and one longer vector."""
    rng = np.random.default_rng(6)
    sizes = [4] * 100 + [800] * 3
    centres = np.repeat(100 * rng.normal(size=(len(sizes), 16)), sizes, axis=0)
    vectors = (centres + 0.01 * rng.normal(size=centres.shape)).astype(np.float32)
    rows = [(i, v.tolist(), 0, 0) for i, v in enumerate(vectors)] + [(9999, [1.0] * 17, 0, 0)]
    rows += [(0, [500.0] * 16, 0, 0)]  # a second vector of id 0; the lower one counts
    found = {}
    for r in nearest.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 3 == 0).collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, len(vectors), 3)) and {len(own) for own in found.values()} == {10}
    ids = np.arange(len(vectors))
    hits = sum(len({i for i, _ in brute_force(ids, vectors.astype(float), q)} & set(found[q])) for q in found)
    assert hits >= 0.9 * 10 * len(found)
    assert {1, 2, 3} <= set(found[0])
