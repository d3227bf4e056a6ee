"""Clusters of vectors: centroids refined round by round, with distances read off compressed vectors.

Beside each vector stands an approximation: the cell it falls into in every dimension, a
few bits each.  For a round's centroids, two tables give the least and the greatest distance
that each cell can have in its dimension.  Summed over the dimensions they bound a vector's
distance to every centroid.  A centroid whose least distance is above another's greatest is out, and only
where several remain is the vector itself fetched and measured.

Vectors are rounded to integers and all arithmetic is exact, so the result doesn't
depend on how rows are dealt out.  Between rounds only the sums of each cluster leave the workers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.common import stored
from pricelens.sources.tables import read_table

CLUSTERS, ROUNDS, DIMENSIONS = 40, 5, 64
#: Steps per unit that components are rounded down to.  Larger ones count as LARGEST, so that squared distances fit 64 bits.
STEPS, LARGEST = 256, 1 << 27
#: Cells per dimension, 7 bits each.  On vectors without any clusters, 5 bits leave 96 % of them to be measured, 6 bits 90 %,
#: 7 bits 51 %.
CELLS = 1 << 7


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, id_column: str = "vec_id",
                  vector_column: str = "embedding") -> DataFrame:
    """``vec_id`` and the integer ``vector`` of rows with ``dimensions`` components, none null or non-finite."""
    vector = F.col(vector_column)
    valid = (F.size(vector) == dimensions) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def steps(x: Column) -> Column:
        return F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), STEPS * x.cast("double"))))

    return vectors.filter(valid).select(F.col(id_column).alias("vec_id"), F.transform(vector, steps).alias("vector"))


class Approximation:
    """Cells of equal width per dimension, but for the outer ones, which reach as far as the vectors do."""

    def __init__(self, borders: np.ndarray, lowest: np.ndarray, highest: np.ndarray):
        """``borders``: by dimension, the lowest value of each cell but the first."""
        self.borders = borders
        self.first = np.column_stack([lowest, borders])
        self.last = np.column_stack([borders - 1, highest])

    @classmethod
    def of_table(cls, vectors: DataFrame, dimensions: int) -> Approximation:
        values = [F.col("vector")[d] for d in range(dimensions)]
        usual, lowest, highest = map(np.array, vectors.agg(
            F.array(*[F.percentile_approx(v, [0.001, 0.999], 2000) for v in values]),
            F.array(*[F.min(v) for v in values]), F.array(*[F.max(v) for v in values])).first())
        width = (usual[:, 1:] - usual[:, :1]) / CELLS
        return cls((usual[:, :1] + width * np.arange(1, CELLS)).astype(np.int64), lowest, highest)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's cells as bytes."""
        found = [np.searchsorted(borders, vectors[:, d], side="right") for d, borders in enumerate(self.borders)]
        return np.stack(found, axis=1).astype(np.uint8)

    def tables(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared distance by dimension, cell and centroid."""
        below = self.first[:, :, None] - centroids.T[:, None, :]
        above = centroids.T[:, None, :] - self.last[:, :, None]
        return np.maximum(0, np.maximum(below, above)) ** 2, np.maximum(abs(below), abs(above)) ** 2


def possible(cells: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Whether each centroid can be a vector's nearest, as far as its cells tell."""
    least, greatest = (sum(by_cell[cells[:, d]] for d, by_cell in enumerate(table)) for table in tables)
    return least <= greatest.min(axis=1, keepdims=True)


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """The vectors that aren't null, a row each."""
    return vectors.flatten().to_numpy().reshape(len(vectors) - vectors.null_count, -1)


def cells_of(approximation: Approximation) -> Column:
    def convert(vectors: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in approximation.cells(_matrix(vectors))], pa.binary())

    return F.arrow_udf(convert, "binary")("vector")


def with_cluster(table: DataFrame, approximation: Approximation, centroids: np.ndarray) -> DataFrame:
    """Adds ``cluster``, the nearest centroid's number; of equally near ones the lowest."""
    tables = approximation.tables(centroids)

    def from_cells(cells: pa.Array) -> pa.Array:
        near = possible(np.frombuffer(b"".join(cells.to_pylist()), np.uint8).reshape(len(cells), -1), tables)
        return pa.array(near.argmax(axis=1), pa.int32(), mask=near.sum(axis=1) > 1)

    def from_vectors(vectors: pa.Array) -> pa.Array:
        found = np.zeros(len(vectors), dtype=np.int32)
        if vectors.null_count < len(vectors):
            own = _matrix(vectors)
            found[vectors.is_valid().to_numpy(zero_copy_only=False)] = np.stack(
                [((own - c) ** 2).sum(axis=1) for c in centroids], axis=1).argmin(axis=1)
        return pa.array(found)

    told = table.withColumn("told", F.arrow_udf(from_cells, "int")("cells"))
    measured = F.arrow_udf(from_vectors, "int")(F.when(F.col("told").isNull(), F.col("vector")))
    return told.withColumn("cluster", F.coalesce("told", measured)).drop("told")


def cluster(vectors: DataFrame, first: Column, clusters: int = CLUSTERS, rounds: int = ROUNDS,
            dimensions: int = DIMENSIONS) -> tuple[DataFrame, np.ndarray]:
    """``(vec_id, cluster, distance)`` of :func:`whole_vectors` rows, and the final centroids.

    The ``clusters`` vectors lowest by ``first`` are the first centroids (nulls last, ties by vector).  Each round moves every
    centroid to the floor of its vectors' mean; one without vectors stays.  Distance is squared.
    """
    dimension = range(dimensions)
    start = vectors.orderBy(first.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r.vector for r in start], dtype=np.int64)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), centroids
    approximation = Approximation.of_table(vectors, dimensions)
    table = stored(vectors.withColumn("cells", cells_of(approximation)), "compressed-vectors")
    for _ in range(rounds):
        sums = with_cluster(table, approximation, centroids).groupBy("cluster").agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(F.col("vector")[d]) for d in dimension])
        for number, n, *total in sums.collect():
            centroids[number] = [t // n for t in total]
    places = F.array(*[F.array(*map(F.lit, c)) for c in centroids.tolist()])
    squares = F.zip_with("vector", places[F.col("cluster")], lambda x, c: (x - c) * (x - c))
    return with_cluster(table, approximation, centroids).select(
        "vec_id", "cluster", F.aggregate(squares, F.lit(0).cast("bigint"), lambda s, x: s + x).alias("distance")), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding, and how tight the clusters are.

    The first centroids are drawn by the SHA-256 of their ids.  A sum of distances beyond 64 bits is null.
    """
    draw = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found, centroids = cluster(whole_vectors(read_table(spark, data_dir, "embeddings")), draw)
    found = stored(found, "clusters")
    texts = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())],
                                  "cluster int, centroid string")
    tight = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = found.agg(F.try_sum("distance").alias("inertia"))
    clusters = tight.join(texts, "cluster").crossJoin(total)
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centroid", 256).alias("centroid_sha256"))
