"""Nearest neighbours: an inverted file whose lists are scanned a few dimensions at a time.

Vectors are put into lists by their nearest centre, and a query probes the lists
whose centres are nearest to it.  Vectors are randomly rotated, so a few
dimensions already tell much about a distance.  Within a list, distances grow block of
columns by block; a test after each drops the candidates that are almost surely
farther than the best found so far.  What remains is measured exactly on the
original vectors.

Centres, rotation and the number of lists to probe come from a bounded sample;
every vector is in a list.  Of equal vectors only the lowest ids can be among the
nearest of anything, so a vector that is repeated without end costs no more than a few.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import _parse_datatype_string

from pricelens.llm.common import stored
from pricelens.sources.tables import read_table

NEIGHBOURS = 10
#: Vectors to learn from, and the recall to plan for on them.
SAMPLE, PLANNED_RECALL = 20_000, 0.98
#: Vectors of a list scanned together, and queries that scan them together.
CHUNK = 4096
#: Columns read between two tests, and how sure a test has to be: larger drops fewer.
COLUMNS, CAUTION = 16, 2.1


@dataclass
class Index:
    rotation: np.ndarray
    centres: np.ndarray
    probes: int

    def nearest_lists(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` lists whose centres are nearest to each vector, nearest first."""
        distances = (self.centres**2).sum(axis=1) - 2 * vectors @ self.centres.T
        if count == 1:
            return distances.argmin(axis=1)[:, None]
        return np.argsort(distances, axis=1, kind="stable")[:, :count]

    def lists_to_probe(self, vectors: np.ndarray, sizes: np.ndarray, wanted: int) -> list[np.ndarray]:
        """The nearest lists of each vector: as many as planned, and more until they hold ``wanted`` vectors."""
        order = self.nearest_lists(vectors, len(self.centres))
        enough = (np.cumsum(sizes[order], axis=1) < wanted).sum(axis=1) + 1
        return [lists[:n] for lists, n in zip(order, np.maximum(enough, self.probes))]


def fit(sample: np.ndarray, size: int, neighbours: int = NEIGHBOURS, seed: int = 0) -> Index:
    """An index for ``size`` vectors like those in ``sample``.

    Has about ``sqrt(size)`` lists, as far as the sample describes them, and probes as many
    as hold PLANNED_RECALL of the sample's own nearest neighbours.
    """
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0]
    lists = max(1, min(int(size**0.5), len(sample) // 20))
    centres = sample[rng.choice(len(sample), lists, replace=False)]
    index = Index(rotation, centres, lists)
    for _ in range(10):
        own = index.nearest_lists(sample, 1)[:, 0]
        counts = np.bincount(own, minlength=lists)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        index.centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], index.centres)
    own = index.nearest_lists(sample, 1)[:, 0]
    tried = rng.choice(len(sample), min(500, len(sample)), replace=False)
    distances = (sample**2).sum(axis=1) - 2 * sample[tried] @ sample.T
    distances[np.arange(len(tried)), tried] = np.inf
    found = np.argsort(distances, axis=1)[:, :neighbours]
    places = np.argsort(index.nearest_lists(sample[tried], lists), axis=1)  # of each list in a query's order
    needed = np.sort(np.take_along_axis(places, own[found], axis=1).ravel())
    index.probes = int(needed[min(len(needed) - 1, int(PLANNED_RECALL * len(needed)))]) + 1
    return index


def scan(query: np.ndarray, rotated_query: np.ndarray, vectors: np.ndarray, rotated: np.ndarray, ids: np.ndarray,
         wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact distances of the nearest ``wanted`` vectors of a list, ties to lower ids.

    ``rotated`` holds the vectors by column.  The first vectors are measured in full to have something to beat.
    """
    def exact(rows: np.ndarray | slice) -> np.ndarray:
        return np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))

    alive = np.arange(len(ids))
    if len(ids) > 4 * wanted:
        best = np.partition(exact(slice(0, 4 * wanted)), wanted - 1)[wanted - 1]
        partial, size = np.zeros(len(ids)), len(rotated)
        for start in range(0, size, COLUMNS):
            end = min(size, start + COLUMNS)
            partial += ((rotated[start:end, alive] - rotated_query[start:end, None]) ** 2).sum(axis=0)
            margin = 1 + (CAUTION / end**0.5 if end < size else 1e-9)
            near = partial * (size / end) <= (best * margin) ** 2 + 1e-12
            alive, partial = alive[near], partial[near]
    distances = exact(alive)
    order = np.lexsort((ids[alive], distances))[:wanted]
    return ids[alive][order], distances[order]


def _searcher(index: Index, wanted: int):
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query": [], "vec_id": [], "score": []}).astype({"query": "int64", "vec_id": "int64"})]
        if len(vectors) and len(queries):
            own, ids = np.stack(vectors["vector"].tolist()).astype(float), vectors["vec_id"].to_numpy()
            rotated = np.ascontiguousarray((own @ index.rotation).T)
            asked = np.stack(queries["vector"].tolist()).astype(float)
            for name, query, turned in zip(queries["vec_id"], asked, asked @ index.rotation):
                near, distances = scan(query, turned, own, rotated, ids, wanted)
                found.append(pd.DataFrame({"query": name, "vec_id": near, "score": distances}))
        return pd.concat(found)

    return search


def _of_vectors(function, returns: str) -> Column:
    """A column worked out for whole batches of ``vector`` at a time."""
    kind = to_arrow_type(_parse_datatype_string(returns))

    def convert(batch: pa.Array) -> pa.Array:
        return pa.array(function(batch.flatten().to_numpy().reshape(len(batch), -1)) if len(batch) else [], kind)

    return F.arrow_udf(convert, returns)("vector")


def nearest(vectors: DataFrame, is_query, neighbours: int = NEIGHBOURS, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row where ``is_query`` holds, its nearest other rows.

    Score is the Euclidean distance; ties go to the lower id.  Vectors that are null, zero,
    of another length than most, or hold null or non-finite components take no part, nor do
    null ids.  Repeated rows count once; of different vectors with one id the lowest counts.  Other columns
    are ignored.
    """
    empty = "query_id bigint, rank int, vec_id bigint, score double"
    vector = F.col(vector_column)
    valid = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists(vector, lambda x: x != 0))
    rows = vectors.filter(valid & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("bigint").alias("vec_id"), vector.cast("array<double>").alias("vector"), is_query.alias("asks"))
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if not length:
        return vectors.sparkSession.createDataFrame([], empty)
    row = F.min(F.struct("vector", "asks")).alias("row")
    rows = stored(rows.filter(F.size("vector") == length["length"]).groupBy("vec_id").agg(row).select("vec_id", "row.*"), "vectors")
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toPandas()["vector"]
    index = fit(np.stack(sample.tolist()), rows.count(), neighbours)

    # One more than asked for, as a query is its own nearest.
    wanted = neighbours + 1
    equal = Window.partitionBy("vector").orderBy("vec_id")
    own_list = _of_vectors(lambda v: index.nearest_lists(v, 1)[:, 0], "int")
    distinct = stored(
        rows.select("vec_id", "vector").withColumn("place", F.row_number().over(equal)).filter(F.col("place") <= wanted)
        .withColumn("list", own_list), "vector-lists")
    sizes = np.zeros(len(index.centres), dtype=np.int64)
    for number, size in distinct.groupBy("list").count().collect():
        sizes[number] = size
    asking = rows.filter("asks").select(F.col("vec_id").alias("query_id"), "vector")
    keys = distinct.filter("place = 1").select(F.col("vec_id").alias("query"), "vector")
    lists = _of_vectors(lambda v: index.lists_to_probe(v, sizes, wanted), "array<int>")
    queries = stored(asking.join(keys, "vector").withColumn("lists", lists), "vector-queries")
    probes = queries.groupBy("query").agg(F.first("vector").alias("vector"), F.first("lists").alias("lists")).select(
        F.col("query").alias("vec_id"), "vector", F.explode("lists").alias("list"))

    # Long lists are split, and so are the many queries of a list; every part of one meets every part of the other.
    def parts(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / CHUNK).alias(name))

    splits = stored(parts(distinct, "chunks").join(parts(probes, "shifts"), "list"), "vector-list-sizes")

    def dealt(df: DataFrame, own: str, own_parts: str, other: str, other_parts: str) -> DataFrame:
        return df.join(splits, "list").select(
            "list", F.pmod(F.xxhash64("vec_id"), own_parts).alias(own),
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other_parts) - 1)).alias(other), "vec_id", "vector")

    task = ["list", "chunk", "shift"]
    found = (
        dealt(distinct.select("vec_id", "vector", "list"), "chunk", "chunks", "shift", "shifts").groupBy(*task)
        .cogroup(dealt(probes, "shift", "shifts", "chunk", "chunks").groupBy(*task))
        .applyInPandas(_searcher(index, wanted), "query bigint, vec_id bigint, score double")
    )
    best = Window.partitionBy("query").orderBy("score", "vec_id")
    nearest_of_each = found.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= wanted)
    ranks = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        queries.select("query_id", "query").join(nearest_of_each, "query").filter("query_id != vec_id")
        .withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
