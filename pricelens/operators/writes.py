"""Keyed merges and id assignment, as pure DataFrame functions.

The stored layers are plain Parquet, so an upsert is expressed as the table
it produces (``target`` without the batch's keys, plus the batch) and then
written as a new version of the table.  Running a merge again with the same
batch gives the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Key = str | Sequence[str]


def _keys(key: Key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Union all of per-keyword (or per-run) results, matched by column name."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """A few rows of a batch, for logs."""
    return df.limit(n)


def keep_first(df: DataFrame, key: Key, order: Sequence[Column]) -> DataFrame:
    """One row per key: the first in ``order`` (which should be a total order).

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated rows of a key are thinned map-side.
    """
    w = Window.partitionBy(*_keys(key)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def without_keys(target: DataFrame, batch: DataFrame, key: Key) -> DataFrame:
    """Target rows whose key is not in the batch (the anti join behind delete-by-key)."""
    keys = _keys(key)
    return target.join(batch.select(*keys), keys, "left_anti")


def replace_by_key(target: DataFrame, batch: DataFrame, key: Key) -> DataFrame:
    """Delete target rows whose key is in the batch, then insert the batch."""
    return without_keys(target, batch, key).unionByName(batch.select(*target.columns))


def upsert(target: DataFrame, batch: DataFrame, key: Key) -> DataFrame:
    """Insert new keys and update every other column of existing ones."""
    return replace_by_key(target, batch, key)


def insert_if_absent(target: DataFrame, batch: DataFrame, key: Key,
                     order: Sequence[Column]) -> DataFrame:
    """Stored rows win; among batch rows of one key the first in ``order`` wins."""
    first = keep_first(batch, key, order).select(*target.columns)
    return target.unionByName(first.join(target.select(*_keys(key)), _keys(key), "left_anti"))


def dense_rank_ids(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                   start: Column | int = 1, partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in a total ``order`` without a global window.

    Rows are range-partitioned on the order and sorted within partitions;
    each row's position inside its partition comes from
    ``monotonically_increasing_id`` and the offsets of earlier partitions
    from a per-partition count, a table with one row per partition that is
    broadcast back.  The placed rows are checkpointed once, so the counts
    and the positions come from the same partitions and a lost executor
    cannot renumber anything.  One shuffle, spread over all tasks.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    placed = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33))
        .checkpoint()
    )
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(name, (start_col + F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_part", "_pos", "_offset")
    )


def append_with_ids(history: DataFrame | int | None, batch: DataFrame, order: Sequence[Column],
                    id_column: str = "seq") -> DataFrame:
    """The batch with new ids: unique, increasing in ``order`` and above every stored id.

    ``history`` is the stored table (its maximum id is taken as a scalar
    subquery) or that maximum itself when the caller knows it.
    """
    if isinstance(history, DataFrame):
        stored_max = F.coalesce(history.agg(F.max(id_column)).scalar(), F.lit(0))
    else:
        stored_max = F.lit(int(history or 0))
    return dense_rank_ids(batch.drop(id_column) if id_column in batch.columns else batch,
                          order, name=id_column, start=stored_max + 1)
