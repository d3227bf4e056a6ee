"""Mixing sources to target weights by repeating and leaving out documents.

Every source gets a target number of words.  A source that has to grow by a
factor takes each of its documents that many times; the fraction that remains
is a probability of one more copy.  Pivotal rounding settles it: two documents
with open probabilities exchange words, in a random direction, until one of
them reaches 0 or 1.  The expected words of the pair never change, so a source
meets its target and not just its expectation.

Documents are settled in groups of bounded size, each leaving at most one open
document; those meet in the groups of the next level, up to one per source.
Of that last document the mix takes a part.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.common import documents, row_key, stored
from pricelens.operators.writes import dense_rank_ids

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in the order of their names, over and over.
WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
#: Documents, and at higher levels open documents, settled together.
GROUP, FAN_IN = 50_000, 64


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Adds ``target`` to ``(source, source_size)`` rows: shares of all words by weight.

    No target exceeds ``max_copies`` times its source; the others share the excess by
    weight.  Sources take their weights by name in code point order, null last.  Only
    sums over all sources reach Spark's driver.
    """
    place = (F.col("place") % len(weights)).cast("int")
    ranked = dense_rank_ids(sources, [F.col("source").asc_nulls_last()], name="place", start=0).withColumn(
        "weight", F.array(*map(F.lit, weights))[place]).withColumn("most", max_copies * F.col("source_size"))
    ranked = stored(ranked, "mix-sources")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, -1.0  # words per unit of weight
    while level > before:
        full = F.col("most") <= level * F.col("weight")
        capped, weight = ranked.agg(F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, max(level, (total - (capped or 0)) / weight) if weight else level
    return ranked.select("source", "source_size", F.least("most", F.lit(level) * F.col("weight")).alias("target"))


def settle(words: np.ndarray, shares: np.ndarray, seed: int) -> np.ndarray:
    """Shares moved to 0 or 1 pair by pair, keeping ``sum(words * shares)``; at most one stays between."""
    shares = shares.copy()
    luck = np.random.default_rng(seed).random(len(shares))
    i = -1
    for j in range(len(shares)):
        if not 0 < shares[j] < 1:
            continue
        if i < 0:
            i = j
            continue
        a, b, p, q = words[i], words[j], shares[i], shares[j]
        gain, loss = min((1 - p) * a, q * b), min(p * a, (1 - q) * b)
        if luck[j] * (gain + loss) < loss:
            i_ends, j_ends, moved = (1 - p) * a <= q * b, q * b <= (1 - p) * a, gain
            ends = 1.0, 0.0
        else:
            i_ends, j_ends, moved = p * a <= (1 - q) * b, (1 - q) * b <= p * a, -loss
            ends = 0.0, 1.0
        shares[i] = ends[0] if i_ends else p + moved / a
        shares[j] = ends[1] if j_ends else q - moved / b
        i = -1 if i_ends and j_ends else j if i_ends else i
    return shares


def mix(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0) -> DataFrame:
    """``(source, doc_id, size)`` rows to how often the mix takes each document.

    Adds ``source_size``, ``target``, ``copies`` (whole ones), ``part`` (words of a
    further, incomplete copy; one document per source at most) and ``rows``, how many
    equal input rows the row stands for: those are taken alike.  The same input
    gives the same mix, whatever its partitions.
    """
    units = sized.groupBy("source", "doc_id", "size").agg(F.count(F.lit(1)).alias("rows"))
    units = stored(units.withColumn("words", F.col("rows") * F.col("size")), "mix-units")
    sources = units.groupBy("source").agg(F.sum("words").alias("source_size"), F.count(F.lit(1)).alias("units"))
    sources = stored(sources, "mix-sizes")
    targets = source_targets(sources.select("source", "source_size"), weights, max_copies)
    plan = targets.alias("t").join(sources.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source"))).select(
        "t.*", F.ceil(F.col("units") / GROUP).alias("groups"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    level = stored(
        units.alias("u").join(plan.alias("p"), F.col("u.source").eqNullSafe(F.col("p.source")))
        .select("u.*", "source_size", "target", "groups", rate.alias("rate"))
        .withColumn("copies", F.floor("rate"))
        .withColumn("share", F.when(F.col("size") > 0, F.col("rate") - F.col("copies")).otherwise(0.0))
        .withColumn("order", row_key("source", "doc_id", "size"))
        .withColumn("group", F.pmod("order", "groups")).drop("rate"), "mix-level-0")

    depth, settled = 0, []
    groups = level.agg(F.max("groups")).first()[0] or 0

    def settle_group(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("order", kind="stable")
        name = f"{seed}|{depth}|{rows['source'].iloc[0]}|{rows['group'].iloc[0]}"
        rows["share"] = settle(rows["words"].to_numpy(float), rows["share"].to_numpy(float), zlib.crc32(name.encode()))
        return rows

    while groups:
        done = level.groupBy("source", "group").applyInPandas(settle_group, level.schema)
        depth += 1
        done = stored(done, f"mix-level-{depth}")
        if groups == 1:
            settled.append(done)
            break
        is_open = (F.col("share") > 0) & (F.col("share") < 1)
        settled.append(done.filter(~is_open))
        level = done.filter(is_open).withColumn("group", F.floor(F.col("group") / FAN_IN))
        groups = -(-groups // FAN_IN)
    result = settled[0] if settled else level
    for more in settled[1:]:
        result = result.unionByName(more)
    return result.select(
        "source", "doc_id", "size", "source_size", "target", "rows",
        (F.col("copies") + F.floor("share")).alias("copies"),
        F.when(F.col("share") < 1, F.floor(F.col("share") * F.col("size"))).otherwise(0).alias("part"))


def word_count(text_column: str = "text"):
    return F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("bigint")


def mix_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  source_column: str = "source", **options) -> DataFrame:
    """The documents as often as the mix takes them; an incomplete copy counts if it is at least half.

    Columns stay as they are.  Documents without words are not taken.
    """
    sized = docs.select(F.col(source_column).alias("source"), F.col(id_column).alias("doc_id"),
                        word_count(text_column).alias("size"))
    taken = mix(sized, **options).select(
        row_key("source", "doc_id", "size").alias("key"),
        (F.col("copies") + (2 * F.col("part") >= F.col("size")).cast("int")).cast("int").alias("copies"),
    ).filter((F.col("copies") > 0) & (F.col("size") > 0))
    # The document travels as one struct, so its columns can't clash with those of the mix.
    keyed = docs.select(F.struct(*docs.columns).alias("document"), F.col(source_column).alias("source"),
                        F.col(id_column).alias("doc_id"), word_count(text_column).alias("size"))
    return (keyed.select("document", row_key("source", "doc_id", "size").alias("key")).join(taken, "key")
            .select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    sized = documents(spark, data_dir, "source", "doc_id", "text").select("source", "doc_id", word_count().alias("size"))
    mixed = mix(sized).withColumn("taken", F.col("copies") * F.col("size") + F.col("part"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken",
                        F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))).drop("col")
