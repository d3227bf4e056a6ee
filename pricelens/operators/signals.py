"""Buy-timing signals: the conditions, the attribute join and the ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.summaries import ATTRIBUTE_COLUMNS, series_order
from pricelens.operators.writes import dense_rank_ids
from pricelens.schemas import SIGNAL_COLUMNS


def is_buy_signal(stats: DataFrame, near_min: float = 1.05, max_pct: float = -5.0) -> DataFrame:
    """Below the 12-point mean, within ``near_min`` of the window low, and at
    least ``-max_pct`` percent under the window's first price.  A first price
    of 0 never qualifies (its percentage is undefined)."""
    last = F.col("last_price").cast("double")
    return stats.filter(
        (F.col("first_price") != 0)
        & (last < F.col("ma12"))
        & (last <= F.col("min_price").cast("double") * F.lit(float(near_min)))
        & (F.col("price_diff_pct") <= F.lit(float(max_pct)))
    )


def enrich_signals(signals: DataFrame, obs: DataFrame, mode: str = "all") -> DataFrame:
    """Describe each signal by its product's title, link and keyword.

    ``all``: one row per distinct attribute combination the product ever had
    in ``obs`` (a changed title gives several rows).  ``latest``: the
    product's last row by ``(dt, seq)``.  ``obs`` is first cut to the signal
    products by a semi join, so only their rows are shuffled.
    """
    mine = obs.join(signals.select("product_id"), "product_id", "left_semi")
    if mode == "all":
        attrs = mine.select("product_id", *ATTRIBUTE_COLUMNS).distinct()
    elif mode == "latest":
        attrs = (
            mine.groupBy("product_id")
            .agg(F.max_by(F.struct(*ATTRIBUTE_COLUMNS), series_order()).alias("a"))
            .select("product_id", *[F.col(f"a.{c}").alias(c) for c in ATTRIBUTE_COLUMNS])
        )
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return signals.join(attrs, "product_id", "left").select(*SIGNAL_COLUMNS)


def strong_signals(signals: DataFrame, max_pct: float = -10.0) -> DataFrame:
    return signals.filter(F.col("price_diff_pct") <= F.lit(float(max_pct)))


RANK_ORDER = ("price_diff_pct", "product_id", "title", "link", "keyword", "keyword_type")


def rank_signals(signals: DataFrame) -> DataFrame:
    """``rank`` 1, 2, ... by the largest fall first, then product and attributes
    (nulls after values, as an ascending SQL sort gives)."""
    ranked = dense_rank_ids(signals, [F.col(c).asc_nulls_last() for c in RANK_ORDER], name="rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))
