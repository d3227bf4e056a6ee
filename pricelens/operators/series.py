"""Per-product price series: deduplication, previous-row changes, trailing windows.

Series windows are partitioned by product and ordered by ``(dt, seq)``.  They
run on snapshot rows (one per product and hour), so a product holds at most
one row per hour of the retained span however many keywords or repeated
loads listed it; the raw history is first reduced by :func:`hourly_series`,
whose partition key is the snapshot id.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.summaries import ATTRIBUTE_COLUMNS
from pricelens.operators.writes import keep_first


def product_window() -> Window:
    return Window.partitionBy("product_id").orderBy("dt", "seq")


def hourly_series(history: DataFrame) -> DataFrame:
    """One row per snapshot id (product and hour): the first one loaded (lowest seq).

    Rows with a null id are dropped.  Repeated appends and the same product
    under several keywords in one hour collapse to that row.
    """
    return keep_first(history.filter(F.col("id").isNotNull()), "id", [F.col("seq")])


def price_changes(obs: DataFrame) -> DataFrame:
    """Previous price of the same product, however old, and the rate of change.

    ``defined`` is false for a product's first row and for 0 after 0; a move
    from 0 to a positive price is defined (an infinite rise) although its
    rate is null.
    """
    prev = F.lag("lprice").over(product_window())
    rate = F.try_divide((F.col("lprice") - F.col("prev_lprice")).cast("double"),
                        F.col("prev_lprice").cast("double"))
    return (
        obs.withColumn("prev_lprice", prev)
        .withColumn("price_change_rate", rate)
        .withColumn("price_change_rate_pct", F.col("price_change_rate") * 100)
        .withColumn(
            "defined",
            F.col("prev_lprice").isNotNull() & ~((F.col("prev_lprice") == 0) & (F.col("lprice") == 0)),
        )
    )


def numbered_runs(obs: DataFrame, starts: Column, name: str) -> DataFrame:
    """Numbers a product's runs from 1 in time order; a run begins where ``starts`` is true."""
    so_far = product_window().rowsBetween(Window.unboundedPreceding, 0)
    return obs.withColumn("_starts", starts.cast("int")).withColumn(
        name, F.sum("_starts").over(so_far).cast("int")).drop("_starts")


def trailing_window(changes: DataFrame, hours: int = 24) -> DataFrame:
    """Defined rows newer than ``hours`` before the latest defined time over all products.

    The bound is strict.  Rows that old for their own product are too old for
    all, so they go first, in the windows that found the changes; the rest is
    small, and checkpointed to take the latest time from it without reading
    the input again.
    """
    span = F.make_dt_interval(hours=F.lit(hours))
    own_latest = F.max("dt").over(Window.partitionBy("product_id"))
    recent = (changes.filter(F.col("defined")).withColumn("_latest", own_latest)
              .filter(F.col("dt") > F.col("_latest") - span).drop("_latest").checkpoint())
    return recent.filter(F.col("dt") > recent.agg(F.max("dt")).scalar() - span)


def latest_change(obs: DataFrame) -> datetime | None:
    """When any product's price last had a defined change; trailing windows end there."""
    changes = price_changes(obs.select("product_id", "dt", "seq", "lprice"))
    return changes.filter("defined").agg(F.max("dt")).first()[0]


def thinned(obs: DataFrame) -> DataFrame:
    """Each product's last row under each of its descriptions.

    Of rows older than the trailing window this is all that buy signals need: the price before the window and the descriptions.
    """
    return keep_first(obs, ["product_id", *ATTRIBUTE_COLUMNS], [F.col("dt").desc(), F.col("seq").desc()])


def moving_average(window_rows: DataFrame, n: int = 12) -> DataFrame:
    """Position ``n`` inside the product's window rows and the mean of the last
    ``n`` rows (null until there are ``n``)."""
    w = product_window()
    return (
        window_rows.withColumn("n", F.row_number().over(w))
        .withColumn(
            f"ma{n}",
            F.when(F.col("n") >= n, F.avg("lprice").over(w.rowsBetween(-(n - 1), 0))),
        )
    )


def recent_price_stats(obs: DataFrame, hours: int = 24, min_points: int = 12) -> DataFrame:
    """Per product with at least ``min_points`` defined changes in the trailing window:
    first, last, extremes, unrounded mean, the final 12-row mean and the change."""
    changes = price_changes(obs.select("product_id", "dt", "seq", "lprice"))
    rows = moving_average(trailing_window(changes, hours), min_points)
    order = F.struct("dt", "seq")
    ma = f"ma{min_points}"
    return (
        rows.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.min_by("lprice", order).alias("first_price"),
            F.max_by(F.struct("lprice", "dt", ma), order).alias("last"),
            F.min("lprice").alias("min_price"),
            F.max("lprice").alias("max_price"),
            F.avg("lprice").alias("avg_price"),
        )
        .filter(F.col("points") >= min_points)
        .select(
            "product_id",
            F.col("last.dt").alias("dt"),
            "points",
            "first_price",
            F.col("last.lprice").alias("last_price"),
            "min_price",
            "max_price",
            "avg_price",
            F.col(f"last.{ma}").alias("ma12"),
            (F.col("last.lprice") - F.col("first_price")).alias("price_diff"),
            (F.try_divide((F.col("last.lprice") - F.col("first_price")).cast("double"),
                          F.col("first_price").cast("double")) * 100).alias("price_diff_pct"),
        )
    )
