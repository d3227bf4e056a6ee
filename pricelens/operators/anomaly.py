"""Keyword anomaly check: each keyword-time against the same keyword exactly one period earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.expressions import shift_hours


def join_previous_period(summary: DataFrame, hours: int = 1, time_col: str = "ts") -> DataFrame:
    """Left join each row to the same keyword's row exactly ``hours`` earlier.

    A gap matches nothing, which is why this is an equi-join on the shifted
    time rather than ``lag``.
    """
    prev = summary.select(
        "keyword",
        shift_hours(time_col, hours).alias(time_col),
        F.col("avg_price").alias("prev_avg_price"),
    )
    return summary.join(prev, ["keyword", time_col], "left")


def flag_anomaly(df: DataFrame, threshold: float = 0.05) -> DataFrame:
    """``diff_pct = |avg - prev| / prev`` as a fraction (0 without a previous
    row, null when the previous mean is 0); ``anomal = 1`` at ``threshold`` or more."""
    diff = F.when(F.col("prev_avg_price").isNull(), F.lit(0.0)).otherwise(
        F.try_divide(F.abs(F.col("avg_price") - F.col("prev_avg_price")).cast("double"),
                     F.col("prev_avg_price").cast("double"))
    )
    return (
        df.withColumn("diff_pct", diff)
        .withColumn("anomal", F.when(F.col("diff_pct") >= F.lit(float(threshold)), 1).otherwise(0).cast("int"))
    )


def keyword_anomalies(summary: DataFrame, hours: int = 1, threshold: float = 0.05,
                      time_col: str = "ts") -> DataFrame:
    return flag_anomaly(join_previous_period(summary, hours, time_col), threshold)
