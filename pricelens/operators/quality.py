"""Data tests on stored tables: null keys, duplicate keys, required columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_constraints(df: DataFrame, table_name: str, key: str | Sequence[str],
                      not_null: Sequence[str] = ()) -> DataFrame:
    """One row: rows, null keys, duplicate key values and the rows beyond the
    first of each, nulls in required columns, and ``ok``.

    Keys are counted with one aggregation (combined map-side), then the
    per-key counts are summed, so no key's rows meet in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    key_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    required = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in not_null]
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *required)
    is_null = key_null
    summary = per_key.agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(is_null, F.col("n")).otherwise(0)).alias("null_keys"),
        F.count_if(~is_null & (F.col("n") > 1)).alias("duplicate_keys"),
        F.sum(F.when(~is_null & (F.col("n") > 1), F.col("n") - 1).otherwise(0)).alias("duplicate_rows"),
        *[F.sum(f"null_{c}").alias(f"null_{c}") for c in not_null],
    )
    required_ok = reduce(lambda a, b: a & b, [F.coalesce(F.col(f"null_{c}"), F.lit(0)) == 0 for c in not_null],
                         F.lit(True))
    return summary.select(
        F.lit(table_name).alias("table_name"),
        F.lit(",".join(keys)).alias("key_column"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("null_keys", F.lit(0)).cast("bigint").alias("null_keys"),
        F.col("duplicate_keys").cast("bigint").alias("duplicate_keys"),
        F.coalesce("duplicate_rows", F.lit(0)).cast("bigint").alias("duplicate_rows"),
        ((F.coalesce("null_keys", F.lit(0)) == 0) & (F.col("duplicate_keys") == 0) & required_ok).alias("ok"),
    )


class ConstraintViolation(RuntimeError):
    pass


def require(checks: DataFrame) -> None:
    """Fail the job, naming the checks, when any check is not ok."""
    failed = checks.filter(~F.col("ok")).collect()
    if failed:
        raise ConstraintViolation("; ".join(f"{r.table_name}.{r.key_column}: {r.asDict()}" for r in failed))


def load_latency(history: DataFrame, late_after_hours: int = 1) -> DataFrame:
    """How late history rows landed, per keyword and UTC day of the poll.

    ``delay`` is ``inserted_at - dt`` in hours; ``late_rows`` counts rows
    loaded more than ``late_after_hours`` after their poll; ``repeated_rows``
    counts rows beyond the first of each snapshot id (re-delivered polls and
    the same product under several keywords).
    """
    delay = F.timestamp_diff("MICROSECOND", F.col("dt"), F.col("inserted_at")) / F.lit(3_600_000_000.0)
    per_id = (
        history.withColumn("delay", delay).withColumn("day", F.to_date("dt"))
        .groupBy("keyword", "day", "id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("delay") > late_after_hours).alias("late"),
             F.max("delay").alias("max_delay"), F.sum("delay").alias("sum_delay"))
    )
    return per_id.groupBy("keyword", "day").agg(
        F.sum("n").alias("rows"),
        F.sum("late").alias("late_rows"),
        F.sum(F.when(F.col("id").isNotNull(), F.col("n") - 1).otherwise(0)).alias("repeated_rows"),
        F.max("max_delay").alias("max_delay_hours"),
        (F.sum("sum_delay") / F.sum("n")).alias("mean_delay_hours"),
    )
