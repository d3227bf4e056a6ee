"""Spark settings the jobs are planned for.

The jobs leave physical choices to Catalyst and adaptive execution; these
settings give AQE room to work at cluster scale: shuffle partitions sized
from the input, small partitions coalesced, skewed join partitions split (a
sponsored product or a hot keyword can hold a large share of the rows),
dimension tables broadcast only under a measured size, and no dependence
on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

GIB = 1 << 30


def shuffle_partitions(input_bytes: int | None, cores: int) -> int:
    """About one shuffle partition per GiB of input, at least two per core."""
    if not input_bytes:
        return max(2 * cores, 8)
    return int(min(100_000, max(2 * cores, input_bytes // GIB)))


def recommended_conf(input_bytes: int | None = None, cores: int = 8) -> dict[str, str]:
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
        "spark.sql.autoBroadcastJoinThreshold": "32m",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.shuffle.partitions": str(shuffle_partitions(input_bytes, cores)),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(app: str = "pricelens", input_bytes: int | None = None, cores: int = 8,
                  master: str | None = None, **overrides: str) -> SparkSession:
    """A session with the recommended settings; ``overrides`` win.

    The checkpoint folder is not chosen here: jobs read
    ``spark.checkpoint.dir`` from the session, which the cluster sets to a
    folder every executor can reach.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**recommended_conf(input_bytes, cores), **overrides}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
