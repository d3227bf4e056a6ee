"""Landed search responses, read with a declared schema (batch or stream)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.schemas import LANDING


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed responses: ``keyword, status, fetched_at, body`` (Parquet)."""
    return spark.read.schema(LANDING).parquet(path)


def stream_responses(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed responses as a stream of new Parquet files under ``path``."""
    reader = spark.readStream.schema(LANDING)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)
