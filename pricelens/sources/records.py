"""Hand a batch between jobs as JSON records with ISO-8601 timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ISO_NTZ = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_records(df: DataFrame, path: str) -> None:
    """One JSON object per row; nulls are left out and read back as null."""
    df.write.mode("errorifexists").option("timestampNTZFormat", ISO_NTZ).json(path)


def read_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("timestampNTZFormat", ISO_NTZ).option("mode", "FAILFAST").json(path)
