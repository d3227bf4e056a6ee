"""The keyword-to-season dictionary as a small dimension DataFrame.

The dictionary comes either as the ``keyword_map`` table or as a JSON
configuration in one of two shapes: ``{season: [keyword, ...]}`` (lists in
priority order) or ``{keyword: season}``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.schemas import KEYWORD_MAP

# Season given to keywords that are not in the dictionary, by the batch loads
# and by the minute-grain load respectively ("other" and "unknown").
DEFAULT_SEASON = "기타"
UNKNOWN_SEASON = "알수없음"


def keyword_dim(keyword_map: DataFrame) -> DataFrame:
    """One season per exact keyword: the lowest ``list_rank`` wins, ties to the
    smallest season; ``seasons`` counts the distinct seasons listed."""
    return keyword_map.groupBy("keyword").agg(
        F.min(F.struct("list_rank", "keyword_type")).getField("keyword_type").alias("keyword_type"),
        F.count_distinct("keyword_type").alias("seasons"),
    )


def keyword_map_from_config(spark: SparkSession, config: str | dict) -> DataFrame:
    """Rows ``(keyword, keyword_type, list_rank)`` from either configuration shape."""
    cfg = json.loads(config) if isinstance(config, str) else config
    rows = []
    for rank, (k, v) in enumerate(cfg.items(), start=1):
        if isinstance(v, list):
            rows.extend((kw, k, rank) for kw in v)
        else:
            rows.append((k, v, 1))
    return spark.createDataFrame(rows, KEYWORD_MAP)


def classify_keyword(df: DataFrame, dim: DataFrame, default: str = DEFAULT_SEASON,
                     out: str = "keyword_type") -> DataFrame:
    """Attach the keyword's season by exact match, ``default`` when unlisted.

    The dictionary has one row per keyword, so Spark broadcasts it whenever
    its measured size is under the broadcast threshold.
    """
    d = dim.select("keyword", F.col("keyword_type").alias("_season"))
    joined = df.drop(out) if out in df.columns else df
    return joined.join(d, "keyword", "left").withColumn(out, F.coalesce("_season", F.lit(default))).drop("_season")
