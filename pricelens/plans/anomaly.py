"""Keyword summary and anomaly jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.expressions import rounded_mean, shift_hours, truncate_time
from pricelens.operators import anomaly, series, summaries
from pricelens.sources.tables import read_table

SUMMARY_COLUMNS = ("dt", "keyword", "avg_price", "min_price", "max_price", "rows")
ANOMALY_COLUMNS = ("id", "keyword", "avg_price", "min_price", "max_price", "anomal", "diff_pct")


def keyword_anomalies_of(obs: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Anomaly flags per keyword and time; the time text is output as ``id``.

    The summary (one row per keyword and time) is checkpointed once, so the
    pass over the observations is not repeated for the hour-earlier side of
    the self-join.
    """
    summary = summaries.keyword_price_summary(obs).checkpoint()
    flagged = anomaly.keyword_anomalies(summary, threshold=threshold)
    return flagged.withColumnRenamed("dt", "id").select(*ANOMALY_COLUMNS)


def anomaly_causes(obs: DataFrame, confirmed_at: float = 0.05) -> DataFrame:
    """Splits the change of each anomaly into price moves and a changed choice of products.

    ``price_effect`` is what products listed in both hours add to ``avg_change``; the rest comes from
    products that entered or left.  ``confirmed``: those products' prices alone moved by ``confirmed_at`` or more.
    """
    listed = obs.filter(F.col("keyword").isNotNull()).select("keyword", "dt", "seq", "product_id", "lprice").checkpoint()
    flagged = keyword_anomalies_of(listed).filter("anomal = 1").select(
        "id", "keyword", F.to_timestamp_ntz("id", F.lit("yyyy-MM-dd HH:mm:ss")).alias("ts")).checkpoint()
    at = ["keyword", "ts"]
    timed = listed.withColumn("ts", truncate_time("dt", "second"))
    earlier = timed.withColumn("ts", shift_hours("ts", 1)).join(flagged, at, "left_semi")
    before = earlier.groupBy(*at).agg(F.avg("lprice").alias("old_mean"))
    old = earlier.filter("product_id is not null").groupBy(*at, "product_id").agg(F.min_by("lprice", "seq").alias("old_price"))
    moved = timed.join(flagged, at).join(old, [*at, "product_id"], "left").groupBy(*at, "id").agg(
        F.avg("lprice").alias("mean"), F.count(F.lit(1)).alias("listings"), F.count("old_price").alias("kept"),
        F.coalesce(F.sum(F.when(F.col("old_price").isNotNull(), F.col("lprice"))), F.lit(0)).alias("now"),
        F.coalesce(F.sum("old_price"), F.lit(0)).alias("old"))
    change = F.abs(F.col("now") - F.col("old")).cast("double")
    return moved.join(before, at).select(
        "id", "keyword", (F.col("mean") - F.col("old_mean")).alias("avg_change"), "listings", "kept",
        ((F.col("now") - F.col("old")) / F.col("listings")).alias("price_effect"),
        ((F.col("old") != 0) & (change >= F.lit(confirmed_at) * F.col("old"))).alias("confirmed"))


def keyword_anomaly_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Did prices really move at each keyword anomaly, or did the search list other products?"""
    return anomaly_causes(series.hourly_series(read_table(spark, data_dir, "price_history")))


def keyword_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.keyword_price_summary(read_table(spark, data_dir, "tracked_prices")).select(*SUMMARY_COLUMNS)


def keyword_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyword_anomalies_of(read_table(spark, data_dir, "tracked_prices"))


def history_keyword_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anomaly check over the whole history, one snapshot per product and hour."""
    return keyword_anomalies_of(series.hourly_series(read_table(spark, data_dir, "price_history")))


def keyword_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyword's daily mean, low and high price and how many of its hours were anomalies,
    to chart a season's prices beside the hourly flags."""
    hourly = series.hourly_series(read_table(spark, data_dir, "price_history")).filter(F.col("keyword").isNotNull())
    hourly = hourly.select("keyword", "dt", "seq", "keyword_type", "lprice").checkpoint()
    flags = keyword_anomalies_of(hourly).groupBy("keyword", F.to_date("id").alias("day")).agg(
        F.sum("anomal").alias("anomalies"))
    days = hourly.groupBy("keyword", F.to_date("dt").alias("day")).agg(
        F.max_by("keyword_type", F.struct("dt", "seq")).alias("keyword_type"),
        F.sum("lprice").alias("paid"), F.count("lprice").alias("prices"),
        F.min("lprice").alias("min_price"), F.max("lprice").alias("max_price"), F.count(F.lit(1)).alias("observations"))
    return days.join(flags, ["keyword", "day"]).select(
        "keyword", "day", "keyword_type", rounded_mean("paid", "prices").alias("avg_price"), "min_price", "max_price",
        "observations", "anomalies")


# -- the same questions in plain SQL, used to test the jobs --------------------------------

PRICES = """prices AS (
  SELECT keyword, date_trunc('second', dt) AS polled, sum(lprice) AS paid, count(*) AS rows,
         CAST(sign(paid) * ((2 * abs(paid) + rows) // (2 * rows)) AS BIGINT) AS avg_price,
         min(lprice) AS min_price, max(lprice) AS max_price
  FROM {src} WHERE keyword IS NOT NULL GROUP BY ALL)"""

MOVES = """, an_hour_on AS (SELECT keyword, polled + INTERVAL 1 HOUR AS polled, avg_price AS base FROM prices),
moves AS (
  SELECT prices.*, if(base IS NULL, 0.0, abs(avg_price - base) / nullif(CAST(base AS DOUBLE), 0)) AS diff_pct
  FROM prices LEFT JOIN an_hour_on USING (keyword, polled))
SELECT strftime(polled, '%Y-%m-%d %H:%M:%S') AS id, keyword, avg_price, min_price, max_price,
       CAST(coalesce(diff_pct, 0) >= 0.05 AS INTEGER) AS anomal, diff_pct
FROM moves"""

KEYWORD_PRICE_SUMMARY_SQL = "WITH " + PRICES.format(src="tracked_prices") + """
SELECT strftime(polled, '%Y-%m-%d %H:%M:%S') AS dt, keyword, avg_price, min_price, max_price, rows FROM prices"""

KEYWORD_ANOMALIES_SQL = "WITH " + PRICES.format(src="tracked_prices") + MOVES

HISTORY_KEYWORD_ANOMALIES_SQL = """WITH hourly AS (
  SELECT * FROM price_history WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1),
""" + PRICES.format(src="hourly") + MOVES

KEYWORD_PRICE_TREND_SQL = HISTORY_KEYWORD_ANOMALIES_SQL.replace("WITH hourly", "WITH flags AS (WITH hourly") + """),
observed AS (
  SELECT * FROM price_history WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1),
days AS (
  SELECT keyword, CAST(dt AS DATE) AS day, last(keyword_type ORDER BY dt, seq) AS keyword_type,
         sum(lprice) AS paid, count(*) AS observations, min(lprice) AS min_price, max(lprice) AS max_price
  FROM observed WHERE keyword IS NOT NULL GROUP BY ALL)
SELECT keyword, day, keyword_type,
       CAST((2 * paid + observations) // (2 * observations) AS BIGINT) AS avg_price, min_price, max_price, observations,
       (SELECT CAST(sum(anomal) AS BIGINT) FROM flags
        WHERE flags.keyword = days.keyword AND CAST(flags.id[:10] AS DATE) = days.day) AS anomalies
FROM days"""


KEYWORD_ANOMALY_CAUSES_SQL = "WITH flags AS (" + HISTORY_KEYWORD_ANOMALIES_SQL + """),
listed AS (
  SELECT keyword, date_trunc('second', dt) AS polled, seq, product_id, lprice FROM price_history
  WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1),
compared AS (
  SELECT f.id, f.keyword, n.lprice, strptime(f.id, '%Y-%m-%d %H:%M:%S') - INTERVAL 1 HOUR AS earlier,
         (SELECT first(o.lprice ORDER BY o.seq) FROM listed o
          WHERE o.keyword = n.keyword AND o.product_id = n.product_id AND o.polled = n.polled - INTERVAL 1 HOUR) AS old
  FROM flags f JOIN listed n ON n.keyword = f.keyword AND n.polled = strptime(f.id, '%Y-%m-%d %H:%M:%S')
  WHERE f.anomal = 1)
SELECT id, keyword,
       avg(lprice) - (SELECT avg(o.lprice) FROM listed o WHERE o.keyword = compared.keyword AND o.polled = earlier) AS avg_change,
       count(*) AS listings, count(old) AS kept, coalesce(sum(lprice - old), 0) / count(*) AS price_effect,
       coalesce(abs(sum(lprice - old)) >= 0.05::DOUBLE * sum(old) AND sum(old) > 0, false) AS confirmed
FROM compared GROUP BY id, keyword, earlier"""
