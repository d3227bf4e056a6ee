"""Product mart jobs: changed products, price summaries, mart refresh, drop alerts.

Job functions take DataFrames and tables.  The functions under "queries over
a data folder" take ``(spark, data_dir)``, read the stored tables under
``data_dir`` and run a job end to end, writing any layer it maintains into a
fresh workspace under the session's checkpoint directory.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.operators import alerts, rollup, summaries, writes
from pricelens.schemas import HISTORY, MART, MART_COLUMNS, OUTBOX
from pricelens.sources.tables import AppendTable, PartitionedTable, VersionedTable, Workspace, read_table, table_path

log = logging.getLogger(__name__)

# Columns of the filtered layer (history rows of changed products).
FILTERED_COLUMNS = ("seq", "id", "dt", "keyword_type", "keyword", "lprice", "product_id", "title", "link",
                    "inserted_at")

FILTERED = T.StructType([f for f in HISTORY.fields if f.name in FILTERED_COLUMNS])

BELOW_PEAK_COLUMNS = ("product_id", "title", "dt", "keyword", "first_price", "last_price", "min_price",
                      "max_price", "avg_price", "price_diff_pct", "max_drop", "max_drop_pct")


def below_peak(history: DataFrame, ratio: float = 0.8, ignore_zero_prices: bool = False) -> DataFrame:
    """Changed products now at most ``ratio`` of their peak or mean price.

    ``ignore_zero_prices`` drops zero prices first: the source writes a
    blank price as 0, which otherwise reads as a total fall.
    """
    if ignore_zero_prices:
        history = history.filter(F.col("lprice") != 0)
    summary = summaries.product_price_summary(history, changed_only=True)
    return alerts.with_peak_drop(alerts.price_drops(summary, ratio)).select(*BELOW_PEAK_COLUMNS)


def mart_batch(history: DataFrame) -> DataFrame:
    """Summaries of every changed product, in mart columns."""
    return summaries.product_price_summary(history, changed_only=True).select(*MART_COLUMNS)


def mart_drift(history: DataFrame, mart: DataFrame) -> DataFrame:
    """How each stored or due mart row compares with a fresh summary of the history.

    ``missing``: due but not stored; ``unpolled``: stored, without any
    history; ``unchanged``: stored although its price never changed;
    ``outdated`` or ``current``: stored and due.
    """
    fresh = summaries.product_price_summary(history).withColumn("due", F.col("min_price") != F.col("max_price"))
    both = mart.alias("stored").join(fresh.alias("fresh"), "product_id", "full")
    is_stored, due = F.col("stored.dt").isNotNull(), F.coalesce("fresh.due", F.lit(False))
    compared = [c for c in MART_COLUMNS if c not in ("product_id", "price_diff_pct")]
    same = reduce(and_, [F.col(f"stored.{c}").eqNullSafe(F.col(f"fresh.{c}")) for c in compared])
    status = (F.when(~is_stored, "missing").when(F.col("fresh.dt").isNull(), "unpolled").when(~due, "unchanged")
              .when(same, "current").otherwise("outdated"))
    return both.filter(is_stored | due).select(
        "product_id", status.alias("status"), F.col("stored.last_price").alias("stored_last_price"),
        F.when(due, F.col("fresh.last_price")).alias("fresh_last_price"),
        alerts.is_price_drop(row="stored.").alias("stored_alert"),
        F.when(due, alerts.is_price_drop(row="fresh.")).alias("fresh_alert"))


@dataclass
class MartRefresh:
    upserted: int
    total: int
    path: str


def refresh_mart(mart: VersionedTable, batch: DataFrame) -> MartRefresh:
    """Upsert changed products' summaries (``batch``) into the mart by product.

    The merged mart is written as a new version of the table, so readers
    switch from the old mart to the new one at once and the job never
    overwrites the files it reads.  An empty batch leaves the mart as is.
    """
    mart.ensure()
    staged = batch.checkpoint()
    upserted = staged.count()
    if upserted == 0:
        total = mart.read().count()
        return MartRefresh(0, total, mart.current_path() or "")
    total = mart.replace(writes.upsert(mart.read(), staged, "product_id"))
    log.info("mart: upserted %d rows, total %d", upserted, total)
    return MartRefresh(upserted, total, mart.current_path() or "")


def refresh_mart_incrementally(history: AppendTable, days: PartitionedTable, mart: VersionedTable,
                               every_product: bool = False) -> MartRefresh:
    """Bring the mart up to date after a load, reading the load alone and not the history before it.

    The stored daily prices take in the newest segment; the products in it are then summarised from their
    days, or with ``every_product`` all products are.  The first run has no stored days yet and takes in the
    whole history.
    """
    if not days.exists():
        days.replace(rollup.daily_prices(history.read()))
        products = None
    elif history.last_segment is None:
        return MartRefresh(0, mart.read().count(), mart.current_path() or "")
    else:
        products = history.read_segment(history.last_segment)
        rollup.add_to_days(products, days)
    batch = rollup.summary_of_days(days.read(), None if every_product else products, changed_only=True).select(*MART_COLUMNS)
    return refresh_mart(mart, batch)


def write_drop_alerts(mart: DataFrame, outbox: AppendTable, ratio: float = 0.8) -> DataFrame:
    """Put one drop alert per qualifying product into the outbox, keyed by product and time, once each."""
    messages = alerts.drop_alerts(mart, ratio)
    rows = alerts.outbox_rows(messages, "drop_alert",
                              F.concat_ws("@", F.col("product_id").cast("string"),
                                          F.date_format("dt", "yyyy-MM-dd'T'HH:mm:ss")))
    alerts.post(rows, outbox)
    return messages


def replace_filtered_layer(history: DataFrame, layer: VersionedTable) -> int:
    """Fully replace the filtered layer with the rows of changed products (emptied if none)."""
    return layer.replace(summaries.changed_products(history).select(*FILTERED_COLUMNS))


# -- queries over a data folder ------------------------------------------------------------


def products_below_peak(spark: SparkSession, data_dir: str, ratio: float = 0.8) -> DataFrame:
    """Which changed products now sell at least 20% below their peak or mean price?"""
    return below_peak(read_table(spark, data_dir, "price_history"), ratio)


def products_below_peak_ignore_zero(spark: SparkSession, data_dir: str, ratio: float = 0.8) -> DataFrame:
    """The peak-drop check with zero (blank) prices left out."""
    return below_peak(read_table(spark, data_dir, "price_history"), ratio, ignore_zero_prices=True)


def changed_price_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose price ever changed, with their distinct prices and row count."""
    return summaries.changed_product_ids(read_table(spark, data_dir, "price_history"))


def changed_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the filtered layer with every history row of changed products; return it."""
    layer = Workspace(spark).versioned("filtered_price", FILTERED)
    replace_filtered_layer(read_table(spark, data_dir, "price_history"), layer)
    return layer.read().select(*FILTERED_COLUMNS)


def product_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history summary of every product (Seoul times)."""
    return summaries.product_price_summary(read_table(spark, data_dir, "price_history")).select(*MART_COLUMNS)


def mall_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each shop's share of a keyword's products and of its price drops, to see whether one shop drives the alerts."""
    history = read_table(spark, data_dir, "price_history").filter(F.col("product_id").isNotNull())
    listings = history.groupBy("product_id").agg(
        F.max_by(F.struct("keyword", "mall_name"), F.struct("dt", "seq")).alias("last")).select("product_id", "last.*")
    dropped = below_peak(history).select("product_id", F.lit(1).alias("dropped"))
    shops = listings.join(dropped, "product_id", "left").groupBy("keyword", "mall_name").agg(
        F.count(F.lit(1)).alias("listings"), F.count("dropped").alias("drops"))
    keyword = Window.partitionBy("keyword")
    return shops.select("*", (F.col("listings") / F.sum("listings").over(keyword)).alias("listing_share"),
                        F.try_divide("drops", F.sum("drops").over(keyword)).alias("drop_share"))


def first_last_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.first_last_observation(read_table(spark, data_dir, "price_history"))


def product_attribute_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.product_attribute_variants(read_table(spark, data_dir, "price_history"))


def price_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changed products' summaries into the stored mart; return the new mart."""
    mart = Workspace(spark).versioned("mart", MART, seed=table_path(data_dir, "mart_products"))
    refresh_mart(mart, mart_batch(read_table(spark, data_dir, "price_history")))
    return mart.read()


def mart_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products of the stored mart are missing, outdated or no longer polled, and which alerts are wrong for it."""
    return mart_drift(read_table(spark, data_dir, "price_history"), read_table(spark, data_dir, "mart_products"))


def drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop alerts for the stored mart, appended to an outbox; returns the messages."""
    outbox = Workspace(spark).appendable("outbox", OUTBOX)
    messages = write_drop_alerts(read_table(spark, data_dir, "mart_products"), outbox)
    return messages


# -- the same questions in plain SQL over the stored tables, used to test the jobs --------

_SUMMARY_CTES = """
h AS (SELECT * FROM {src} WHERE product_id IS NOT NULL),
o AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY dt, seq) AS rn_first,
            row_number() OVER (PARTITION BY product_id ORDER BY dt DESC, seq DESC) AS rn_last
  FROM h),
s AS (
  SELECT product_id, min(lprice) AS min_price, max(lprice) AS max_price, sum(lprice) AS total,
         count(*) AS n, count(DISTINCT lprice) AS distinct_prices
  FROM h GROUP BY product_id),
mn AS (SELECT h.product_id, max(h.dt) AS at FROM h JOIN s USING (product_id)
       WHERE h.lprice = s.min_price GROUP BY h.product_id),
mx AS (SELECT h.product_id, max(h.dt) AS at FROM h JOIN s USING (product_id)
       WHERE h.lprice = s.max_price GROUP BY h.product_id),
f AS (SELECT product_id, lprice, dt FROM o WHERE rn_first = 1),
l AS (SELECT product_id, lprice, dt, title, link, keyword, keyword_type FROM o WHERE rn_last = 1),
summary AS (
  SELECT s.product_id,
         regexp_replace(l.title, '<[^>]+>', '', 'g') AS title,
         l.dt + INTERVAL 9 HOUR AS dt, l.link, l.keyword, l.keyword_type,
         f.lprice AS first_price, f.dt + INTERVAL 9 HOUR AS first_price_dt,
         l.lprice AS last_price,
         s.min_price, mn.at + INTERVAL 9 HOUR AS min_price_dt,
         s.max_price, mx.at + INTERVAL 9 HOUR AS max_price_dt,
         CAST(s.total // s.n AS BIGINT) AS avg_price,
         l.lprice - f.lprice AS price_diff,
         CASE WHEN f.lprice = 0 THEN 0.0
              ELSE round_even((l.lprice - f.lprice)::DOUBLE / f.lprice * 100 * 100, 0) / 100 END AS price_diff_pct,
         s.distinct_prices, s.n
  FROM s JOIN f USING (product_id) JOIN l USING (product_id)
         JOIN mn USING (product_id) JOIN mx USING (product_id))
"""

PRODUCT_PRICE_SUMMARY_SQL = "WITH " + _SUMMARY_CTES.format(src="price_history") + """
SELECT * EXCLUDE (distinct_prices, n) FROM summary"""

_BELOW_PEAK_SELECT = """
SELECT product_id, title, dt, keyword, first_price, last_price, min_price, max_price, avg_price,
       price_diff_pct, last_price - max_price AS max_drop,
       CASE WHEN max_price = 0 THEN NULL ELSE (last_price - max_price)::DOUBLE / max_price * 100 END AS max_drop_pct
FROM summary
WHERE distinct_prices >= 2
  AND (last_price::DOUBLE <= max_price::DOUBLE * 0.8 OR last_price::DOUBLE <= avg_price::DOUBLE * 0.8)"""

PRODUCTS_BELOW_PEAK_SQL = "WITH " + _SUMMARY_CTES.format(src="price_history") + _BELOW_PEAK_SELECT

PRODUCTS_BELOW_PEAK_IGNORE_ZERO_SQL = (
    "WITH nz AS (SELECT * FROM price_history WHERE lprice <> 0), "
    + _SUMMARY_CTES.format(src="nz") + _BELOW_PEAK_SELECT
)

CHANGED_PRICE_PRODUCTS_SQL = """
SELECT product_id, count(DISTINCT lprice) AS distinct_prices, count(*) AS rows
FROM price_history WHERE product_id IS NOT NULL
GROUP BY product_id HAVING count(DISTINCT lprice) >= 2"""

CHANGED_PRODUCT_HISTORY_SQL = """
SELECT seq, id, dt, keyword_type, keyword, lprice, product_id, title, link, inserted_at
FROM price_history
WHERE product_id IN (SELECT product_id FROM price_history WHERE product_id IS NOT NULL
                     GROUP BY product_id HAVING count(DISTINCT lprice) >= 2)"""

FIRST_LAST_OBSERVATION_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY dt, seq) AS a,
            row_number() OVER (PARTITION BY product_id ORDER BY dt DESC, seq DESC) AS b,
            count(*) OVER (PARTITION BY product_id) AS rows
  FROM price_history WHERE product_id IS NOT NULL)
SELECT f.product_id, f.seq AS first_seq, f.dt AS first_dt, f.lprice AS first_price,
       l.seq AS last_seq, l.dt AS last_dt, l.lprice AS last_price, f.rows
FROM o f JOIN o l ON f.product_id = l.product_id AND f.a = 1 AND l.b = 1"""

PRODUCT_ATTRIBUTE_VARIANTS_SQL = """
SELECT product_id, title, link, keyword, keyword_type, count(*) AS rows, min(dt) AS first_dt, max(dt) AS last_dt
FROM price_history WHERE product_id IS NOT NULL
GROUP BY ALL"""

PRICE_MART_REFRESH_SQL = "WITH " + _SUMMARY_CTES.format(src="price_history") + """,
batch AS (SELECT * EXCLUDE (distinct_prices, n) FROM summary WHERE distinct_prices >= 2)
SELECT * FROM mart_products WHERE product_id NOT IN (SELECT product_id FROM batch)
UNION ALL SELECT * FROM batch"""

_COMPARED = ", ".join(c for c in MART_COLUMNS if c != "price_diff_pct")

MART_DRIFT_CHECK_SQL = "WITH " + _SUMMARY_CTES.format(src="price_history") + f""",
due AS (SELECT *, last_price <= 0.8::DOUBLE * greatest(max_price, avg_price) AS alert FROM summary WHERE distinct_prices > 1),
kept AS (SELECT *, last_price <= 0.8::DOUBLE * greatest(max_price, avg_price) AS alert FROM mart_products),
agreed AS (SELECT {_COMPARED} FROM due INTERSECT SELECT {_COMPARED} FROM kept)
SELECT product_id,
       CASE WHEN kept.alert IS NULL THEN 'missing' WHEN product_id IN (SELECT product_id FROM agreed) THEN 'current'
            WHEN due.alert IS NOT NULL THEN 'outdated'
            WHEN product_id IN (SELECT product_id FROM summary) THEN 'unchanged' ELSE 'unpolled' END AS status,
       kept.last_price AS stored_last_price, due.last_price AS fresh_last_price,
       kept.alert AS stored_alert, due.alert AS fresh_alert
FROM kept FULL JOIN due USING (product_id)"""

DROP_ALERTS_SQL = """
SELECT product_id, dt, last_price - max_price AS max_drop,
       CASE WHEN max_price = 0 THEN NULL ELSE (last_price - max_price)::DOUBLE / max_price * 100 END AS max_drop_pct
FROM mart_products
WHERE last_price::DOUBLE <= max_price::DOUBLE * 0.8 OR last_price::DOUBLE <= avg_price::DOUBLE * 0.8"""

MALL_SHARE_SQL = """
WITH dropped AS (""" + PRODUCTS_BELOW_PEAK_SQL + """),
listed AS (
  SELECT product_id, last(keyword ORDER BY dt, seq) AS keyword, last(mall_name ORDER BY dt, seq) AS mall_name
  FROM price_history WHERE product_id IS NOT NULL GROUP BY product_id),
shops AS (
  SELECT listed.keyword, mall_name, count(*) AS listings, count(dropped.product_id) AS drops
  FROM listed LEFT JOIN dropped USING (product_id) GROUP BY ALL)
SELECT *, listings / sum(listings) OVER same AS listing_share, drops / nullif(sum(drops) OVER same, 0) AS drop_share
FROM shops WINDOW same AS (PARTITION BY keyword)"""
