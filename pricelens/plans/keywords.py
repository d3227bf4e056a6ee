"""What each polled keyword is worth: the products and price drops that only it finds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.plans.mart import PRODUCTS_BELOW_PEAK_SQL, below_peak
from pricelens.sources.tables import read_table

#: Products that more keywords find than this are compared by groups of keywords, not by pairs.
COMMON = 100


def _nearest(found: DataFrame, common: int) -> DataFrame:
    """``(keyword, nearest)`` with ``nearest`` a struct of minus the shared products and the other keyword.

    ``found`` has ``keyword, product_id, finders``.  Keywords that share a rarely found product meet there, in at
    most ``common`` pairs a row.  Few products are found by more keywords, a sponsored one by nearly all; keywords with
    the same of these form a group.  Without a rare product in common, all keywords of a group are equally near, so its
    first one stands for it and only groups meet at common products.
    """
    def candidate(shared, other):
        return F.struct((-shared).alias("shared"), other.alias("other"))

    sets = found.filter(F.col("finders") > common).groupBy("keyword").agg(
        F.sort_array(F.collect_set("product_id")).alias("common")).checkpoint()
    first = F.row_number().over(Window.partitionBy("common").orderBy("keyword"))
    heads = sets.withColumn("place", first).filter("place <= 2").groupBy("common").agg(
        F.min("keyword").alias("head"), F.max("keyword").alias("second")).checkpoint()
    at_product = heads.select("head", F.explode("common").alias("product_id"))
    groups = (
        at_product.join(at_product.withColumnRenamed("head", "other"), "product_id").filter("head != other")
        .groupBy("head", "other").agg(F.count(F.lit(1)).alias("shared"))
        .groupBy("head").agg(F.min(candidate(F.col("shared"), F.col("other"))).alias("outside")))
    companion = F.when(F.col("keyword") != F.col("head"), F.col("head")).when(F.col("second") != F.col("head"), F.col("second"))
    inside = F.when(companion.isNotNull(), candidate(F.size("common").cast("bigint"), companion))
    by_group = sets.join(heads, "common").join(groups, "head", "left").select(
        "keyword", F.explode(F.array("outside", inside)).alias("nearest"))

    rare = found.filter(F.col("finders").between(2, common)).select("keyword", "product_id")
    pairs = rare.join(rare.withColumnRenamed("keyword", "other"), "product_id").filter("keyword != other").groupBy(
        "keyword", "other").agg(F.count(F.lit(1)).alias("shared"))
    pairs = pairs.join(sets, "keyword", "left").join(
        sets.select(F.col("keyword").alias("other"), F.col("common").alias("others")), "other", "left")
    also = F.coalesce(F.array_size(F.array_intersect("common", "others")), F.lit(0))
    by_pair = pairs.select("keyword", candidate(F.col("shared") + also, F.col("other")).alias("nearest"))
    return by_pair.unionByName(by_group.filter("nearest is not null")).groupBy("keyword").agg(F.min("nearest").alias("nearest"))


def keyword_value(history: DataFrame, common: int = COMMON) -> DataFrame:
    """Per keyword: products found, those that no other keyword finds and how many of these are price drops
    now, and the other keyword that finds most of its products (the first of several; null if none does)."""
    found = history.filter("keyword is not null and product_id is not null").select("keyword", "product_id").distinct().checkpoint()
    finders = found.groupBy("product_id").agg(F.count(F.lit(1)).alias("finders"))
    found = found.join(finders, "product_id").checkpoint()
    dropped = below_peak(history).select("product_id", F.lit(True).alias("dropped"))
    only_here = F.col("finders") == 1
    totals = found.join(dropped, "product_id", "left").groupBy("keyword").agg(
        F.count(F.lit(1)).alias("products"), F.count_if(only_here).alias("only_here"),
        F.count_if(only_here & F.col("dropped").isNotNull()).alias("drops_only_here"))
    return totals.join(_nearest(found, common), "keyword", "left").select(
        "keyword", "products", "only_here", "drops_only_here", F.col("nearest.other").alias("nearest_keyword"),
        F.coalesce(-F.col("nearest.shared"), F.lit(0)).alias("shared"))


def keyword_poll_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which keywords can go: what would be lost without each, and which other finds most of the same products?"""
    return keyword_value(read_table(spark, data_dir, "price_history"))


# -- the same question in plain SQL, used to test the job ----------------------------------

KEYWORD_POLL_VALUE_SQL = """WITH found AS (
  SELECT DISTINCT keyword, product_id FROM price_history WHERE keyword IS NOT NULL AND product_id IS NOT NULL),
alone AS (SELECT product_id FROM found GROUP BY product_id HAVING count(*) = 1),
dropped AS (SELECT product_id FROM (""" + PRODUCTS_BELOW_PEAK_SQL + """)),
shared AS (
  SELECT mine.keyword, theirs.keyword AS other, count(*) AS n
  FROM found mine JOIN found theirs USING (product_id) WHERE mine.keyword <> theirs.keyword GROUP BY ALL)
SELECT keyword, count(*) AS products, count(*) FILTER (product_id IN (FROM alone)) AS only_here,
       count(*) FILTER (product_id IN (FROM alone) AND product_id IN (FROM dropped)) AS drops_only_here,
       (SELECT first(other ORDER BY n DESC, other) FROM shared WHERE shared.keyword = found.keyword) AS nearest_keyword,
       coalesce((SELECT max(n) FROM shared WHERE shared.keyword = found.keyword), 0) AS shared
FROM found GROUP BY keyword"""
