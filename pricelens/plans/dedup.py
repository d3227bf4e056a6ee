"""Near-duplicate listing jobs over the product mart."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import titles
from pricelens.plans import mart as mart_plans
from pricelens.schemas import MART, MART_COLUMNS
from pricelens.sources.tables import VersionedTable, Workspace, read_table, table_path

log = logging.getLogger(__name__)


def dedup_batch(summaries: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The cheapest summary of each title cluster (ties to the lowest product).

    Each kept row is the summary's own, including its ``min_price``.
    """
    staged = summaries.checkpoint()
    clusters = titles.title_clusters(staged, threshold).checkpoint()
    sizes = clusters.groupBy("size").agg(F.count(F.lit(1)).alias("products")).orderBy("size").collect()
    log.info("title cluster sizes (size: products): %s", {r["size"]: r["products"] for r in sizes})
    return titles.cheapest_per_cluster(staged, clusters).select(*MART_COLUMNS)


def refresh_mart_with_dedup(history: DataFrame, mart: VersionedTable, threshold: float = 0.8):
    """Mart refresh with the near-duplicate stage between summary and upsert."""
    return mart_plans.refresh_mart(mart, dedup_batch(mart_plans.mart_batch(history), threshold))


# -- queries over a data folder ------------------------------------------------------------


def _mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mart_products")


def title_tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.title_tfidf(_mart(spark, data_dir)).select("product_id", "term", "weight")


def similar_title_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.similar_pairs(_mart(spark, data_dir))


def title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.title_clusters(_mart(spark, data_dir))


def cheapest_per_title_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = _mart(spark, data_dir)
    return titles.cheapest_per_cluster(docs, titles.title_clusters(docs)).select(
        "cluster_id", "product_id", "title", "last_price", "size")


def price_mart_title_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries of changed products, cheapest per title cluster, upserted into the mart."""
    mart = Workspace(spark).versioned("mart", MART, seed=table_path(data_dir, "mart_products"))
    refresh_mart_with_dedup(read_table(spark, data_dir, "price_history"), mart)
    return mart.read()


# -- the same questions in plain SQL (brute force over all pairs), used to test the jobs ----

def _tfidf(docs: str) -> str:
    return r"""
docs AS (""" + docs + r"""),
ndocs AS (SELECT count(*) AS n FROM docs),
toks AS (SELECT product_id, unnest(regexp_extract_all(lower(coalesce(title, '')), '[\p{L}\p{N}_]{2,}')) AS term
         FROM docs),
tf AS (SELECT product_id, term, count(*) AS tf FROM toks GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
raw AS (SELECT product_id, term, tf * (ln((1 + ndocs.n)::DOUBLE / (1 + df.df)) + 1) AS raw
        FROM tf JOIN df USING (term), ndocs),
w AS (SELECT product_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY product_id)) AS weight FROM raw),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, round(sum(a.weight * b.weight), 9) AS cosine
  FROM w a JOIN w b ON a.term = b.term AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING round(sum(a.weight * b.weight), 9) >= 0.8),
edges AS (SELECT product_a AS s, product_b AS d FROM pairs UNION ALL SELECT product_b, product_a FROM pairs),
reach AS (
  SELECT product_id AS node, product_id AS root FROM docs
  UNION
  SELECT e.d, r.root FROM reach r JOIN edges e ON e.s = r.node),
labels AS (SELECT node AS product_id, min(root) AS cluster_id FROM reach GROUP BY node),
clusters AS (
  SELECT product_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS size FROM labels)
"""


_MART_DOCS = "SELECT * FROM mart_products"

TITLE_TFIDF_WEIGHTS_SQL = "WITH RECURSIVE " + _tfidf(_MART_DOCS) + "SELECT product_id, term, weight FROM w"

SIMILAR_TITLE_PAIRS_SQL = "WITH RECURSIVE " + _tfidf(_MART_DOCS) + "SELECT * FROM pairs"

TITLE_CLUSTERS_SQL = "WITH RECURSIVE " + _tfidf(_MART_DOCS) + "SELECT * FROM clusters"

CHEAPEST_PER_TITLE_CLUSTER_SQL = "WITH RECURSIVE " + _tfidf(_MART_DOCS) + """
SELECT cluster_id, product_id, title, last_price, size FROM (
  SELECT c.cluster_id, c.size, m.product_id, m.title, m.last_price,
         row_number() OVER (PARTITION BY c.cluster_id ORDER BY m.last_price NULLS LAST, m.product_id) AS rn
  FROM clusters c JOIN mart_products m USING (product_id))
WHERE rn = 1"""

PRICE_MART_TITLE_DEDUP_SQL = (
    "WITH RECURSIVE " + mart_plans._SUMMARY_CTES.format(src="price_history") + ","
    + _tfidf("SELECT * EXCLUDE (distinct_prices, n) FROM summary WHERE distinct_prices >= 2") + """,
batch AS (
  SELECT * EXCLUDE (cluster_id, size, rn) FROM (
    SELECT d.*, c.cluster_id, c.size,
           row_number() OVER (PARTITION BY c.cluster_id ORDER BY d.last_price, d.product_id) AS rn
    FROM docs d JOIN clusters c USING (product_id))
  WHERE rn = 1)
SELECT * FROM mart_products WHERE product_id NOT IN (SELECT product_id FROM batch)
UNION ALL SELECT * FROM batch""")
