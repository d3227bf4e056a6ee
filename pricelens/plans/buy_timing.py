"""Buy-timing jobs: price changes, trailing statistics, signals, digest and strong alerts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import alerts, series, signals
from pricelens.schemas import OUTBOX, SIGNALS
from pricelens.sources.tables import AppendTable, VersionedTable, Workspace, read_table

STRONG_COLUMNS = ("rank", "product_id", "title", "price_diff_pct", "fall_first", "fall_first_pct",
                  "fall_max", "fall_max_pct", "text")


def buy_signals(obs: DataFrame, hours: int = 24, min_points: int = 12, near_min: float = 1.05,
                max_pct: float = -5.0, mode: str = "all") -> DataFrame:
    """Products that are a good buy now, described by their attributes in ``obs``.

    The statistics (one row per product) are checkpointed once, so the
    attribute join does not run the series windows a second time.
    """
    stats = series.recent_price_stats(obs, hours, min_points).checkpoint()
    return signals.enrich_signals(signals.is_buy_signal(stats, near_min, max_pct), obs, mode)


def publish_signals(found: DataFrame, table: VersionedTable) -> int:
    """Fully replace the signal table; no signals leaves it empty."""
    return table.replace(found)


def digest(found: DataFrame) -> DataFrame:
    return alerts.render_buy_digest(found)


def write_digest(found: DataFrame, outbox: AppendTable, run_at: datetime | None = None) -> DataFrame:
    """Put the digest (if there are signals) into the outbox as one message, once per run hour; returns it."""
    d = digest(found)
    alerts.post(alerts.outbox_rows(d, "buy_digest", F.lit(run_hour(run_at))), outbox)
    return d


def run_hour(run_at: datetime | None) -> str:
    return f"{run_at or datetime.now(timezone.utc):%Y-%m-%dT%H}"


def post_digests(found: DataFrame, outbox: AppendTable, run_at: datetime | None = None) -> int:
    """Put the run's signals into the outbox in messages of bounded length, each once; returns how many are new."""
    chunks = alerts.render_buy_digest_chunks(found)
    key = F.concat_ws("#", F.lit(run_hour(run_at)), F.col("chunk").cast("string"))
    return alerts.post(alerts.outbox_rows(chunks, "buy_digest", key, F.col("chunk")), outbox)


def strong_alerts(found: DataFrame, max_pct: float = -10.0) -> DataFrame:
    """Strong signals ranked by the largest fall first, one message each."""
    return _rendered(found, max_pct).select(*STRONG_COLUMNS)


def _rendered(found: DataFrame, max_pct: float) -> DataFrame:
    return alerts.render_signal_alerts(signals.rank_signals(signals.strong_signals(found, max_pct)))


def write_strong_alerts(found: DataFrame, outbox: AppendTable, max_pct: float = -10.0) -> DataFrame:
    """Put the strong alerts into the outbox, once per product and time; returns them."""
    messages = _rendered(found, max_pct).checkpoint()
    key = F.concat_ws("@", F.col("product_id").cast("string"), F.date_format("dt", "yyyy-MM-dd'T'HH:mm:ss"))
    alerts.post(alerts.outbox_rows(messages, "strong_signal", key, F.col("rank")), outbox)
    return messages.select(*STRONG_COLUMNS)


# -- queries over a data folder ------------------------------------------------------------


def _tracked(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tracked_prices")


def hourly_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse history reduced to one snapshot per product and hour (lowest seq)."""
    obs = series.hourly_series(read_table(spark, data_dir, "price_history"))
    return obs.select("id", "seq", *[c for c in obs.columns if c not in ("id", "seq")])


def price_change_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.price_changes(_tracked(spark, data_dir)).select(
        "id", "product_id", "dt", "lprice", "prev_lprice", "price_change_rate", "price_change_rate_pct", "defined")


def moving_average_series(spark: SparkSession, data_dir: str) -> DataFrame:
    obs = _tracked(spark, data_dir).select("id", "product_id", "dt", "seq", "lprice")
    rows = series.trailing_window(series.price_changes(obs))
    return series.moving_average(rows).select("id", "product_id", "dt", "lprice", F.col("n").cast("int"), "ma12")


def recent_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.recent_price_stats(_tracked(spark, data_dir))


def buy_timing_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals over the snapshot store, published to a fully replaced signal table."""
    table = Workspace(spark).versioned("summary_buy_timing", SIGNALS)
    publish_signals(buy_signals(_tracked(spark, data_dir)), table)
    return table.read()


def buy_timing_latest_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return buy_signals(_tracked(spark, data_dir), mode="latest")


def history_buy_timing_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals over the whole warehouse history, one snapshot per product and hour."""
    obs = series.hourly_series(read_table(spark, data_dir, "price_history"))
    return buy_signals(obs)


def buy_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    outbox = Workspace(spark).appendable("outbox", OUTBOX)
    return write_digest(buy_signals(_tracked(spark, data_dir)), outbox)


def strong_signal_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    outbox = Workspace(spark).appendable("outbox", OUTBOX)
    return write_strong_alerts(buy_signals(_tracked(spark, data_dir)), outbox)


# -- the same questions in plain SQL, used to test the jobs --------------------------------

_CHANGES = """
changes AS (
  SELECT *, lag(lprice) OVER (PARTITION BY product_id ORDER BY dt, seq) AS prev_lprice FROM {src}),
defined AS (
  SELECT * FROM changes
  WHERE prev_lprice IS NOT NULL AND NOT (prev_lprice = 0 AND lprice = 0)),
win AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY dt, seq) AS n,
         avg(lprice) OVER (PARTITION BY product_id ORDER BY dt, seq
                           ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS ma_raw
  FROM defined WHERE dt > (SELECT max(dt) FROM defined) - INTERVAL 24 HOUR),
stats AS (
  SELECT product_id, count(*) AS points,
         arg_min(lprice, n) AS first_price, arg_max(lprice, n) AS last_price,
         arg_max(dt, n) AS dt, arg_max(ma_raw, n) AS ma12,
         min(lprice) AS min_price, max(lprice) AS max_price, avg(lprice) AS avg_price
  FROM win GROUP BY product_id HAVING count(*) >= 12),
sig AS (
  SELECT *, last_price - first_price AS price_diff,
         (last_price - first_price)::DOUBLE / first_price * 100 AS price_diff_pct
  FROM stats
  WHERE first_price <> 0 AND last_price < ma12 AND last_price <= min_price * 1.05
    AND (last_price - first_price)::DOUBLE / first_price * 100 <= -5)
"""

_SIGNAL_SELECT = """
SELECT s.product_id, a.title, s.dt, a.link, a.keyword, a.keyword_type, s.first_price, s.last_price,
       s.min_price, s.max_price, s.avg_price, s.price_diff, s.price_diff_pct
FROM sig s JOIN (SELECT DISTINCT product_id, title, link, keyword, keyword_type FROM {src}) a
  USING (product_id)"""

HOURLY_PRICE_SERIES_SQL = """
SELECT id, seq, * EXCLUDE (rn, id, seq) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM price_history WHERE id IS NOT NULL)
WHERE rn = 1"""

PRICE_CHANGE_SERIES_SQL = """
SELECT id, product_id, dt, lprice, prev_lprice,
       CASE WHEN prev_lprice IS NULL OR prev_lprice = 0 THEN NULL
            ELSE (lprice - prev_lprice)::DOUBLE / prev_lprice END AS price_change_rate,
       CASE WHEN prev_lprice IS NULL OR prev_lprice = 0 THEN NULL
            ELSE (lprice - prev_lprice)::DOUBLE / prev_lprice * 100 END AS price_change_rate_pct,
       prev_lprice IS NOT NULL AND NOT (prev_lprice = 0 AND lprice = 0) AS defined
FROM (SELECT *, lag(lprice) OVER (PARTITION BY product_id ORDER BY dt, seq) AS prev_lprice FROM tracked_prices)"""

MOVING_AVERAGE_SERIES_SQL = "WITH " + _CHANGES.format(src="tracked_prices") + """
SELECT id, product_id, dt, lprice, n::INTEGER AS n, CASE WHEN n >= 12 THEN ma_raw END AS ma12 FROM win"""

RECENT_PRICE_STATS_SQL = "WITH " + _CHANGES.format(src="tracked_prices") + """
SELECT product_id, dt, points, first_price, last_price, min_price, max_price, avg_price, ma12,
       last_price - first_price AS price_diff,
       CASE WHEN first_price = 0 THEN NULL ELSE (last_price - first_price)::DOUBLE / first_price * 100 END
         AS price_diff_pct
FROM stats"""

BUY_TIMING_SIGNALS_SQL = ("WITH " + _CHANGES.format(src="tracked_prices")
                          + _SIGNAL_SELECT.format(src="tracked_prices"))

HISTORY_BUY_TIMING_SIGNALS_SQL = (
    "WITH hourly AS (" + HOURLY_PRICE_SERIES_SQL + "), "
    + _CHANGES.format(src="hourly") + _SIGNAL_SELECT.format(src="hourly")
)

BUY_TIMING_LATEST_ATTRIBUTES_SQL = "WITH " + _CHANGES.format(src="tracked_prices") + """,
latest AS (
  SELECT product_id, title, link, keyword, keyword_type FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY dt DESC, seq DESC) AS rn FROM tracked_prices)
  WHERE rn = 1)
SELECT s.product_id, a.title, s.dt, a.link, a.keyword, a.keyword_type, s.first_price, s.last_price,
       s.min_price, s.max_price, s.avg_price, s.price_diff, s.price_diff_pct
FROM sig s JOIN latest a USING (product_id)"""

STRONG_SIGNAL_ALERTS_SQL = ("WITH " + _CHANGES.format(src="tracked_prices") + ", signals AS ("
                            + _SIGNAL_SELECT.format(src="tracked_prices") + """)
SELECT row_number() OVER (ORDER BY price_diff_pct, product_id, title, link, keyword, keyword_type)::INTEGER AS rank,
       product_id, title, price_diff_pct,
       first_price - last_price AS fall_first,
       (first_price - last_price)::DOUBLE / first_price * 100 AS fall_first_pct,
       max_price - last_price AS fall_max,
       CASE WHEN max_price = 0 THEN NULL ELSE (max_price - last_price)::DOUBLE / max_price * 100 END AS fall_max_pct
FROM signals WHERE price_diff_pct <= -10""")
