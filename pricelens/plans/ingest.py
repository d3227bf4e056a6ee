"""Ingest jobs: landed responses into staging, the keyed snapshot store and the history.

Every load reads the landing with a declared schema, sets aside responses and
items it cannot load (with a reason) in a quarantine table, stamps snapshots
with the pipeline's clock and writes each layer once:

* keyed store, delete-and-insert by snapshot id (``replace``) or insert only
  ids it lacks (``insert``) -- only the snapshot hours the batch holds are
  rewritten, and a rerun with the same batch changes nothing;
* staging, overwritten by a non-empty batch;
* history, appended with new increasing ``seq`` values and a load time.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.expressions import WHITE_SPACE, snapshot_period, truncate_time, wall_clock
from pricelens.operators import anomaly, quality, responses, rollup, summaries, writes
from pricelens.operators.writes import append_with_ids
from pricelens.plans import anomaly as anomaly_plans
from pricelens.plans import buy_timing as buy_plans
from pricelens.plans import mart as mart_plans
from pricelens.schemas import (
    HISTORY, HISTORY_COLUMNS, KEYWORD_ANOMALY, KEYWORD_SUMMARY, MART, OUTBOX, QUARANTINE, SIGNALS, SNAPSHOT,
    SNAPSHOT_COLUMNS, STAGING, STORE_COLUMNS,
)
from pricelens.sources import keywords
from pricelens.sources.landing import read_responses
from pricelens.sources.records import read_records, write_records
from pricelens.sources.tables import AppendTable, PartitionedTable, VersionedTable, Workspace, read_table, table_path

log = logging.getLogger(__name__)


@dataclass
class Landed:
    """One landing read: parsed responses, classified items and canonical rows."""

    parsed: DataFrame
    classified: DataFrame
    rows: DataFrame

    def rejects(self) -> DataFrame:
        return responses.quarantine(self.parsed, self.classified)


@dataclass
class LoadReport:
    loaded: int = 0
    total: int = 0
    max_seq: int | None = None
    rejected: dict = field(default_factory=dict)


class RejectedResponses(RuntimeError):
    """Raised by a load that must not skip failed polls."""


def land(landing: DataFrame, keyword_map: DataFrame, clock: str = "fetch_hour",
         default_season: str = keywords.DEFAULT_SEASON, on_error: str = "skip",
         run_time: datetime | None = None) -> Landed:
    """Parse, classify and stamp a landing batch.

    ``on_error="fail"`` stops the load when any poll failed or sent an
    unreadable body (the stricter pipelines); ``"skip"`` sets them aside.
    """
    parsed = responses.parse_responses(landing)
    if on_error == "fail":
        bad = responses.response_rejects(parsed).limit(1).count()
        if bad:
            raise RejectedResponses("the landing holds failed or unreadable responses")
    classified = responses.classify_items(responses.flatten_items(parsed), clock)
    rows = responses.normalize_listings(responses.loadable_items(classified), keywords.keyword_dim(keyword_map),
                                        clock, default_season, run_time)
    return Landed(parsed, classified, rows)


def load_metrics(loaded: DataFrame, target: DataFrame, key: str = "seq") -> dict:
    """Rows loaded, total rows and the highest key, as a load reports them."""
    row = target.agg(F.count(F.lit(1)).alias("total"), F.max(key).alias("top")).first()
    return {"loaded": loaded.count(), "total": row["total"], "highest": row["top"]}


def refresh_staging(batch: DataFrame, staging: VersionedTable) -> bool:
    """Replace staging with the batch; an empty batch leaves staging as it was."""
    staged = batch.checkpoint()
    if staged.isEmpty():
        return False
    staging.replace(staged.select(*STAGING.fieldNames()))
    return True


def quarantine_rejects(landed: Landed, table: AppendTable | None) -> dict:
    """Write the rejects to the quarantine table; returns counts per reason."""
    if table is None:
        return {}
    reasons = ("status", "body", "product_id", "price", "build_time")
    table.append(landed.rejects(), None, *[F.count_if(F.col("reason") == r).alias(r) for r in reasons])
    report = {r: int(table.last_metrics[r]) for r in reasons if table.last_metrics[r]}
    log.info("quarantined %s", report)
    return report


def with_store_seq(batch: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Number batch rows in arrival order, from the microsecond of the load on.

    So later loads get higher numbers, and none has to look for the highest one stored.
    """
    start = (loaded_at or datetime.now(timezone.utc)).timestamp()
    return append_with_ids(int(start * 1_000_000), batch, responses.arrival_order(), "seq")


def snapshot_batch(landed: Landed) -> DataFrame:
    """One row per snapshot id: the earliest fetch, then lowest position, then keyword."""
    return writes.keep_first(landed.rows, "id", responses.arrival_order())


def snapshot_store(ws: Workspace, name: str = "tracked", seed: str | None = None) -> PartitionedTable:
    """The keyed snapshot store, partitioned by the hour each snapshot id names."""
    return ws.partitioned(name, SNAPSHOT, lambda: snapshot_period(F.col("id")), seed)


def load_keyed_store(landed: Landed, store: PartitionedTable, mode: str = "replace",
                     quarantine: AppendTable | None = None, loaded_at: datetime | None = None) -> LoadReport:
    """Load a landing batch into the keyed snapshot store by id.

    ``replace`` deletes stored rows whose id is in the batch, then inserts
    the batch; ``insert`` keeps stored rows and adds only missing ids.  Ids
    name their hour, so only the hours the batch holds are read and rewritten.
    """
    report = LoadReport(rejected=quarantine_rejects(landed, quarantine))
    batch = with_store_seq(snapshot_batch(landed), loaded_at).select(*SNAPSHOT_COLUMNS)
    hours = store.partitions_of(batch)
    current = store.read(hours)
    if mode == "replace":
        merged = writes.replace_by_key(current, batch, "id")
        report.loaded = batch.count()
    elif mode == "insert":
        fresh = batch.join(current.select("id"), "id", "left_anti")
        merged = current.unionByName(fresh)
        report.loaded = fresh.count()
    else:
        raise ValueError(f"unknown mode {mode!r}")
    if report.loaded:
        store.replace(merged)
    report.total = store.read().count()
    log.info("store %s: loaded %d, total %d", store.root, report.loaded, report.total)
    return report


def load_layered(landed: Landed, staging: VersionedTable, history: AppendTable,
                 loaded_at: datetime | None = None, quarantine: AppendTable | None = None) -> LoadReport:
    """Replace staging with the batch and append it to the history with new ids.

    An empty batch leaves staging as it was and appends nothing.
    """
    report = LoadReport(rejected=quarantine_rejects(landed, quarantine))
    batch = landed.rows.checkpoint()
    if batch.isEmpty():
        log.info("empty batch: staging and history unchanged")
        report.total = history.read().count()
        return report
    staging.replace(batch.select(*STAGING.fieldNames()))
    appended = append_to_history(append_with_ids(history.latest_max("seq"), batch, responses.arrival_order(), "seq"),
                                 history, loaded_at)
    appended.rejected = report.rejected
    return appended


def append_snapshots_to_history(snapshots: DataFrame, history: AppendTable,
                                loaded_at: datetime | None = None) -> LoadReport:
    """Append snapshot rows to the history again with fresh ids (ordered by
    their old ``seq``) and a load time; nothing is deduplicated."""
    new = append_with_ids(history.latest_max("seq"), snapshots.withColumnRenamed("seq", "old_seq"),
                          [F.col("old_seq").asc_nulls_last(), F.col("id").asc()], "seq")
    return append_to_history(new, history, loaded_at)


def append_to_history(numbered: DataFrame, history: AppendTable, loaded_at: datetime | None = None) -> LoadReport:
    """Append rows that have their ``seq``, with the load time; missing prices count as 0."""
    history.append(
        numbered.withColumn("lprice", F.coalesce("lprice", F.lit(0)))
        .withColumn("hprice", F.coalesce("hprice", F.lit(0)))
        .withColumn("inserted_at", wall_clock(loaded_at) if loaded_at else F.localtimestamp()),
        None, F.max("seq").alias("highest"))
    report = LoadReport(history.last_metrics["rows"], history.read().count(), history.last_metrics["highest"])
    log.info("history: appended %d rows, total %d, highest seq %s", report.loaded, report.total, report.max_seq)
    return report


REPLAY = "run_time timestamp_ntz, table_name string, loaded_rows bigint, total_rows bigint, highest_seq bigint"


def replay_hours(landing: DataFrame, keyword_map: DataFrame, ws: Workspace) -> DataFrame:
    """Load the landing hour by hour into the tables of ``ws``, as the scheduled runs would have.

    Each hour that any poll names is one run; missing tables are created.
    Returns what each run loaded into every table, four rows a run.
    """
    staging, mart = ws.versioned("staging", STAGING).ensure(), ws.versioned("mart", MART)
    history, quarantine = ws.appendable("history", HISTORY), ws.appendable("quarantine", QUARANTINE)
    store, days, report, top = snapshot_store(ws), rollup.daily_price_table(ws), [], None
    hour_of = truncate_time("fetched_at", "hour").alias("hour")
    for (hour,) in landing.select(hour_of).distinct().orderBy("hour").collect():
        polls = landing.filter((F.col("fetched_at") >= wall_clock(hour))
                               & (F.col("fetched_at") < wall_clock(hour + timedelta(hours=1))))
        landed = land(polls, keyword_map, "run_hour", run_time=hour)
        landed.rows = landed.rows.checkpoint()  # read for three tables
        appended = load_layered(landed, staging, history, hour, quarantine)
        kept = load_keyed_store(landed, store, "replace")
        summarised = mart_plans.refresh_mart_incrementally(history, days, mart, every_product=True)
        top = appended.max_seq or top
        report += [
            (hour, "staging", appended.loaded, staging.read().count(), None),
            (hour, "history", appended.loaded, appended.total, top),
            (hour, "snapshots", kept.loaded, kept.total, None),
            (hour, "mart", summarised.upserted, summarised.total, None),
        ]
    return landing.sparkSession.createDataFrame(report, REPLAY)


# -- queries over a data folder ------------------------------------------------------------


def _land(spark: SparkSession, data_dir: str, clock: str = "fetch_hour",
          default_season: str = keywords.DEFAULT_SEASON) -> Landed:
    return land(read_responses(spark, table_path(data_dir, "search_responses")),
                read_table(spark, data_dir, "keyword_map"), clock, default_season)


def flatten_response_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed item of the landed responses, fields as sent.

    Malformed bodies are counted on the way, in the metric ``malformed_bodies`` that the
    query reports to its listeners and the event log as ``landed_responses``.
    """
    parsed = responses.parse_responses(read_responses(spark, table_path(data_dir, "search_responses")))
    bad = F.count_if((F.col("status") == 200) & ~F.col("body_ok")).alias("malformed_bodies")
    return responses.flatten_items(parsed.observe("landed_responses", bad)).drop("status", "raw")


def quarantine_rejected_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landing's rejects to a quarantine table and return them."""
    landed = _land(spark, data_dir)
    table = Workspace(spark).appendable("quarantine", QUARANTINE)
    quarantine_rejects(landed, table)
    return table.read()


def keyword_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.keyword_dim(read_table(spark, data_dir, "keyword_map"))


def normalized_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return _land(spark, data_dir).rows


def top_listings_per_response(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    parsed = responses.parse_responses(read_responses(spark, table_path(data_dir, "search_responses")))
    return responses.top_listings(responses.flatten_items(parsed), n).select(
        "keyword", "fetched_at", "position", "product_id_text", "title")


def response_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = _land(spark, data_dir)
    return responses.load_audit(landed.parsed, landed.classified)


def _keyed_load(spark: SparkSession, data_dir: str, clock: str, mode: str, seeded: bool = True,
                default_season: str = keywords.DEFAULT_SEASON) -> DataFrame:
    ws = Workspace(spark)
    store = snapshot_store(ws, seed=table_path(data_dir, "tracked_prices") if seeded else None)
    load_keyed_store(_land(spark, data_dir, clock, default_season), store, mode,
                     ws.appendable("quarantine", QUARANTINE))
    return store.read().select(*STORE_COLUMNS)


def ingest_replace_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly keyed load (UTC fetch hour): delete-by-id, then insert the batch."""
    return _keyed_load(spark, data_dir, "fetch_hour", "replace")


def ingest_seoul_hour_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed delete-and-insert load stamped with the Seoul wall-clock hour."""
    return _keyed_load(spark, data_dir, "seoul_hour", "replace")


def ingest_minute_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute-grain snapshots into an initially empty store, inserting only new ids."""
    return _keyed_load(spark, data_dir, "fetch_minute", "insert", seeded=False,
                       default_season=keywords.UNKNOWN_SEASON)


def ingest_server_time_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots stamped by the response's build time, inserted only where the id is new."""
    return _keyed_load(spark, data_dir, "build_time", "insert")


def _layered(spark: SparkSession, data_dir: str, loaded_at: datetime | None = None):
    ws = Workspace(spark)
    staging = ws.versioned("staging", STAGING)
    history = ws.appendable("history", HISTORY, seeds=[table_path(data_dir, "price_history")])
    report = load_layered(_land(spark, data_dir, "fetch_second"), staging, history, loaded_at,
                          ws.appendable("quarantine", QUARANTINE))
    return ws, staging, history, report


def ingest_layered_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the landed batch and append it to the history; returns the history."""
    _, _, history, _ = _layered(spark, data_dir)
    return history.read()


def daily_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening, closing, lowest and highest price per product and day.

    The days of the history are stored first; the landed batch is then appended to the history and added
    to the stored days without reading the history again.
    """
    ws = Workspace(spark)
    days = rollup.daily_price_table(ws)
    days.replace(rollup.daily_prices(read_table(spark, data_dir, "price_history")))
    history = ws.appendable("history", HISTORY, seeds=[table_path(data_dir, "price_history")])
    load_layered(_land(spark, data_dir, "fetch_second"), ws.versioned("staging", STAGING), history,
                 quarantine=ws.appendable("quarantine", QUARANTINE))
    if history.last_segment is not None:
        rollup.add_to_days(history.read_segment(history.last_segment), days)
    return rollup.price_chart(days.read())


def staging_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging table after loading the landed batch."""
    staging = Workspace(spark).versioned("staging", STAGING)
    refresh_staging(_land(spark, data_dir, "fetch_second").rows, staging)
    return staging.read()


def history_append_with_ids(spark: SparkSession, data_dir: str, loaded_at: datetime | None = None) -> DataFrame:
    """Append the snapshot store to the history with fresh ids; returns the new rows."""
    history = Workspace(spark).appendable("history", HISTORY, seeds=[table_path(data_dir, "price_history")])
    append_snapshots_to_history(read_table(spark, data_dir, "tracked_prices"), history, loaded_at)
    return history.read_segment(history.last_segment).select(
        "seq", "id", "dt", "keyword_type", "keyword", "lprice", "hprice", "product_id", "title", "inserted_at")


def records_json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = Workspace(spark).path("records")
    write_records(read_table(spark, data_dir, "tracked_prices"), path)
    return read_records(spark, path, SNAPSHOT)


def reclassify_history_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history row's season under the current dictionary, and whether it changes."""
    history = read_table(spark, data_dir, "price_history").select("seq", "keyword", "keyword_type")
    dim = keywords.keyword_dim(read_table(spark, data_dir, "keyword_map"))
    looked_up = keywords.classify_keyword(history.withColumnRenamed("keyword_type", "stored_type"), dim,
                                          out="new_type")
    new_type = F.when(F.col("keyword").isNotNull(), F.col("new_type"))
    return looked_up.withColumn("new_type", new_type).select(
        "seq", "keyword", "stored_type", "new_type",
        (~F.col("stored_type").eqNullSafe(F.col("new_type"))).alias("changed"))


def snapshot_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key checks on the stored tables; failures are reported as rows, not raised."""
    tracked = read_table(spark, data_dir, "tracked_prices")
    mart = read_table(spark, data_dir, "mart_products")
    history = read_table(spark, data_dir, "price_history")
    checks = [
        quality.check_constraints(tracked, "tracked_prices", "id"),
        quality.check_constraints(mart, "mart_products", "product_id"),
        quality.check_constraints(history, "price_history", "seq"),
        quality.check_constraints(history, "price_history", "id"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def load_latency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword and poll day: rows, rows loaded over an hour late, repeated snapshot
    rows, and the largest and mean load delay in hours."""
    return quality.load_latency(read_table(spark, data_dir, "price_history"))


# -- hourly cycles -------------------------------------------------------------------------


def buy_timing_hourly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing into the keyed store, recompute signals, post the digest of the newest poll's hour."""
    ws = Workspace(spark)
    store = snapshot_store(ws, seed=table_path(data_dir, "tracked_prices"))
    load_keyed_store(_land(spark, data_dir, "fetch_hour"), store, "replace", ws.appendable("quarantine", QUARANTINE))
    signals = ws.versioned("summary_buy_timing", SIGNALS)
    buy_plans.publish_signals(buy_plans.buy_signals(store.read()), signals)
    newest = read_responses(spark, table_path(data_dir, "search_responses")).agg(F.max("fetched_at")).first()[0]
    buy_plans.post_digests(signals.read(), ws.appendable("outbox", OUTBOX), newest)
    return signals.read()


def keyword_anomaly_hourly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing (Seoul hours), rebuild the keyword summary and the anomaly flags."""
    ws = Workspace(spark)
    store = snapshot_store(ws, seed=table_path(data_dir, "tracked_prices"))
    load_keyed_store(_land(spark, data_dir, "seoul_hour"), store, "replace", ws.appendable("quarantine", QUARANTINE))
    summary = ws.versioned("summary_shop_keyword", KEYWORD_SUMMARY)
    summary.replace(summaries.keyword_price_summary(store.read()))
    quality.require(quality.check_constraints(summary.read(), "summary_shop_keyword", ["dt", "keyword"],
                                              not_null=["avg_price", "min_price", "max_price"]))
    stored = summary.read().withColumn("ts", F.to_timestamp_ntz("dt", F.lit("yyyy-MM-dd HH:mm:ss")))
    flagged = anomaly.keyword_anomalies(stored).withColumnRenamed("dt", "id").select(
        *anomaly_plans.ANOMALY_COLUMNS)
    result = ws.versioned("anomaly", KEYWORD_ANOMALY)
    result.replace(flagged)
    return result.read()


def layered_hourly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and append the landing, upsert the product mart, write drop alerts."""
    ws, _, history, report = _layered(spark, data_dir)
    mart = ws.versioned("mart", MART, seed=table_path(data_dir, "mart_products"))
    mart_plans.refresh_mart_incrementally(history, rollup.daily_price_table(ws), mart)
    return mart_plans.write_drop_alerts(mart.read(), ws.appendable("outbox", OUTBOX))


def replay_landed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild an empty deployment from the landed responses; returns each run's load report."""
    return replay_hours(read_responses(spark, table_path(data_dir, "search_responses")),
                        read_table(spark, data_dir, "keyword_map"), Workspace(spark))


# -- the same questions in plain SQL over the stored tables, used to test the jobs --------

_SPACE = f"'{WHITE_SPACE}'"

_LANDED = r"""
r AS (SELECT DISTINCT * FROM search_responses),
parsed AS (
  SELECT *, body IS NOT NULL AND coalesce(json_valid(body), false)
            AND (CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END) AS body_ok
  FROM r),
ok AS (
  SELECT keyword, status, fetched_at, json_extract_string(body, '$.lastBuildDate') AS last_build,
         json_extract(body, '$.items') AS items
  FROM parsed WHERE status = 200 AND body_ok),
pos AS (
  SELECT keyword, status, fetched_at, last_build, items, unnest(range(json_array_length(items)::BIGINT)) AS i
  FROM ok WHERE items IS NOT NULL AND json_type(items) = 'ARRAY'),
raw_items AS (
  SELECT keyword, status, fetched_at, last_build, i::INTEGER AS position,
         json_extract(items, '$[' || i || ']')::VARCHAR AS raw
  FROM pos),
items AS (
  SELECT keyword, status, fetched_at, last_build, position, raw,
         json_extract_string(raw, '$.title') AS title, json_extract_string(raw, '$.link') AS link,
         json_extract_string(raw, '$.image') AS image, json_extract_string(raw, '$.lprice') AS lprice,
         json_extract_string(raw, '$.hprice') AS hprice, json_extract_string(raw, '$.mallName') AS mall_name,
         json_extract_string(raw, '$.productId') AS product_id_text,
         json_extract_string(raw, '$.productType') AS product_type,
         json_extract_string(raw, '$.brand') AS brand, json_extract_string(raw, '$.maker') AS maker,
         json_extract_string(raw, '$.category1') AS category1, json_extract_string(raw, '$.category2') AS category2,
         json_extract_string(raw, '$.category3') AS category3, json_extract_string(raw, '$.category4') AS category4
  FROM raw_items),
cls AS (
  SELECT *, CASE
      WHEN product_id_text IS NULL OR NOT regexp_full_match(trim(product_id_text, {space}), '[0-9]+') THEN 'product_id'
      WHEN NOT (lprice IS NULL OR trim(lprice, {space}) = '' OR regexp_full_match(trim(lprice, {space}), '[0-9]+'))
        OR NOT (hprice IS NULL OR trim(hprice, {space}) = '' OR regexp_full_match(trim(hprice, {space}), '[0-9]+')) THEN 'price'
    END AS reason
  FROM items),
dim AS (
  SELECT keyword, keyword_type FROM (
    SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY list_rank, keyword_type) AS rn FROM keyword_map)
  WHERE rn = 1)
""".replace("{space}", _SPACE)


def _normalized(dt: str, id_format: str, default: str = "기타") -> str:
    """Canonical rows of loadable items with the given snapshot time and id format."""
    return f"""
norm AS (
  SELECT CAST(trim(c.product_id_text, {_SPACE}) AS BIGINT)::VARCHAR || '_' || strftime({dt}, '{id_format}') AS id,
         {dt} AS dt, coalesce(d.keyword_type, '{default}') AS keyword_type, c.keyword, c.brand,
         c.category1, c.category2, c.category3, c.category4,
         CASE WHEN c.hprice IS NULL OR trim(c.hprice, {_SPACE}) = '' THEN 0 ELSE CAST(trim(c.hprice, {_SPACE}) AS BIGINT) END AS hprice,
         c.image, c.link,
         CASE WHEN c.lprice IS NULL OR trim(c.lprice, {_SPACE}) = '' THEN 0 ELSE CAST(trim(c.lprice, {_SPACE}) AS BIGINT) END AS lprice,
         c.maker, c.mall_name, CAST(trim(c.product_id_text, {_SPACE}) AS BIGINT) AS product_id, c.product_type, c.title,
         c.fetched_at, c.position
  FROM cls c LEFT JOIN dim d ON c.keyword = d.keyword
  WHERE c.reason IS NULL),
batch AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, position, keyword) AS rn FROM norm)
  WHERE rn = 1)
"""


_STORE_COLS = ("id, dt, keyword_type, keyword, brand, category1, category2, category3, category4, hprice, "
               "image, link, lprice, maker, mall_name, product_id, product_type, title")
_FETCH_HOUR = "date_trunc('hour', c.fetched_at)"
_SEOUL_HOUR = "date_trunc('hour', c.fetched_at + INTERVAL 9 HOUR)"
_FETCH_MINUTE = "date_trunc('minute', c.fetched_at)"
_FETCH_SECOND = "date_trunc('second', c.fetched_at)"
_BUILD_MINUTE = (r"date_trunc('minute', strptime(regexp_extract(c.last_build, "
                 r"'^[A-Za-z]{3}, +(\d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2}) [+-]\d{4}$', 1), "
                 r"'%d %b %Y %H:%M:%S'))")

FLATTEN_RESPONSE_ITEMS_SQL = "WITH " + _LANDED + """
SELECT keyword, fetched_at, last_build, position, title, link, image, lprice, hprice, mall_name,
       product_id_text, product_type, brand, maker, category1, category2, category3, category4
FROM items"""

QUARANTINE_REJECTED_ITEMS_SQL = "WITH " + _LANDED + """
SELECT keyword, fetched_at, status, NULL::INTEGER AS position,
       CASE WHEN status IS NULL OR status <> 200 THEN 'status' ELSE 'body' END AS reason, body AS raw
FROM parsed WHERE status IS NULL OR status <> 200 OR NOT body_ok
UNION ALL
SELECT keyword, fetched_at, status, position, reason, raw FROM cls WHERE reason IS NOT NULL"""

KEYWORD_DIMENSION_SQL = """
SELECT d.keyword, d.keyword_type, s.seasons
FROM (SELECT keyword, keyword_type FROM (
        SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY list_rank, keyword_type) AS rn FROM keyword_map)
      WHERE rn = 1) d
JOIN (SELECT keyword, count(DISTINCT keyword_type) AS seasons FROM keyword_map GROUP BY keyword) s USING (keyword)"""

NORMALIZED_LISTINGS_SQL = "WITH " + _LANDED + "," + _normalized(_FETCH_HOUR, "%Y-%m-%d_%H") + "SELECT * FROM norm"

TOP_LISTINGS_PER_RESPONSE_SQL = "WITH " + _LANDED + """
SELECT keyword, fetched_at, position, product_id_text, title FROM items WHERE position < 100"""

RESPONSE_LOAD_AUDIT_SQL = "WITH " + _LANDED + """,
per_response AS (
  SELECT keyword, date_trunc('hour', fetched_at) AS hour, count(*) AS responses,
         count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failed,
         count(*) FILTER (WHERE status = 200 AND NOT body_ok) AS bad_body
  FROM parsed GROUP BY 1, 2),
per_item AS (
  SELECT keyword, date_trunc('hour', fetched_at) AS hour, count(*) AS items,
         count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
  FROM cls GROUP BY 1, 2)
SELECT p.keyword, p.hour, p.responses, p.failed, p.bad_body, coalesce(i.items, 0) AS items,
       coalesce(i.rejected, 0) AS rejected, coalesce(i.items, 0) - coalesce(i.rejected, 0) AS loaded
FROM per_response p LEFT JOIN per_item i USING (keyword, hour)"""

INGEST_REPLACE_BY_ID_SQL = ("WITH " + _LANDED + "," + _normalized(_FETCH_HOUR, "%Y-%m-%d_%H")
                            + f"""
SELECT {_STORE_COLS} FROM tracked_prices WHERE id NOT IN (SELECT id FROM batch)
UNION ALL SELECT {_STORE_COLS} FROM batch""")

INGEST_SEOUL_HOUR_SNAPSHOTS_SQL = ("WITH " + _LANDED + "," + _normalized(_SEOUL_HOUR, "%Y-%m-%d_%H")
                                   + f"""
SELECT {_STORE_COLS} FROM tracked_prices WHERE id NOT IN (SELECT id FROM batch)
UNION ALL SELECT {_STORE_COLS} FROM batch""")

INGEST_MINUTE_SNAPSHOTS_SQL = ("WITH " + _LANDED + "," + _normalized(_FETCH_MINUTE, "%Y-%m-%d_%H-%M", "알수없음")
                               + f"SELECT {_STORE_COLS} FROM batch")

INGEST_SERVER_TIME_SNAPSHOTS_SQL = ("WITH " + _LANDED + "," + _normalized(_BUILD_MINUTE, "%Y-%m-%d_%H")
                                    + f"""
SELECT {_STORE_COLS} FROM tracked_prices
UNION ALL SELECT {_STORE_COLS} FROM batch WHERE id NOT IN (SELECT id FROM tracked_prices)""")

_NEW_HISTORY = """,
new_rows AS (
  SELECT (SELECT max(seq) FROM price_history)
           + row_number() OVER (ORDER BY fetched_at, position, keyword NULLS LAST) AS seq,
         product_id::VARCHAR || '_' || strftime(dt, '%Y-%m-%d_%H') AS id,
         dt, keyword_type, keyword, brand, category1, category2, category3, category4, hprice, image, link,
         lprice, maker, mall_name, product_id, product_type, title
  FROM norm)
"""

INGEST_LAYERED_STAGING_SQL = ("WITH " + _LANDED + "," + _normalized(_FETCH_SECOND, "%Y-%m-%d_%H") + _NEW_HISTORY
                              + """
SELECT * EXCLUDE (inserted_at) FROM price_history
UNION ALL SELECT * FROM new_rows""")

DAILY_PRICE_ROLLUP_SQL = ("WITH " + _LANDED + "," + _normalized(_FETCH_SECOND, "%Y-%m-%d_%H") + _NEW_HISTORY + """,
polled AS (
  SELECT product_id, dt + INTERVAL 9 HOUR AS seen, seq, lprice FROM price_history
  UNION ALL SELECT product_id, dt + INTERVAL 9 HOUR, seq, lprice FROM new_rows)
SELECT product_id, seen::DATE AS day, first(lprice ORDER BY seen, seq) AS open_price, min(seen) AS open_dt,
       last(lprice ORDER BY seen, seq) AS close_price, max(seen) AS close_dt,
       min(lprice) AS low_price, last(seen ORDER BY lprice DESC, seen) AS low_dt,
       max(lprice) AS high_price, last(seen ORDER BY lprice, seen) AS high_dt, sum(lprice)::BIGINT AS price_sum, count(*) AS rows
FROM polled WHERE product_id IS NOT NULL GROUP BY product_id, day""")

STAGING_REFRESH_SQL = ("WITH " + _LANDED + "," + _normalized(_FETCH_SECOND, "%Y-%m-%d_%H")
                       + "SELECT * EXCLUDE (id, fetched_at, position) FROM norm")

HISTORY_APPEND_WITH_IDS_SQL = """
SELECT (SELECT max(seq) FROM price_history) + row_number() OVER (ORDER BY seq, id) AS seq,
       id, dt, keyword_type, keyword, coalesce(lprice, 0) AS lprice, coalesce(hprice, 0) AS hprice,
       product_id, title
FROM tracked_prices"""

RECORDS_JSON_ROUND_TRIP_SQL = "SELECT * FROM tracked_prices"

RECLASSIFY_HISTORY_SEASONS_SQL = """
WITH dim AS (
  SELECT keyword, keyword_type FROM (
    SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY list_rank, keyword_type) AS rn FROM keyword_map)
  WHERE rn = 1)
SELECT h.seq, h.keyword, h.keyword_type AS stored_type,
       CASE WHEN h.keyword IS NULL THEN NULL ELSE coalesce(d.keyword_type, '기타') END AS new_type,
       h.keyword_type IS DISTINCT FROM
         (CASE WHEN h.keyword IS NULL THEN NULL ELSE coalesce(d.keyword_type, '기타') END) AS changed
FROM price_history h LEFT JOIN dim d ON h.keyword = d.keyword"""


def _key_check(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, '{key}' AS key_column, sum(n)::BIGINT AS rows,
       coalesce(sum(n) FILTER (WHERE k IS NULL), 0)::BIGINT AS null_keys,
       count(*) FILTER (WHERE k IS NOT NULL AND n > 1)::BIGINT AS duplicate_keys,
       coalesce(sum(n - 1) FILTER (WHERE k IS NOT NULL AND n > 1), 0)::BIGINT AS duplicate_rows,
       coalesce(sum(n) FILTER (WHERE k IS NULL), 0) = 0 AND count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS ok
FROM (SELECT {key} AS k, count(*) AS n FROM {table} GROUP BY {key})"""


SNAPSHOT_CONSTRAINT_CHECK_SQL = " UNION ALL ".join([
    _key_check("tracked_prices", "id"), _key_check("mart_products", "product_id"),
    _key_check("price_history", "seq"), _key_check("price_history", "id"),
])


def _store_after_load(dt: str) -> str:
    """The keyed store after a delete-and-insert load; batch rows get seq values
    after every stored row, in arrival order."""
    return ("WITH " + _LANDED + "," + _normalized(dt, "%Y-%m-%d_%H") + f""",
store AS (
  SELECT {_STORE_COLS}, seq FROM tracked_prices WHERE id NOT IN (SELECT id FROM batch)
  UNION ALL
  SELECT {_STORE_COLS}, (SELECT max(seq) FROM tracked_prices)
         + row_number() OVER (ORDER BY fetched_at, position, keyword NULLS LAST) AS seq
  FROM batch)""")


BUY_TIMING_HOURLY_RUN_SQL = (_store_after_load(_FETCH_HOUR) + "," + buy_plans._CHANGES.format(src="store")
                             + buy_plans._SIGNAL_SELECT.format(src="store"))

KEYWORD_ANOMALY_HOURLY_RUN_SQL = (_store_after_load(_SEOUL_HOUR) + "," + anomaly_plans.PRICES.format(src="store")
                                  + anomaly_plans.MOVES)

REPLAY_LANDED_HOURS_SQL = "WITH " + _LANDED + "," + _normalized(_FETCH_HOUR, "%Y-%m-%d_%H") + """,
runs AS (SELECT DISTINCT date_trunc('hour', fetched_at) AS run_time FROM search_responses),
loads AS (
  SELECT run_time, count(norm.id) AS items, count(DISTINCT norm.id) AS ids
  FROM runs LEFT JOIN norm ON norm.dt = run_time GROUP BY run_time),
changed AS (
  SELECT run_time, product_id FROM runs JOIN norm ON norm.dt <= run_time
  GROUP BY run_time, product_id HAVING count(DISTINCT lprice) > 1),
products AS (
  SELECT run_time, count(product_id) AS n FROM runs LEFT JOIN changed USING (run_time) GROUP BY run_time)
SELECT run_time, 'history' AS table_name, items AS loaded_rows, CAST(sum(items) OVER so_far AS BIGINT) AS total_rows,
       nullif(total_rows, 0) AS highest_seq
FROM loads WINDOW so_far AS (ORDER BY run_time)
UNION ALL SELECT run_time, 'snapshots', ids, CAST(sum(ids) OVER (ORDER BY run_time) AS BIGINT), NULL FROM loads
UNION ALL SELECT run_time, 'staging', items,
                 coalesce(last_value(nullif(items, 0) IGNORE NULLS) OVER (ORDER BY run_time), 0), NULL FROM loads
UNION ALL SELECT run_time, 'mart', n, n, NULL FROM products"""

# Drop alerts after the layered cycle, without the free-worded text and payload.
LAYERED_HOURLY_RUN_ALERTS_SQL = (
    "WITH " + _LANDED + "," + _normalized(_FETCH_SECOND, "%Y-%m-%d_%H") + _NEW_HISTORY + """,
hist AS (SELECT * EXCLUDE (inserted_at) FROM price_history UNION ALL SELECT * FROM new_rows),"""
    + mart_plans._SUMMARY_CTES.format(src="hist") + """,
mart_batch AS (SELECT * EXCLUDE (distinct_prices, n) FROM summary WHERE distinct_prices >= 2),
new_mart AS (
  SELECT * FROM mart_products WHERE product_id NOT IN (SELECT product_id FROM mart_batch)
  UNION ALL SELECT * FROM mart_batch)
SELECT product_id, dt, last_price - max_price AS max_drop,
       CASE WHEN max_price = 0 THEN NULL ELSE (last_price - max_price)::DOUBLE / max_price * 100 END AS max_drop_pct
FROM new_mart
WHERE last_price::DOUBLE <= max_price::DOUBLE * 0.8 OR last_price::DOUBLE <= avg_price::DOUBLE * 0.8""")

LOAD_LATENCY_AUDIT_SQL = """
WITH d AS (
  SELECT *, (epoch_us(inserted_at) - epoch_us(dt)) / 3600000000.0 AS delay, dt::DATE AS day FROM price_history),
per_id AS (
  SELECT keyword, day, id, count(*) AS n, count(*) FILTER (WHERE delay > 1) AS late,
         max(delay) AS max_delay, sum(delay) AS sum_delay
  FROM d GROUP BY keyword, day, id)
SELECT keyword, day, sum(n)::BIGINT AS rows, sum(late)::BIGINT AS late_rows,
       sum(CASE WHEN id IS NOT NULL THEN n - 1 ELSE 0 END)::BIGINT AS repeated_rows,
       max(max_delay) AS max_delay_hours, sum(sum_delay) / sum(n) AS mean_delay_hours
FROM per_id GROUP BY keyword, day"""
