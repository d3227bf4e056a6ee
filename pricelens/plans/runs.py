"""Scheduled runs: loads that store a run whole or not at all, and signals of runs that were missed."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.functions.expressions import pct_change, snapshot_id, truncate_time, wall_clock
from pricelens.operators import alerts, responses, series, signals, writes
from pricelens.operators.summaries import ATTRIBUTE_COLUMNS
from pricelens.plans import ingest
from pricelens.schemas import OUTBOX, QUARANTINE, SNAPSHOT_COLUMNS
from pricelens.sources.landing import read_responses
from pricelens.sources.tables import AppendTable, PartitionedTable, Workspace, read_table, table_path

RUN = ["run_at", "run_id"]


def judged_runs(runs: DataFrame, landing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each run with its number of keywords and of unanswered ones and whether it failed, and the requests of all runs.

    A keyword is answered by any of the run's requests whose response can be read and lists items, if only none.
    """
    asked = runs.select(*RUN, F.inline("requests")).filter("keyword is not null").distinct()
    readable = responses.parse_responses(landing).filter("status = 200 and body_ok and j.items is not null")
    answers = readable.select("keyword", "fetched_at", F.lit(True).alias("answered")).distinct()
    keywords = asked.join(answers, ["keyword", "fetched_at"], "left").groupBy(*RUN, "keyword").agg(
        F.coalesce(F.bool_or("answered"), F.lit(False)).alias("answered"))
    counts = keywords.groupBy(*RUN).agg(F.count(F.lit(1)).alias("keywords"), F.count_if(~F.col("answered")).alias("unanswered"))
    judged = runs.select(*RUN).join(counts, RUN, "left").na.fill(0, ["keywords", "unanswered"])
    return judged.withColumn("failed", (F.col("keywords") == 0) | (F.col("unanswered") > 0)), asked


def so_far(runs: DataFrame, column: str) -> DataFrame:
    """Adds ``total``, the sum of ``column`` over a run and all before it; only hours, not runs, are summed in one task."""
    hours = runs.groupBy("run_at").agg(F.sum(column).alias("hour"))
    before = hours.select("run_at", (F.sum("hour").over(Window.orderBy("run_at")) - F.col("hour")).alias("before"))
    within = F.sum(column).over(Window.partitionBy("run_at").orderBy("run_id"))
    return runs.join(before, "run_at").withColumn("total", F.col("before") + within).drop("before")


def load_runs(runs: DataFrame, landing: DataFrame, keyword_map: DataFrame, store: PartitionedTable,
              quarantine: AppendTable) -> DataFrame:
    """Load the complete runs into the keyed store, in order; returns a report with a row per run.

    Rows are stamped with the hour of their run.  Where runs share snapshot ids the later
    one wins, so all runs are merged first and the store is written once.  Loading the
    same runs again leaves it as it is.  Responses that no run asked for are ignored.
    """
    judged, asked = judged_runs(runs, landing)
    judged = judged.checkpoint()
    complete = asked.join(judged.filter("not failed"), RUN, "left_semi").checkpoint()
    landed = ingest.land(landing.join(complete, ["keyword", "fetched_at"], "left_semi"), keyword_map)
    ingest.quarantine_rejects(landed, quarantine)
    rows = landed.rows.join(complete, ["keyword", "fetched_at"]).withColumn("dt", F.col("run_at")).withColumn(
        "id", snapshot_id("product_id", "run_at"))
    loaded = writes.keep_first(rows, [*RUN, "id"], responses.arrival_order()).checkpoint()

    newest = writes.keep_first(loaded, "id", [F.desc("run_at"), F.desc("run_id")])
    hours = store.partitions_of(loaded)
    stored = store.read(hours).select("id").checkpoint()
    kept = store.read().count()
    if hours:
        batch = ingest.with_store_seq(newest).select(*SNAPSHOT_COLUMNS)
        store.replace(writes.replace_by_key(store.read(hours), batch, "id"))

    first_seen = loaded.join(stored, "id", "left_anti").groupBy("id").agg(F.min(F.struct(*RUN)).alias("run")).groupBy("run").agg(
        F.count(F.lit(1)).alias("added")).select("run.*", "added")
    counts = loaded.groupBy(*RUN).agg(F.count(F.lit(1)).alias("loaded_rows"))
    report = judged.join(counts, RUN, "left").join(first_seen, RUN, "left").na.fill(0, ["loaded_rows", "added"])
    return so_far(report, "added").select(
        "run_id", "run_at", "keywords", "unanswered", "failed", "loaded_rows", (F.col("total") + kept).alias("total_rows"))


def missed_signals(store: DataFrame, hours: list[datetime], day: int = 24, points: int = 12) -> DataFrame:
    """The buy signals that a run in each of ``hours`` would have found, with all that a digest shows.

    A snapshot id names its hour, so what a run saw is what the store holds today up to that hour.  Price
    changes are worked out once, and each one is counted in the runs whose last day it belongs to.
    """
    changes = series.price_changes(store).filter("defined").select(
        "product_id", "dt", "seq", "lprice", *ATTRIBUTE_COLUMNS).checkpoint()
    newest = dict(changes.groupBy(truncate_time("dt", "hour")).agg(F.max("dt")).collect())
    runs, latest = [], None
    for hour in sorted({*hours, *newest}):
        latest = max(filter(None, (latest, newest.get(hour))), default=None)
        if hour in hours and latest:
            runs.append(F.struct(*[wall_clock(t).alias(n) for n, t in (
                ("run_time", hour), ("after", latest - timedelta(hours=day)), ("latest", latest))]))
    if not runs:
        runs = [F.lit(None).cast("struct<run_time: timestamp_ntz, after: timestamp_ntz, latest: timestamp_ntz>")]
    seen_by = F.filter(F.array(*runs), lambda run: (F.col("dt") > run["after"]) & (F.col("dt") <= run["latest"]))
    prices = F.transform(F.sort_array(F.collect_list(F.struct("dt", "seq", "lprice"))), lambda row: row["lprice"])
    stats = (
        changes.withColumn("run_time", F.explode(F.transform(seen_by, lambda run: run["run_time"])))
        .groupBy("run_time", "product_id").agg(  # a product has about a row an hour
            prices.alias("prices"), F.max_by(F.struct("dt", *ATTRIBUTE_COLUMNS), F.struct("dt", "seq")).alias("newest"),
            F.min("lprice").alias("min_price"), F.max("lprice").alias("max_price"), F.avg("lprice").alias("avg_price"))
        .filter(F.size("prices") >= points)
        .withColumns({"first_price": F.element_at("prices", 1), "last_price": F.element_at("prices", -1),
                      "ma12": F.aggregate(F.slice("prices", -points, points), F.lit(0).cast("bigint"), lambda a, b: a + b) / points})
        .withColumn("price_diff_pct", pct_change("first_price", "last_price"))
    )
    return signals.is_buy_signal(stats).select("*", "newest.*").drop("newest", "prices")


def catch_up(landing: DataFrame, keyword_map: DataFrame, store: PartitionedTable, outbox: AppendTable,
             quarantine: AppendTable | None = None) -> DataFrame:
    """Make up for missed hourly runs: load all landed hours, and post each run's digest in run order, once."""
    ingest.load_keyed_store(ingest.land(landing, keyword_map), store, "replace", quarantine)
    hours = [r[0] for r in landing.select(truncate_time("fetched_at", "hour")).distinct().collect()]
    found = missed_signals(store.read(), hours).checkpoint()
    digests = alerts.signal_block(found).groupBy("run_time").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("product_id", "block"))), lambda b: b["block"]), "\n\n").alias("text"))
    key = F.date_format("run_time", "yyyy-MM-dd'T'HH")
    alerts.post(alerts.outbox_rows(digests, "buy_digest", key, F.col("run_time")), outbox)
    follows = with_previous(found.sparkSession, sorted(hours))
    before = found.select("product_id", F.col("run_time").alias("previous"), F.lit(True).alias("repeated"))
    return found.join(follows, "run_time").join(before, ["product_id", "previous"], "left").select(
        "run_time", "product_id", "dt", "first_price", "last_price", "price_diff_pct",
        F.coalesce("repeated", F.lit(False)).alias("repeated"))


def with_previous(spark: SparkSession, hours: list[datetime]) -> DataFrame:
    """Each run hour with the run before it."""
    return spark.createDataFrame(list(zip(hours, [None, *hours])), "run_time timestamp_ntz, previous timestamp_ntz")


def buy_timing_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """The buy signals that each missed hourly run would have found in its own hour."""
    ws = Workspace(spark)
    return catch_up(
        read_responses(spark, table_path(data_dir, "search_responses")), read_table(spark, data_dir, "keyword_map"),
        ingest.snapshot_store(ws, seed=table_path(data_dir, "tracked_prices")), ws.appendable("outbox", OUTBOX),
        ws.appendable("quarantine", QUARANTINE))


def scheduled_run_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each scheduled run loads into the snapshot store: a run with an unanswered keyword loads nothing."""
    ws = Workspace(spark)
    return load_runs(
        read_table(spark, data_dir, "poll_runs"), read_responses(spark, table_path(data_dir, "search_responses")),
        read_table(spark, data_dir, "keyword_map"), ingest.snapshot_store(ws, seed=table_path(data_dir, "tracked_prices")),
        ws.appendable("quarantine", QUARANTINE))


# The runs one after another: what each adds to the ids stored before it.
SCHEDULED_RUN_LOAD_SQL = "WITH " + ingest._LANDED + "," + ingest._normalized("date_trunc('hour', c.fetched_at)", "%Y-%m-%d_%H") + """,
requests AS (
  SELECT run_id, run_at, r.keyword AS keyword, r.fetched_at AS fetched_at
  FROM (SELECT run_id, run_at, unnest(requests) AS r FROM poll_runs) WHERE r.keyword IS NOT NULL),
lists AS (SELECT DISTINCT keyword, fetched_at FROM ok WHERE json_type(items) = 'ARRAY'),
verdicts AS (
  SELECT run_id, run_at, count(DISTINCT q.keyword) AS keywords, count(DISTINCT q.keyword) - count(DISTINCT l.keyword) AS unanswered
  FROM poll_runs LEFT JOIN requests q USING (run_id, run_at)
  LEFT JOIN lists l ON l.keyword = q.keyword AND l.fetched_at = q.fetched_at GROUP BY run_id, run_at),
runs AS (SELECT *, keywords = 0 OR unanswered > 0 AS failed FROM verdicts),
taken AS (
  SELECT DISTINCT run_id, run_at, norm.product_id::VARCHAR || '_' || strftime(run_at, '%Y-%m-%d_%H') AS id
  FROM runs JOIN requests USING (run_id, run_at) JOIN norm ON norm.keyword = requests.keyword AND norm.fetched_at = requests.fetched_at
  WHERE NOT failed)
SELECT run_id, run_at, keywords, unanswered, failed,
       (SELECT count(*) FROM taken WHERE taken.run_id = runs.run_id) AS loaded_rows,
       (SELECT count(DISTINCT id) FROM (
          SELECT id FROM tracked_prices UNION ALL
          SELECT id FROM taken WHERE (taken.run_at, taken.run_id) <= (runs.run_at, runs.run_id))) AS total_rows
FROM runs"""


# Every run sees the store of its own hour; ids replaced later are replaced then.
BUY_TIMING_CATCH_UP_SQL = "WITH " + ingest._LANDED + "," + ingest._normalized("date_trunc('hour', c.fetched_at)", "%Y-%m-%d_%H") + """,
runs AS (SELECT run_time, lag(run_time) OVER (ORDER BY run_time) AS previous
         FROM (SELECT DISTINCT date_trunc('hour', fetched_at) AS run_time FROM search_responses)),
seen AS (
  SELECT run_time, product_id, dt, seq, lprice FROM runs JOIN tracked_prices t ON t.dt < run_time + INTERVAL 1 HOUR
  WHERE NOT EXISTS (SELECT 1 FROM batch WHERE batch.id = t.id AND batch.dt <= run_time)
  UNION ALL SELECT run_time, product_id, dt, 1000000000000 AS seq, lprice FROM runs JOIN batch ON batch.dt <= run_time),
priced AS (SELECT *, lag(lprice) OVER (PARTITION BY run_time, product_id ORDER BY dt, seq) AS old FROM seen),
moved AS (SELECT * FROM priced WHERE old IS NOT NULL AND NOT (old = 0 AND lprice = 0)),
recent AS (
  SELECT * FROM moved QUALIFY dt > max(dt) OVER (PARTITION BY run_time) - INTERVAL 24 HOUR),
series AS (
  SELECT run_time, product_id, max(dt) AS dt, list(lprice ORDER BY dt, seq) AS prices FROM recent GROUP BY ALL HAVING count(*) >= 12),
found AS (
  SELECT run_time, product_id, dt, prices[1] AS first_price, prices[-1] AS last_price,
         (last_price - first_price) / first_price * 100 AS price_diff_pct
  FROM series WHERE first_price > 0 AND last_price < list_avg(prices[-12:]) AND last_price <= 1.05::DOUBLE * list_min(prices)
    AND (last_price - first_price) / first_price * 100 <= -5)
SELECT f.*, p.product_id IS NOT NULL AS repeated
FROM found f JOIN runs USING (run_time) LEFT JOIN found p ON p.product_id = f.product_id AND p.run_time = runs.previous"""
