"""Loads account for every row, survive half-written tables and can be repeated.  All responses here are made up."""

import json
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pricelens.functions.expressions import is_digits, response_time, to_amount, wall_clock
from pricelens.plans import buy_timing, ingest, mart
from pricelens.schemas import HISTORY, KEYWORD_MAP, LANDING, MART, OUTBOX, QUARANTINE, SIGNALS, SNAPSHOT, STAGING
from pricelens.sources.tables import Workspace

ITEM = {"title": "fan", "lprice": "100", "hprice": "", "productId": "7"}
BUILT = "Mon, 01 Jun 2026 09:00:00 +0900"


def landed(spark, bodies, clock="fetch_hour"):
    rows = [("fan", 200, datetime(2026, 6, 1, i), body) for i, body in enumerate(bodies)]
    return ingest.land(spark.createDataFrame(rows, LANDING), spark.createDataFrame([], KEYWORD_MAP), clock)


def body(build=BUILT, **more):
    return json.dumps({"lastBuildDate": build, "items": [ITEM]} | more)


def test_other_fields_never_spoil_a_response(spark):
    got = landed(spark, [body(total="12"), body(total=12.5, start={}), body() + " tail", body() + body(), body() + "," + body()])
    assert got.rows.count() == 2
    assert [r.reason for r in got.rejects().collect()] == ["body"] * 3


def test_items_without_a_build_time_are_set_aside(spark):
    ws = Workspace(spark)
    builds = [BUILT, None, "", "Tue, 31 Feb 2026 09:00:00 +0900", "Mon, 01 Jux 2026 09:00:00 +0900", "Mon, 01 anF 2026 09:00:00 +0900"]
    table = ws.appendable("quarantine", QUARANTINE)
    report = ingest.load_keyed_store(landed(spark, map(body, builds), "build_time"), ingest.snapshot_store(ws), "insert", table)
    assert (report.loaded, report.total, report.rejected) == (1, 1, {"build_time": 5})


def test_build_time(spark):
    row = spark.range(1).select(response_time(F.lit("Mon, 1 Dec 2025 23:59:58 +0900")).alias("t")).first()
    assert row.t == datetime(2025, 12, 1, 23, 59)


def test_ids_without_an_hour_stay_in_the_store(spark):
    ws = Workspace(spark)
    seed = ws.path("seed")
    rows = [{"id": i, "seq": n} for n, i in enumerate(["1_2026-06-01_00", "legacy-7"])]
    spark.createDataFrame(rows, SNAPSHOT).write.parquet(seed)
    store = ingest.snapshot_store(ws, seed=seed)
    for _ in range(2):
        ingest.load_keyed_store(landed(spark, [None, None, body()]), store)
        assert sorted(r.id for r in store.read().collect()) == ["1_2026-06-01_00", "7_2026-06-01_02", "legacy-7"]


def test_first_run_without_stored_tables(spark):
    ws = Workspace(spark)
    report = ingest.load_keyed_store(landed(spark, [body()]), ingest.snapshot_store(ws, seed=ws.path("none")))
    assert (report.loaded, report.total) == (1, 1)
    assert not ws.versioned("mart", MART, seed=ws.path("none")).exists()
    history = ws.appendable("history", HISTORY, seeds=[ws.path("none")])
    for total in (1, 2):
        report = ingest.load_layered(landed(spark, [body()]), ws.versioned("staging", STAGING), history, datetime(2026, 6, 2, 12))
        assert (report.loaded, report.total, report.max_seq) == (1, total, total)
    assert {r.inserted_at for r in history.read().collect()} == {datetime(2026, 6, 2, 12)}


def test_a_half_written_segment_does_not_block_the_next_attempt(spark):
    table = Workspace(spark).appendable("t", KEYWORD_MAP)
    rows = spark.createDataFrame([("a", "b", 1)], KEYWORD_MAP)
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table.root}/seg=00000001")
    assert table.read().count() == 0 and not table.has_segment(1)
    table.append(rows, segment=1)
    assert table.read().count() == 1 and table.has_segment(1)
    with pytest.raises(FileExistsError):
        table.append(rows, segment=1)


def test_messages_are_posted_once(spark):
    outbox = Workspace(spark).appendable("outbox", OUTBOX)

    def run(hour):
        row = {"product_id": 1, "title": "fan", "dt": datetime(2026, 6, 1, hour), "first_price": 100, "last_price": 50,
               "min_price": 50, "max_price": 100, "avg_price": 80.0, "price_diff": -50, "price_diff_pct": -50.0}
        found = spark.createDataFrame([row], SIGNALS)
        buy_timing.write_digest(found, outbox, row["dt"])
        buy_timing.write_strong_alerts(found, outbox)
        in_mart = {**row, "avg_price": 80, **dict.fromkeys(("first_price_dt", "min_price_dt", "max_price_dt"), row["dt"])}
        mart.write_drop_alerts(spark.createDataFrame([in_mart], MART), outbox)
        return outbox.read().count()

    assert [run(3), run(3), run(4), run(3)] == [3, 3, 6, 6]


def test_loads_report_what_they_did(spark):
    ws = Workspace(spark)
    history = ws.appendable("history", HISTORY)
    at = datetime(2026, 6, 2, 12)
    snapshots = spark.createDataFrame([{"id": str(i), "seq": 40 - i} for i in range(3)], SNAPSHOT)
    for total in (3, 6):
        report = ingest.append_snapshots_to_history(snapshots, history, at)
        assert (report.loaded, report.total, report.max_seq) == (3, total, total)
    assert {(r.seq, r.id, r.lprice, r.inserted_at) for r in history.read_segment(2).collect()} == {
        (4, "2", 0, at), (5, "1", 0, at), (6, "0", 0, at)}


def test_an_empty_batch_leaves_staging_as_it_was(spark):
    staging = Workspace(spark).versioned("staging", STAGING)
    assert ingest.refresh_staging(landed(spark, [body()]).rows, staging)
    assert not ingest.refresh_staging(landed(spark, [None]).rows, staging)
    assert staging.read().count() == 1


def test_times_do_not_depend_on_the_zone_of_python(spark, monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Seoul")
    time.tzset()
    try:
        text = spark.range(1).select(wall_clock(datetime(2026, 6, 1, 12)).cast("string").alias("t")).first().t
    finally:
        monkeypatch.undo()
        time.tzset()
    assert text == "2026-06-01 12:00:00"


def test_any_white_space_around_numbers(spark):
    row = spark.createDataFrame([("　\t12 \n", " ")], "price string, blank string").select(
        to_amount("price"), to_amount("blank"), is_digits("price"), is_digits("blank")).first()
    assert tuple(row) == (12, 0, True, False)
