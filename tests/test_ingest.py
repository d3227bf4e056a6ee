import pytest

from pricelens.plans import ingest
from pricelens.schemas import QUARANTINE
from pricelens.sources.tables import Workspace, read_table
from tests.oracle import assert_same

CASES = [
    (ingest.flatten_response_items, ingest.FLATTEN_RESPONSE_ITEMS_SQL, None),
    (ingest.quarantine_rejected_items, ingest.QUARANTINE_REJECTED_ITEMS_SQL, None),
    (ingest.keyword_dimension, ingest.KEYWORD_DIMENSION_SQL, None),
    (ingest.normalized_listings, ingest.NORMALIZED_LISTINGS_SQL, None),
    (ingest.top_listings_per_response, ingest.TOP_LISTINGS_PER_RESPONSE_SQL, None),
    (ingest.response_load_audit, ingest.RESPONSE_LOAD_AUDIT_SQL, None),
    (ingest.ingest_replace_by_id, ingest.INGEST_REPLACE_BY_ID_SQL, None),
    (ingest.ingest_seoul_hour_snapshots, ingest.INGEST_SEOUL_HOUR_SNAPSHOTS_SQL, None),
    (ingest.ingest_minute_snapshots, ingest.INGEST_MINUTE_SNAPSHOTS_SQL, None),
    (ingest.ingest_server_time_snapshots, ingest.INGEST_SERVER_TIME_SNAPSHOTS_SQL, None),
    (ingest.ingest_layered_staging, ingest.INGEST_LAYERED_STAGING_SQL, "inserted_at"),
    (ingest.staging_refresh, ingest.STAGING_REFRESH_SQL, None),
    (ingest.history_append_with_ids, ingest.HISTORY_APPEND_WITH_IDS_SQL, "inserted_at"),
    (ingest.records_json_round_trip, ingest.RECORDS_JSON_ROUND_TRIP_SQL, None),
    (ingest.reclassify_history_seasons, ingest.RECLASSIFY_HISTORY_SEASONS_SQL, None),
    (ingest.snapshot_constraint_check, ingest.SNAPSHOT_CONSTRAINT_CHECK_SQL, None),
    (ingest.buy_timing_hourly_run, ingest.BUY_TIMING_HOURLY_RUN_SQL, None),
    (ingest.keyword_anomaly_hourly_run, ingest.KEYWORD_ANOMALY_HOURLY_RUN_SQL, None),
    (ingest.load_latency_audit, ingest.LOAD_LATENCY_AUDIT_SQL, None),
]


@pytest.mark.parametrize("job,sql,skip", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, skip, folder):
    d = f"{data_root}/{folder}"
    df = job(spark, d)
    if skip:
        df = df.drop(skip)
    assert_same(df, sql, d)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_layered_cycle_alerts(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = ingest.layered_hourly_run(spark, d)
    assert_same(got.drop("text", "payload"), ingest.LAYERED_HOURLY_RUN_ALERTS_SQL, d)
    assert got.filter(~got.payload.startswith('{"text":')).count() == 0


def test_hourly_replay(spark, sf001):
    """The first three hours, which have to load what the same hours of a whole replay do."""
    last = "2026-06-07 08:59:59"
    landing = read_table(spark, sf001, "search_responses").filter(f"fetched_at <= timestamp_ntz'{last}'")
    ws = Workspace(spark)
    report = ingest.replay_hours(landing, read_table(spark, sf001, "keyword_map"), ws)
    assert assert_same(report, f"SELECT * FROM ({ingest.REPLAY_LANDED_HOURS_SQL}) WHERE run_time <= '{last}'", sf001) == 12
    assert ws.appendable("quarantine", QUARANTINE).read().count() > 0
