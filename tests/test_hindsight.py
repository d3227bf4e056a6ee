"""Price periods, past alerts and past buy signals.  The small series are made up for the tests."""

from datetime import datetime, timedelta

import pytest

from pricelens.plans import anomaly, hindsight, ingest, runs
from pricelens.schemas import HISTORY, KEYWORD_MAP, LANDING, OUTBOX, POLL_RUNS, QUARANTINE
from pricelens.sources.tables import Workspace
from tests.oracle import assert_same

CASES = [
    (hindsight.price_validity_periods, hindsight.PRICE_VALIDITY_PERIODS_SQL),
    (hindsight.drop_alert_episodes, hindsight.DROP_ALERT_EPISODES_SQL),
    (hindsight.buy_signal_backtest, hindsight.BUY_SIGNAL_BACKTEST_SQL),
    (hindsight.genuine_price_drops, hindsight.GENUINE_PRICE_DROPS_SQL),
    (anomaly.keyword_anomaly_causes, anomaly.KEYWORD_ANOMALY_CAUSES_SQL),
    (runs.scheduled_run_load, runs.SCHEDULED_RUN_LOAD_SQL),
    (runs.buy_timing_catch_up, runs.BUY_TIMING_CATCH_UP_SQL),
]
START = datetime(2026, 6, 1)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), sql, d)


def hourly(spark, prices):
    rows = [(f"7_{i}", 7, START + timedelta(hours=i), i, price) for i, price in enumerate(prices)]
    return spark.createDataFrame(rows, "id string, product_id bigint, dt timestamp_ntz, seq bigint, lprice bigint")


def test_periods_and_episodes(spark):
    obs = hourly(spark, [100, 100, 70, 60, 100, 80])
    periods = sorted(tuple(r)[1:3] + (r.observations,) for r in hindsight.price_periods(obs).collect())
    assert periods == [(1, 100, 2), (2, 70, 1), (3, 60, 1), (4, 100, 1), (5, 80, 1)]
    episodes = sorted((r.episode, r.alerts, r.lowest_price, r.recovered) for r in hindsight.alert_episodes(obs).collect())
    assert episodes == [(1, 2, 60, True), (2, 1, 80, False)]


def test_signal_needs_twelve_points_after_the_first_and_looks_a_day_ahead(spark):
    found = hindsight.backtest(hourly(spark, [100] * 12 + [90, 95, 89])).orderBy("dt").collect()
    assert [(r.id, r.price_diff_pct, r.next_min_price, r.held) for r in found] == [
        ("7_12", -10.0, 89, False), ("7_14", -11.0, None, None)]
    assert hindsight.backtest(hourly(spark, [100] * 11 + [90])).count() == 0


def test_a_short_peak_makes_no_deal(spark):
    """Product 7 cost 100 for all but one hour; product 8 really fell, and its polls were appended twice."""
    brief = [(7, h, h, price) for h, price in enumerate([100] * 9 + [200, 100])]
    fallen = [(8, 100 * again + 50 + h, h, price) for again in (0, 1) for h, price in enumerate([90, 0, 100, 100, 100, 60, 70, 60])]
    rows = [{"product_id": p, "seq": seq, "dt": START + timedelta(hours=h), "lprice": price, "title": "fan"}
            for p, seq, h, price in brief + fallen]
    found = {r.product_id: tuple(r)[1:] for r in hindsight.genuine_drops(spark.createDataFrame(rows, HISTORY)).collect()}
    assert found == {7: (100, 200, 100, 0.0, START + timedelta(hours=10), False),
                     8: (60, 100, 90, pytest.approx(100 / 3), START + timedelta(hours=7), True)}


def test_runs_load_whole_or_not_at_all(spark):
    """Run 1 misses a keyword, run 2 gets it at the second attempt, run 3 asks for nothing.  All polls are made up."""
    item = '{"productId": "%s", "lprice": "%s"}'
    minute = [START + timedelta(minutes=m) for m in range(6)]
    landing = spark.createDataFrame([
        ("fan", 200, minute[0], '{"items": [%s]}' % (item % (1, 10))), ("lamp", 500, minute[1], None),
        ("fan", 200, minute[2], '{"items": [%s, %s]}' % (item % (1, 20), item % (2, "call us"))),
        ("lamp", 200, minute[4], '{"items": []}'), ("stray", 200, minute[5], '{"items": [%s]}' % (item % (9, 9)))], LANDING)
    polls = spark.createDataFrame([
        (1, START, [("fan", minute[0]), ("lamp", minute[1])]), (3, START, None),
        (2, START + timedelta(hours=1), [("fan", minute[2]), ("lamp", None), ("lamp", minute[4]), (None, minute[5])])], POLL_RUNS)
    ws = Workspace(spark)
    store, rejects = ingest.snapshot_store(ws), ws.appendable("quarantine", QUARANTINE)
    for before in (0, 1):
        report = runs.load_runs(polls, landing, spark.createDataFrame([], KEYWORD_MAP), store, rejects)
        assert sorted((r.run_id, r.keywords, r.unanswered, r.failed, r.loaded_rows, r.total_rows) for r in report.collect()) == [
            (1, 2, 1, True, 0, before), (2, 2, 0, False, 1, 1), (3, 0, 0, True, 0, before)]
        assert [(r.id, r.lprice, r.dt) for r in store.read().collect()] == [("1_2026-06-01_01", 20, START + timedelta(hours=1))]
    assert {(r.reason, r.position) for r in rejects.read().collect()} == {("price", 1)}


def test_catching_up_posts_each_missed_digest_once(spark):
    """A product that falls slowly, polled every hour; its last three hours were missed.  All polls are made up."""
    def poll(hour):
        body = '{"items": [{"productId": "7", "title": "fan", "lprice": "%d"}]}' % (1000 - 10 * hour)
        return "fan", 200, START + timedelta(hours=hour, minutes=5), body

    ws = Workspace(spark)
    outbox, store = ws.appendable("outbox", OUTBOX), ingest.snapshot_store(ws)
    no_map = spark.createDataFrame([], KEYWORD_MAP)
    ingest.load_keyed_store(ingest.land(spark.createDataFrame([poll(h) for h in range(15)], LANDING), no_map), store)
    missed = spark.createDataFrame([poll(h) for h in (15, 16, 17)] + [("fan", 500, START + timedelta(hours=18), None)], LANDING)
    for _ in range(2):
        found = runs.catch_up(missed, no_map, store, outbox).orderBy("run_time").collect()
        assert [(r.run_time.hour, r.first_price, r.last_price, r.repeated) for r in found] == [
            (15, 990, 850, False), (16, 990, 840, True), (17, 990, 830, True), (18, 990, 830, True)]
        assert [r.key for r in outbox.read_segment(1).collect()] == [f"2026-06-01T{h}" for h in range(15, 19)]
    assert outbox.read().count() == 4 and store.read().count() == 18
