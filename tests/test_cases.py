"""Hand-worked boundary cases on small frames built here (all values are made up)."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from pricelens.functions import expressions as X
from pricelens.operators import anomaly, series, signals, summaries, writes
from pricelens.plans.buy_timing import buy_signals, strong_alerts
from pricelens.schemas import SNAPSHOT, STAGING
from pricelens.sources.tables import Workspace

T0 = datetime(2026, 6, 1, 0, 0)


def series_frame(spark, prices, product=1, titles=None):
    rows = []
    for i, p in enumerate(prices):
        dt = T0 + timedelta(hours=i)
        title = titles[i] if titles else "t"
        rows.append((f"{product}_{dt:%Y-%m-%d_%H}", dt, "여름", "kw", None, None, None, None, None, 0, None,
                     "http://l", p, None, None, product, "1", title, i + 1))
    return spark.createDataFrame(rows, SNAPSHOT)


@pytest.mark.parametrize("prices,expected", [
    ([100] * 12 + [90], -10.0),
    ([100] * 11 + [90], None),
    ([100] * 12 + [95], -5.0),
    ([100] * 12 + [96], None),
    ([100] * 11 + [80, 90], None),
    ([100, 200] + [100] * 23 + [96], None),
    ([0, 0] + [100] * 11 + [90], -10.0),
])
def test_buy_timing_boundaries(spark, prices, expected):
    got = buy_signals(series_frame(spark, prices)).collect()
    if expected is None:
        assert got == []
    else:
        assert len(got) == 1 and got[0].price_diff_pct == pytest.approx(expected)


def test_strong_threshold_is_inclusive(spark):
    ten = buy_signals(series_frame(spark, [100] * 12 + [90]))
    five = buy_signals(series_frame(spark, [100] * 12 + [95]))
    assert strong_alerts(ten).count() == 1
    assert strong_alerts(five).count() == 0
    row = strong_alerts(ten).first()
    assert (row.rank, row.fall_first, row.fall_first_pct) == (1, 10, pytest.approx(10.0))


def test_enrich_all_and_latest(spark):
    obs = series_frame(spark, [100] * 12 + [90], titles=["old"] * 6 + ["new"] * 7)
    assert buy_signals(obs, mode="all").count() == 2
    latest = buy_signals(obs, mode="latest").collect()
    assert [r.title for r in latest] == ["new"]


def test_summary_extremes_mean_and_pct(spark):
    s = summaries.product_price_summary(series_frame(spark, [100, 80, 100, 80, 83])).first()
    assert s.avg_price == 88
    assert s.min_price_dt == T0 + timedelta(hours=3 + 9)
    assert s.max_price_dt == T0 + timedelta(hours=2 + 9)
    assert s.price_diff_pct == -17.0
    z = summaries.product_price_summary(series_frame(spark, [0, 50])).first()
    assert (z.price_diff, z.price_diff_pct) == (50, 0.0)


def test_unchanged_product_is_not_in_mart(spark):
    assert summaries.changed_products(series_frame(spark, [70, 70])).count() == 0


def test_three_means(spark):
    obs = series_frame(spark, [100, 101])
    assert summaries.product_price_summary(obs).first().avg_price == 100
    same_time = obs.withColumn("dt", F.lit(T0))
    assert summaries.keyword_price_summary(same_time).first().avg_price == 101
    stats_rows = series_frame(spark, [50] + [100, 101] * 6)
    assert series.recent_price_stats(stats_rows).first().avg_price == pytest.approx(100.5)


@pytest.mark.parametrize("prev,cur,diff,flag", [
    (100, 105, 0.05, 1), (100, 104, 0.04, 0), (100, 95, 0.05, 1), (0, 50, None, 0)])
def test_anomaly_flags(spark, prev, cur, diff, flag):
    s = spark.createDataFrame([("k", T0, prev), ("k", T0 + timedelta(hours=1), cur)],
                              "keyword string, ts timestamp_ntz, avg_price bigint")
    row = anomaly.keyword_anomalies(s).filter(F.col("ts") > F.lit(T0)).first()
    assert row.anomal == flag
    assert row.diff_pct == (None if diff is None else pytest.approx(diff))


def test_anomaly_gap_matches_nothing(spark):
    s = spark.createDataFrame([("k", T0, 100), ("k", T0 + timedelta(hours=2), 200)],
                              "keyword string, ts timestamp_ntz, avg_price bigint")
    rows = anomaly.keyword_anomalies(s).collect()
    assert {(r.diff_pct, r.anomal) for r in rows} == {(0.0, 0)}


def test_scalar_expressions(spark):
    df = spark.createDataFrame([(" 12 ",), ("",), (None,), ("abc",)], "v string")
    got = [(r.a, r.ok) for r in df.select(X.to_amount("v").alias("a"), X.is_amount("v").alias("ok")).collect()]
    assert got == [(12, True), (0, True), (0, True), (None, False)]
    one = spark.createDataFrame([(datetime(2025, 6, 9, 20, 0), "Mon, 09 Jun 2025 14:03:11 +0900",
                                  "<b>A</b> &amp; B")], "t timestamp_ntz, d string, s string")
    r = one.select(X.to_local_time("t").alias("seoul"), X.response_time("d").alias("sent"),
                   X.strip_tags("s").alias("title")).first()
    assert r.seoul == datetime(2025, 6, 10, 5, 0)
    assert r.sent == datetime(2025, 6, 9, 14, 3)
    assert r.title == "A &amp; B"


def test_drop_metric_styles(spark):
    df = spark.createDataFrame([(100, 80)], "max_price bigint, last_price bigint")
    got = []
    for style in ("both_negative", "negative_amount", "both_positive"):
        amount, pct = X.drop_metrics("last_price", "max_price", style)
        got.append(tuple(df.select(amount, pct).first()))
    assert got == [(-20, -20.0), (-20, 20.0), (20, 20.0)]


def test_keyed_merges(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    batch = spark.createDataFrame([("b", 3), ("c", 4)], "k string, v int")
    def as_dict(df):
        return {r.k: r.v for r in df.collect()}

    assert as_dict(writes.replace_by_key(target, batch, "k")) == {"a": 1, "b": 3, "c": 4}
    assert as_dict(writes.upsert(target, batch, "k")) == {"a": 1, "b": 3, "c": 4}
    assert as_dict(writes.insert_if_absent(target, batch, "k", [F.col("v")])) == {"a": 1, "b": 2, "c": 4}
    twice = writes.replace_by_key(writes.replace_by_key(target, batch, "k"), batch, "k")
    assert as_dict(twice) == {"a": 1, "b": 3, "c": 4}


def test_empty_result_empties_a_snapshot_table(spark):
    table = Workspace(spark).versioned("signals", STAGING)
    table.replace(spark.createDataFrame([{"dt": T0, "keyword": "kw"}], STAGING))
    table.replace(spark.createDataFrame([], STAGING))
    assert table.exists() and table.read().count() == 0


def test_dense_ids_are_unique_and_ordered(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5000)
    got = writes.dense_rank_ids(df, [F.col("k")], name="n", start=10).select("k", "n").collect()
    assert sorted((r.k + 10, r.n) for r in got) == [(i + 10, i + 10) for i in range(5000)]


def test_signal_ranking_puts_larger_falls_first(spark):
    df = spark.createDataFrame([(2, "b", -20.0), (1, "a", -20.0), (3, "c", -30.0)],
                               "product_id bigint, title string, price_diff_pct double")
    for c in ("link", "keyword", "keyword_type"):
        df = df.withColumn(c, F.lit("x"))
    ranked = [(r.rank, r.product_id) for r in signals.rank_signals(df).orderBy("rank").collect()]
    assert ranked == [(1, 3), (2, 1), (3, 2)]


def test_failing_load_mode(spark):
    from pricelens.plans.ingest import RejectedResponses, land
    landing = spark.createDataFrame([("kw", 500, datetime(2026, 6, 7), '{"errorMessage": "made-up failure"}')],
                                    "keyword string, status int, fetched_at timestamp_ntz, body string")
    dim = spark.createDataFrame([("kw", "여름", 1)], "keyword string, keyword_type string, list_rank int")
    assert land(landing, dim).rows.count() == 0
    with pytest.raises(RejectedResponses):
        land(landing, dim, on_error="fail")


def test_run_hour_clock(spark):
    from pricelens.operators import responses
    # A made-up poll with one item.
    body = '{"lastBuildDate": "Mon, 09 Jun 2025 14:03:11 +0900", "items": [{"productId": " 7 ", "lprice": "100"}]}'
    landing = spark.createDataFrame([("kw", 200, datetime(2025, 6, 9, 5, 3), body)],
                                    "keyword string, status int, fetched_at timestamp_ntz, body string")
    dim = spark.createDataFrame([], "keyword string, keyword_type string, seasons bigint")
    items = responses.loadable_items(responses.classify_items(responses.flatten_items(
        responses.parse_responses(landing))))
    row = responses.normalize_listings(items, dim, "run_hour", run_time=datetime(2025, 6, 9, 6, 42)).first()
    assert (row.id, row.dt, row.keyword_type, row.product_id) == ("7_2025-06-09_06", datetime(2025, 6, 9, 6), "기타", 7)


def test_keyword_dictionary_shapes(spark):
    from pricelens.sources.keywords import classify_keyword, keyword_dim, keyword_map_from_config
    # Made-up keyword lists in both configuration shapes.
    by_season = keyword_map_from_config(spark, '{"여름": ["fan", "cooler"], "겨울": ["heater", "fan"]}')
    dim = {r.keyword: (r.keyword_type, r.seasons) for r in keyword_dim(by_season).collect()}
    assert dim == {"fan": ("여름", 2), "cooler": ("여름", 1), "heater": ("겨울", 1)}
    by_keyword = keyword_map_from_config(spark, {"fan": "여름", "heater": "겨울"})
    obs = spark.createDataFrame([("fan",), ("lamp",), (None,)], "keyword string")
    got = {r.keyword: r.keyword_type for r in classify_keyword(obs, keyword_dim(by_keyword)).collect()}
    assert got == {"fan": "여름", "lamp": "기타", None: "기타"}


def test_small_helpers(spark):
    from pricelens.operators.quality import ConstraintViolation, check_constraints, require
    from pricelens.plans.ingest import load_metrics
    a = spark.createDataFrame([(1, "x")], "seq bigint, v string")
    b = spark.createDataFrame([(2,)], "seq bigint")
    both = writes.union_batches(a, b)
    assert sorted((r.seq, r.v) for r in both.collect()) == [(1, "x"), (2, None)]
    assert writes.preview(both, 1).count() == 1
    assert load_metrics(b, both) == {"loaded": 1, "total": 2, "highest": 2}
    dup = spark.createDataFrame([(1,), (1,), (None,)], "seq bigint")
    check = check_constraints(dup, "t", "seq").first()
    assert (check.rows, check.null_keys, check.duplicate_keys, check.duplicate_rows, check.ok) == (3, 1, 1, 1, False)
    with pytest.raises(ConstraintViolation):
        require(check_constraints(dup, "t", "seq"))
