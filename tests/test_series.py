import pytest

from pricelens.plans import anomaly, buy_timing
from tests.oracle import assert_same

CASES = [
    (buy_timing.hourly_price_series, buy_timing.HOURLY_PRICE_SERIES_SQL),
    (buy_timing.price_change_series, buy_timing.PRICE_CHANGE_SERIES_SQL),
    (buy_timing.moving_average_series, buy_timing.MOVING_AVERAGE_SERIES_SQL),
    (buy_timing.recent_price_stats, buy_timing.RECENT_PRICE_STATS_SQL),
    (buy_timing.buy_timing_signals, buy_timing.BUY_TIMING_SIGNALS_SQL),
    (buy_timing.buy_timing_latest_attributes, buy_timing.BUY_TIMING_LATEST_ATTRIBUTES_SQL),
    (buy_timing.history_buy_timing_signals, buy_timing.HISTORY_BUY_TIMING_SIGNALS_SQL),
    (buy_timing.strong_signal_alerts, buy_timing.STRONG_SIGNAL_ALERTS_SQL),
    (anomaly.keyword_price_summary, anomaly.KEYWORD_PRICE_SUMMARY_SQL),
    (anomaly.keyword_anomalies, anomaly.KEYWORD_ANOMALIES_SQL),
    (anomaly.history_keyword_anomalies, anomaly.HISTORY_KEYWORD_ANOMALIES_SQL),
    (anomaly.keyword_price_trend, anomaly.KEYWORD_PRICE_TREND_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    d = f"{data_root}/{folder}"
    df = job(spark, d)
    cols = [c for c in df.columns if c != "text"]
    n = assert_same(df.select(*cols), sql, d)
    print(job.__name__, folder, n)


def test_digest_has_one_block_per_signal_in_order(spark, sf001):
    from tests.oracle import duck
    signals = duck(buy_timing.BUY_TIMING_SIGNALS_SQL, sf001)
    rows = buy_timing.buy_digest(spark, sf001).collect()
    if len(signals) == 0:
        assert rows == []
        return
    assert len(rows) == 1 and rows[0].signals == len(signals)
    blocks = rows[0].text.split("\n\n[Buy now] ")
    assert len(blocks) == len(signals)
    ordered = signals.sort_values(["product_id", "title"])
    for block, title in zip(blocks, ordered["title"]):
        assert block.removeprefix("[Buy now] ").startswith(str(title))
