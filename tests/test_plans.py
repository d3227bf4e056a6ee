"""Plan checks: jobs over the history stay in the JVM and never pair rows blindly."""

import pytest

from pricelens.plans import anomaly, buy_timing, ingest, mart

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [
    mart.products_below_peak, mart.product_price_summary, mart.changed_price_products,
    mart.product_attribute_variants, mart.first_last_observation, buy_timing.hourly_price_series,
    buy_timing.recent_price_stats, buy_timing.history_buy_timing_signals, anomaly.history_keyword_anomalies,
    ingest.normalized_listings, ingest.reclassify_history_seasons, ingest.load_latency_audit,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_or_cartesian_steps(spark, sf001, job):
    df = job(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]


def test_flagship_scan_reads_only_needed_columns(spark, sf001):
    plan = mart.products_below_peak(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(product_id)]" in plan
    assert "inserted_at" not in plan and "image" not in plan


def test_buy_timing_reads_its_input_once(spark, sf001):
    """What follows the windows runs on their checkpointed result, not on another scan."""
    plan = buy_timing.recent_price_stats(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Scan ExistingRDD" in plan and "FileScan" not in plan
