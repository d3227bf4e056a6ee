import pytest

from pricelens.plans import mart
from tests.oracle import assert_same

CASES = [
    (mart.products_below_peak, mart.PRODUCTS_BELOW_PEAK_SQL),
    (mart.products_below_peak_ignore_zero, mart.PRODUCTS_BELOW_PEAK_IGNORE_ZERO_SQL),
    (mart.changed_price_products, mart.CHANGED_PRICE_PRODUCTS_SQL),
    (mart.changed_product_history, mart.CHANGED_PRODUCT_HISTORY_SQL),
    (mart.product_price_summary, mart.PRODUCT_PRICE_SUMMARY_SQL),
    (mart.first_last_observation, mart.FIRST_LAST_OBSERVATION_SQL),
    (mart.product_attribute_variants, mart.PRODUCT_ATTRIBUTE_VARIANTS_SQL),
    (mart.mall_share, mart.MALL_SHARE_SQL),
    (mart.mart_drift_check, mart.MART_DRIFT_CHECK_SQL),
    (mart.price_mart_refresh, mart.PRICE_MART_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), sql, d)


def test_drop_alerts(spark, sf001):
    got = mart.drop_alerts(spark, sf001)
    assert_same(got.drop("text", "payload"), mart.DROP_ALERTS_SQL, sf001)
    row = got.first()
    if row is not None:
        assert '"text"' in row.payload and "won" in row.text
