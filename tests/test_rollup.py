"""Stored daily prices: equal to the whole history's summary, whatever is added in which load."""

import os
from datetime import datetime

import pytest

from pricelens.operators import rollup, summaries
from pricelens.plans import ingest, mart
from pricelens.schemas import HISTORY, MART, MART_COLUMNS
from pricelens.sources.tables import Workspace, read_table
from tests.oracle import assert_same


def rows(df):
    return sorted(map(str, df.select(*MART_COLUMNS).collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_prices_match_sql(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_same(ingest.daily_price_rollup(spark, folder), ingest.DAILY_PRICE_ROLLUP_SQL, folder)


def test_days_add_up_to_the_whole_history(spark, sf0001):
    history = read_table(spark, sf0001, "price_history")
    expected = rows(summaries.product_price_summary(history))
    assert rows(rollup.summary_of_days(rollup.daily_prices(history))) == expected
    days = rollup.daily_price_table(Workspace(spark))
    for load in ("seq % 3 = 0 and seq <= 900", "seq % 3 > 0 and seq > 900 and seq <= 1100", "seq > 1100"):
        for _ in range(2):  # the second time changes nothing
            rollup.add_to_days(history.filter(load), days)
    added = history.filter("seq % 3 = 0 and seq <= 900 or seq % 3 > 0 and seq > 900 and seq <= 1100 or seq > 1100")
    assert rows(rollup.summary_of_days(days.read())) == rows(summaries.product_price_summary(added))


def test_an_hourly_run_reads_only_its_own_load(spark, monkeypatch):
    """The late row of the second load belongs to an earlier day."""
    ws = Workspace(spark)
    history, days, table = ws.appendable("history", HISTORY), rollup.daily_price_table(ws), ws.versioned("mart", MART)

    def load(*values):
        history.append(spark.createDataFrame(
            [{"seq": seq, "dt": datetime(2026, 6, day, 12), "product_id": p, "lprice": price, "title": f"t{seq}"}
             for seq, day, p, price in values], HISTORY))

    load((1, 1, 1, 100), (2, 2, 1, 90), (3, 1, 2, 50), (4, 2, 2, 50), (5, 2, 3, 7), (6, 3, 3, 8))
    assert mart.refresh_mart_incrementally(history, days, table).upserted == 2
    whole = history.read
    load((7, 1, 1, 10), (8, 3, 2, 60))
    with monkeypatch.context() as patched:
        patched.setattr(history, "read", None)
        report = mart.refresh_mart_incrementally(history, days, table)
    assert (report.upserted, report.total) == (2, 3)
    assert rows(table.read()) == rows(mart.mart_batch(whole()))
    load((9, 4, 2, 70))
    assert mart.refresh_mart_incrementally(history, days, table, every_product=True).upserted == 3
