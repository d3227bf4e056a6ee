"""Reruns and replays: applying the same batch twice gives the same tables."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pricelens.operators import responses
from pricelens.plans import ingest
from pricelens.plans.buy_timing import buy_signals
from pricelens.schemas import  STORE_COLUMNS
from pricelens.sources.landing import read_responses
from pricelens.sources.tables import Workspace, read_table, table_path


def rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_keyed_load_rerun_changes_nothing(spark, sf001):
    ws = Workspace(spark)
    store = ingest.snapshot_store(ws, seed=table_path(sf001, "tracked_prices"))
    landed = ingest.land(read_responses(spark, table_path(sf001, "search_responses")),
                         read_table(spark, sf001, "keyword_map"))
    ingest.load_keyed_store(landed, store, "replace")
    first = rows(store.read(), list(STORE_COLUMNS))
    report = ingest.load_keyed_store(landed, store, "replace")
    assert rows(store.read(), list(STORE_COLUMNS)) == first
    assert report.total == len(first)


def test_insert_if_absent_rerun_adds_nothing(spark, sf001):
    ws = Workspace(spark)
    store = ingest.snapshot_store(ws)
    landed = ingest.land(read_responses(spark, table_path(sf001, "search_responses")),
                         read_table(spark, sf001, "keyword_map"), "fetch_minute")
    ingest.load_keyed_store(landed, store, "insert")
    first = rows(store.read())
    again = ingest.load_keyed_store(landed, store, "insert")
    assert again.loaded == 0 and rows(store.read()) == first


class Stopped(RuntimeError):
    pass


def test_top_three_listings(spark, sf001):
    got = ingest.top_listings_per_response(spark, sf001, n=3)
    assert got.agg(F.max("position")).first()[0] <= 2
    per = got.groupBy("keyword", "fetched_at").count()
    parsed = responses.flatten_items(responses.parse_responses(
        read_responses(spark, os.path.join(sf001, "search_responses.parquet"))))
    sizes = parsed.groupBy("keyword", "fetched_at").agg(F.least(F.count(F.lit(1)), F.lit(3)).alias("want"))
    assert per.join(sizes, ["keyword", "fetched_at"]).filter(F.col("count") != F.col("want")).count() == 0
    assert per.count() == sizes.count()
