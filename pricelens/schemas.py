"""Declared schemas for every stored layer and for the landed responses."""

from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# One landed poll of the search service: the raw JSON body plus how it was fetched.
LANDING = _struct(("keyword", S), ("status", I), ("fetched_at", TS), ("body", S))

# Fields of one listed item, all sent as strings.
ITEM_FIELDS = (
    "title", "link", "image", "lprice", "hprice", "mallName", "productId", "productType",
    "brand", "maker", "category1", "category2", "category3", "category4",
)
ITEM = _struct(*[(name, S) for name in ITEM_FIELDS])

# The response body.  Items stay raw JSON text so rejects keep the item as sent;
# a body that is not a JSON object lands in _corrupt_record.  Other fields of the
# body are not declared, so nothing in them can spoil a response.
BODY = _struct(
    ("lastBuildDate", S), ("items", T.ArrayType(S)), ("_corrupt_record", S),
)

# Canonical observation columns, in stored order (without id and seq).
OBSERVATION_FIELDS = (
    ("dt", TS), ("keyword_type", S), ("keyword", S), ("brand", S),
    ("category1", S), ("category2", S), ("category3", S), ("category4", S),
    ("hprice", L), ("image", S), ("link", S), ("lprice", L), ("maker", S),
    ("mall_name", S), ("product_id", L), ("product_type", S), ("title", S),
)
OBSERVATION_COLUMNS = tuple(name for name, _ in OBSERVATION_FIELDS)

# Staging: the latest batch, no key.
STAGING = _struct(*OBSERVATION_FIELDS)

# Keyed snapshot store: one row per id (product and hour); seq orders ties.
SNAPSHOT = _struct(("id", S), *OBSERVATION_FIELDS, ("seq", L))
SNAPSHOT_COLUMNS = tuple(f.name for f in SNAPSHOT.fields)
STORE_COLUMNS = tuple(c for c in SNAPSHOT_COLUMNS if c != "seq")

# Warehouse history: every loaded row, append-only.
HISTORY = _struct(("seq", L), ("id", S), *OBSERVATION_FIELDS, ("inserted_at", TS))
HISTORY_COLUMNS = tuple(f.name for f in HISTORY.fields)

# Product mart, one row per product; times are Seoul wall clock.
MART = _struct(
    ("product_id", L), ("title", S), ("dt", TS), ("link", S), ("keyword", S), ("keyword_type", S),
    ("first_price", L), ("first_price_dt", TS), ("last_price", L),
    ("min_price", L), ("min_price_dt", TS), ("max_price", L), ("max_price_dt", TS),
    ("avg_price", L), ("price_diff", L), ("price_diff_pct", D),
)
MART_COLUMNS = tuple(f.name for f in MART.fields)

KEYWORD_MAP = _struct(("keyword", S), ("keyword_type", S), ("list_rank", I))

# Buy-timing signals as published.
SIGNALS = _struct(
    ("product_id", L), ("title", S), ("dt", TS), ("link", S), ("keyword", S), ("keyword_type", S),
    ("first_price", L), ("last_price", L), ("min_price", L), ("max_price", L),
    ("avg_price", D), ("price_diff", L), ("price_diff_pct", D),
)
SIGNAL_COLUMNS = tuple(f.name for f in SIGNALS.fields)

# Landed responses and items set aside by a load, each with its reason.
QUARANTINE = _struct(("keyword", S), ("fetched_at", TS), ("status", I), ("position", I),
                     ("reason", S), ("raw", S))

# Keyword summary and anomaly tables of the hourly keyword check.
KEYWORD_SUMMARY = _struct(("dt", S), ("keyword", S), ("avg_price", L), ("min_price", L), ("max_price", L),
                          ("rows", L))
KEYWORD_ANOMALY = _struct(("id", S), ("keyword", S), ("avg_price", L), ("min_price", L), ("max_price", L),
                          ("anomal", I), ("diff_pct", D))

# Outbox of chat messages: one JSON payload per message.
OUTBOX = _struct(("kind", S), ("key", S), ("text", S), ("payload", S), ("written_at", TS))

# Scheduled runs and the requests each made.
POLL_RUNS = _struct(("run_id", L), ("run_at", TS), ("requests", T.ArrayType(_struct(("keyword", S), ("fetched_at", TS)))))

TABLE_SCHEMAS = {
    "search_responses": LANDING,
    "price_history": HISTORY,
    "tracked_prices": SNAPSHOT,
    "mart_products": MART,
    "keyword_map": KEYWORD_MAP,
    "poll_runs": POLL_RUNS,
}
