"""From landed responses to canonical observation rows.

A landed row is one poll: keyword, HTTP status, fetch time and the raw JSON
body.  Parsing uses a declared schema; a body that is not a JSON object
lands in ``_corrupt_record`` instead of failing the job, and items are kept
as raw JSON text so a rejected item is stored exactly as it was sent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.expressions import (
    is_amount, is_digits, response_time, shift_hours, snapshot_id, to_amount, trimmed, truncate_time,
    wall_clock,
)
from pricelens.schemas import BODY, ITEM, OBSERVATION_COLUMNS
from pricelens.sources.keywords import DEFAULT_SEASON, classify_keyword

ITEM_OUTPUT = (
    ("title", "title"), ("link", "link"), ("image", "image"), ("lprice", "lprice"), ("hprice", "hprice"),
    ("mallName", "mall_name"), ("productId", "product_id_text"), ("productType", "product_type"),
    ("brand", "brand"), ("maker", "maker"), ("category1", "category1"), ("category2", "category2"),
    ("category3", "category3"), ("category4", "category4"),
)


def parse_responses(landing: DataFrame) -> DataFrame:
    """Distinct landed rows with the parsed body ``j`` and a ``body_ok`` flag.

    Exact repeated rows count once.  ``body_ok`` is true when the body is a
    JSON object with nothing after it.
    """
    parsed = landing.dropDuplicates().withColumn(
        "j", F.from_json("body", BODY, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"})
    )
    body_ok = F.col("body").isNotNull() & F.col("j").isNotNull() & F.col("j._corrupt_record").isNull()
    # The parser stops at the end of the object; as the only element of an array it has to be all there is.
    body_ok &= F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1
    return parsed.withColumn("body_ok", F.coalesce(body_ok, F.lit(False)))


def response_rejects(parsed: DataFrame) -> DataFrame:
    """Response-level rejects: a failed poll (``status``) or an unreadable body (``body``)."""
    reason = (F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("status"))
              .when(~F.col("body_ok"), F.lit("body")))
    return (
        parsed.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("keyword", "fetched_at", "status", F.lit(None).cast("int").alias("position"), "reason",
                F.col("body").alias("raw"))
    )


def flatten_items(parsed: DataFrame) -> DataFrame:
    """One row per item of every successful, readable response, in order.

    ``position`` is the 0-based index in ``items``; fields are copied as
    sent; ``raw`` keeps the item's JSON text.
    """
    ok = parsed.filter((F.col("status") == 200) & F.col("body_ok"))
    exploded = ok.select(
        "keyword", "status", "fetched_at", F.col("j.lastBuildDate").alias("last_build"),
        F.posexplode("j.items").alias("position", "raw"),
    )
    item = F.from_json("raw", ITEM, {"mode": "PERMISSIVE"})
    return exploded.withColumn("item", item).select(
        "keyword", "status", "fetched_at", "last_build", F.col("position").cast("int").alias("position"), "raw",
        *[F.col(f"item.{src}").alias(dst) for src, dst in ITEM_OUTPUT],
    )


def item_reject_reason() -> Column:
    """``product_id`` when the id is missing, blank or not digits; else ``price``
    when a price is neither blank nor digits; null for a loadable item."""
    pid_ok = is_digits("product_id_text") & trimmed("product_id_text").try_cast("bigint").isNotNull()
    price_ok = (is_amount("lprice") & is_amount("hprice")
                & to_amount("lprice").isNotNull() & to_amount("hprice").isNotNull())
    return F.when(~pid_ok, F.lit("product_id")).when(~price_ok, F.lit("price"))


def classify_items(items: DataFrame, clock: str = "fetch_hour") -> DataFrame:
    """Adds the reason an item can't be loaded; ``build_time`` if snapshots need that time and it can't be read."""
    reason = item_reject_reason()
    if clock == "build_time":
        reason = F.coalesce(reason, F.when(response_time("last_build").isNull(), F.lit("build_time")))
    return items.withColumn("reason", reason)


def item_rejects(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNotNull()).select(
        "keyword", "fetched_at", "status", "position", "reason", "raw")


def quarantine(parsed: DataFrame, classified: DataFrame) -> DataFrame:
    """Every landed response or item that cannot be loaded, with its reason."""
    return response_rejects(parsed).unionByName(item_rejects(classified))


def loadable_items(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull())


def top_listings(items: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` items of each response, in the service's own ranking."""
    return items.filter(F.col("position") < n)


# How each pipeline stamps a snapshot: (time expression, id grain).
CLOCKS = {
    "fetch_hour": (lambda: truncate_time("fetched_at", "hour"), "hour"),
    "seoul_hour": (lambda: truncate_time(shift_hours("fetched_at", 9), "hour"), "hour"),
    "fetch_minute": (lambda: truncate_time("fetched_at", "minute"), "minute"),
    "fetch_second": (lambda: truncate_time("fetched_at", "second"), "hour"),
    "fetch_time": (lambda: F.col("fetched_at"), "hour"),
    "build_time": (lambda: response_time("last_build"), "hour"),
}


def normalize_listings(loadable: DataFrame, dim: DataFrame, clock: str = "fetch_hour",
                       default_season: str = DEFAULT_SEASON, run_time: datetime | None = None) -> DataFrame:
    """Canonical observation rows: prices cast (blank is 0), fields renamed,
    season attached, snapshot time and id stamped.  ``fetched_at`` and
    ``position`` stay to identify the source item.

    ``clock="run_hour"`` stamps every row with the hour of ``run_time`` (the
    scheduled run's own time) instead of a time taken from the response.
    """
    if clock == "run_hour":
        if run_time is None:
            raise ValueError("clock 'run_hour' needs run_time")
        stamp, grain = (lambda: truncate_time(wall_clock(run_time), "hour")), "hour"
    else:
        stamp, grain = CLOCKS[clock]
    rows = loadable.select(
        F.col("keyword"), F.col("fetched_at"), F.col("position"),
        stamp().alias("dt"),
        F.col("brand"), F.col("category1"), F.col("category2"), F.col("category3"), F.col("category4"),
        to_amount("hprice").alias("hprice"), F.col("image"), F.col("link"), to_amount("lprice").alias("lprice"),
        F.col("maker"), F.col("mall_name"), trimmed("product_id_text").cast("bigint").alias("product_id"),
        F.col("product_type"), F.col("title"),
    )
    rows = classify_keyword(rows, dim, default_season)
    return rows.withColumn("id", snapshot_id("product_id", "dt", grain)).select(
        "id", *OBSERVATION_COLUMNS, "fetched_at", "position")


def arrival_order() -> list[Column]:
    """Order of landed items: fetch time, then position in the response, then keyword."""
    return [F.col("fetched_at").asc(), F.col("position").asc(), F.col("keyword").asc_nulls_last()]


def load_audit(parsed: DataFrame, classified: DataFrame) -> DataFrame:
    """Per keyword and fetch hour: responses, failures, unreadable bodies, items,
    rejected items and loaded items."""
    hour = truncate_time("fetched_at", "hour").alias("hour")
    ok_200 = (F.col("status") == 200)
    per_response = parsed.groupBy("keyword", hour).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("status").isNull() | ~ok_200).alias("failed"),
        F.count_if(ok_200 & ~F.col("body_ok")).alias("bad_body"),
        F.sum(F.when(ok_200 & F.col("body_ok") & F.col("j.items").isNotNull(), F.size("j.items"))
              .otherwise(0)).cast("bigint").alias("items"),
    )
    per_item = classified.groupBy("keyword", hour).agg(F.count_if(F.col("reason").isNotNull()).alias("rejected"))
    return (
        per_response.join(per_item, ["keyword", "hour"], "left")
        .withColumn("rejected", F.coalesce("rejected", F.lit(0)).cast("bigint"))
        .withColumn("loaded", F.col("items") - F.col("rejected"))
        .select("keyword", "hour", "responses", "failed", "bad_body", "items", "rejected", "loaded")
    )
