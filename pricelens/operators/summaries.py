"""Per-product and per-keyword aggregations over observations.

Each summary is one ``groupBy().agg`` so Spark combines map-side before the
shuffle on the key; a product that holds a large share of the rows is
pre-aggregated in every map task and never lands whole in one task.
Rows of a product are ordered by ``(dt, seq)``: ``seq`` is the arrival order
and breaks ties between equal times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.expressions import (
    SEOUL_OFFSET_HOURS, pct_change, rounded_mean, strip_tags, to_local_time, truncate_time,
    truncated_mean,
)


def series_order() -> Column:
    """The order of one product's rows: time, then arrival."""
    return F.struct(F.col("dt"), F.col("seq"))


def with_product(obs: DataFrame) -> DataFrame:
    return obs.filter(F.col("product_id").isNotNull())


def changed_product_ids(history: DataFrame) -> DataFrame:
    """Products whose recorded price took at least two distinct values.

    Returns ``product_id, distinct_prices, rows``; rows with a null product
    are ignored and repeated appends count as rows.
    """
    return (
        with_product(history)
        .groupBy("product_id")
        .agg(F.count_distinct("lprice").alias("distinct_prices"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("distinct_prices") >= 2)
    )


def changed_products(history: DataFrame) -> DataFrame:
    """Every history row of a changed product (a semi join on the changed ids).

    The id list is one row per product; Spark broadcasts it when its
    measured size is under the broadcast threshold and otherwise runs a
    sort-merge semi join, which adaptive execution splits for a hot product.
    """
    ids = (
        with_product(history).groupBy("product_id")
        .agg(F.min("lprice").alias("lo"), F.max("lprice").alias("hi"))
        .filter(F.col("lo") != F.col("hi"))
        .select("product_id")
    )
    return history.join(ids, "product_id", "left_semi")


def product_aggregates(obs: DataFrame) -> DataFrame:
    """Mergeable per-product aggregates behind the price summary.

    Every aggregate here merges partial results, so the same expression
    serves a batch ``groupBy`` and a streaming aggregation whose state
    holds one row per product.
    """
    order = series_order()
    last = F.struct("lprice", "dt", "title", "link", "keyword", "keyword_type")
    return (
        with_product(obs)
        .groupBy("product_id")
        .agg(
            F.min_by(F.struct("lprice", "dt"), order).alias("first"),
            F.max_by(last, order).alias("last"),
            F.min("lprice").alias("min_price"),
            F.max("lprice").alias("max_price"),
            F.max_by("dt", F.struct((-F.col("lprice")).alias("neg"), F.col("dt"))).alias("min_price_dt"),
            F.max_by("dt", F.struct(F.col("lprice"), F.col("dt"))).alias("max_price_dt"),
            F.sum("lprice").alias("total"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def product_price_summary(obs: DataFrame, changed_only: bool = False,
                          offset_hours: int = SEOUL_OFFSET_HOURS) -> DataFrame:
    """Summary of each product's whole price history, times in local wall clock.

    first/last rows by ``(dt, seq)``; the latest time at the lowest and the
    highest price; the mean truncated toward zero; ``price_diff_pct`` rounded
    to two decimals and 0.0 when the first price is 0; the last title without
    tags.  ``changed_only`` keeps products with at least two distinct prices.
    """
    return summary_from_aggregates(product_aggregates(obs), changed_only, offset_hours)


def summary_from_aggregates(agg: DataFrame, changed_only: bool = False,
                            offset_hours: int = SEOUL_OFFSET_HOURS) -> DataFrame:
    """Mart columns from :func:`product_aggregates` rows."""
    if changed_only:
        agg = agg.filter(F.col("min_price") != F.col("max_price"))

    def local(c: str) -> Column:
        return to_local_time(c, offset_hours)

    return agg.select(
        "product_id",
        strip_tags("last.title").alias("title"),
        local("last.dt").alias("dt"),
        F.col("last.link").alias("link"),
        F.col("last.keyword").alias("keyword"),
        F.col("last.keyword_type").alias("keyword_type"),
        F.col("first.lprice").alias("first_price"),
        local("first.dt").alias("first_price_dt"),
        F.col("last.lprice").alias("last_price"),
        "min_price",
        local("min_price_dt").alias("min_price_dt"),
        "max_price",
        local("max_price_dt").alias("max_price_dt"),
        truncated_mean("total", "rows").alias("avg_price"),
        (F.col("last.lprice") - F.col("first.lprice")).alias("price_diff"),
        pct_change("first.lprice", "last.lprice", digits=2, zero_as=0.0).alias("price_diff_pct"),
    )


def first_last_observation(obs: DataFrame) -> DataFrame:
    """Each product's earliest and latest row by ``(dt, seq)``, with prices."""
    order = series_order()
    row = F.struct("seq", "dt", "lprice")
    return (
        with_product(obs)
        .groupBy("product_id")
        .agg(F.min_by(row, order).alias("f"), F.max_by(row, order).alias("l"), F.count(F.lit(1)).alias("rows"))
        .select(
            "product_id",
            F.col("f.seq").alias("first_seq"), F.col("f.dt").alias("first_dt"), F.col("f.lprice").alias("first_price"),
            F.col("l.seq").alias("last_seq"), F.col("l.dt").alias("last_dt"), F.col("l.lprice").alias("last_price"),
            "rows",
        )
    )


ATTRIBUTE_COLUMNS = ("title", "link", "keyword", "keyword_type")


def product_attributes(obs: DataFrame) -> DataFrame:
    """Distinct ``(product_id, title, link, keyword, keyword_type)``; titles keep tags."""
    return with_product(obs).select("product_id", *ATTRIBUTE_COLUMNS).distinct()


def product_attribute_variants(obs: DataFrame) -> DataFrame:
    """Every distinct attribute combination of a product, with its row count and time span."""
    return (
        with_product(obs)
        .groupBy("product_id", *ATTRIBUTE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("rows"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"))
    )


def keyword_price_summary(obs: DataFrame) -> DataFrame:
    """Mean (rounded half away from zero, exact), min and max price per keyword and time.

    The time key is ``dt`` cut to the second and written ``yyyy-MM-dd HH:mm:ss``;
    ``ts`` keeps it as a timestamp for the hour-earlier join.
    """
    return (
        obs.filter(F.col("keyword").isNotNull())
        .groupBy(truncate_time("dt", "second").alias("ts"), "keyword")
        .agg(
            F.sum("lprice").alias("total"),
            F.count(F.lit(1)).alias("rows"),
            F.min("lprice").alias("min_price"),
            F.max("lprice").alias("max_price"),
        )
        .select(
            F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("dt"),
            "keyword",
            rounded_mean("total", "rows").alias("avg_price"),
            "min_price",
            "max_price",
            "rows",
            "ts",
        )
    )
