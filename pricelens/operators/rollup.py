"""Prices per product and day as partial aggregates that further rows can be added to.

Every aggregate is a minimum, maximum or sum, so days add up to a product's whole
history, and new rows to a stored day, without reading the rows behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions.expressions import to_local_time
from pricelens.operators.summaries import ATTRIBUTE_COLUMNS, summary_from_aggregates, with_product
from pricelens.sources.tables import PartitionedTable, Workspace

_AT, _PRICE = T.StructField("dt", T.TimestampNTZType()), T.StructField("lprice", T.LongType())
_SEQ = T.StructField("seq", T.LongType())

#: ``first`` and ``last`` sort by time, then arrival; ``lowest`` and ``highest`` by price, then time.
DAILY_PRICES = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("first", T.StructType([_AT, _SEQ, _PRICE])),
    T.StructField("last", T.StructType([_AT, _SEQ, _PRICE, *(T.StructField(c, T.StringType()) for c in ATTRIBUTE_COLUMNS)])),
    T.StructField("lowest", T.StructType([T.StructField("minus_price", T.LongType()), _AT])),
    T.StructField("highest", T.StructType([_PRICE, _AT])),
    T.StructField("total", T.LongType()), T.StructField("rows", T.LongType()), T.StructField("newest", T.LongType()),
])


def merged(parts: DataFrame, *keys: str) -> DataFrame:
    """Partial aggregates put together per ``keys``."""
    return parts.groupBy(*keys).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("lowest").alias("lowest"),
        F.max("highest").alias("highest"), F.sum("total").alias("total"), F.sum("rows").alias("rows"),
        F.max("newest").alias("newest"))


def _days(obs: DataFrame) -> DataFrame:
    return with_product(obs).withColumn("day", to_local_time("dt").cast("date"))


def daily_prices(obs: DataFrame) -> DataFrame:
    """Partial aggregates per product and Seoul day; rows without a product are ignored."""
    rows = _days(obs).select(
        "product_id", "day", F.struct("dt", "seq", "lprice").alias("first"),
        F.struct("dt", "seq", "lprice", *ATTRIBUTE_COLUMNS).alias("last"),
        F.struct((-F.col("lprice")).alias("minus_price"), "dt").alias("lowest"), F.struct("lprice", "dt").alias("highest"),
        F.col("lprice").alias("total"), F.lit(1).alias("rows"), F.col("seq").alias("newest"))
    return merged(rows, "product_id", "day")


def daily_price_table(ws: Workspace, name: str = "daily_prices") -> PartitionedTable:
    return ws.partitioned(name, DAILY_PRICES, lambda: F.date_format("day", "yyyy-MM-dd"))


def add_to_days(new: DataFrame, table: PartitionedTable) -> None:
    """Add history rows to the stored days, of which only theirs are read and rewritten.

    ``seq`` grows from load to load, so rows up to the newest that a day has are in it already: adding a
    load again, also after a job that stopped half-way, changes nothing.  Loads have to be added in order.
    """
    rows = _days(new).select("product_id", "day", "dt", "seq", "lprice", *ATTRIBUTE_COLUMNS).checkpoint()
    days = table.partitions_of(rows)
    if not days:
        return
    stored = table.read(days)
    known = stored.select("product_id", "day", "newest")
    added = rows.join(known, ["product_id", "day"], "left").filter("newest is null or seq > newest")
    table.replace(merged(stored.unionByName(daily_prices(added)), "product_id", "day"))


def summary_of_days(days: DataFrame, products: DataFrame | None = None, changed_only: bool = False) -> DataFrame:
    """The price summary of each product's whole history, from its days; of ``products`` only, if given."""
    if products is not None:
        days = days.join(products.select("product_id").distinct(), "product_id", "left_semi")
    whole = merged(days, "product_id").select(
        "product_id", "first", "last", (-F.col("lowest.minus_price")).alias("min_price"), F.col("lowest.dt").alias("min_price_dt"),
        F.col("highest.lprice").alias("max_price"), F.col("highest.dt").alias("max_price_dt"), "total", "rows")
    return summary_from_aggregates(whole, changed_only)


def price_chart(days: DataFrame) -> DataFrame:
    """Opening, closing, lowest and highest price per product and day, with their latest Seoul times."""
    return days.select(
        "product_id", "day", F.col("first.lprice").alias("open_price"), to_local_time("first.dt").alias("open_dt"),
        F.col("last.lprice").alias("close_price"), to_local_time("last.dt").alias("close_dt"),
        (-F.col("lowest.minus_price")).alias("low_price"), to_local_time("lowest.dt").alias("low_dt"),
        F.col("highest.lprice").alias("high_price"), to_local_time("highest.dt").alias("high_dt"),
        F.col("total").alias("price_sum"), "rows")
