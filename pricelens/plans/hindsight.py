"""What the stored history says in hindsight: price periods, past alerts, past buy signals and usual prices.

Jobs read one observation per product and hour, in the order ``(dt, seq)``; usual prices
weigh every row by the time it held.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions.expressions import pct_change
from pricelens.operators import series, summaries
from pricelens.plans import mart
from pricelens.sources.tables import Workspace, read_table

PERIODS = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("period", T.IntegerType()),
    T.StructField("lprice", T.LongType()), T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()), T.StructField("last_seen", T.TimestampNTZType()),
    T.StructField("observations", T.LongType()),
])


def price_periods(obs: DataFrame) -> DataFrame:
    """One row per product and unchanged price, with the time it held.

    A period lasts until the first observation of the next price; the newest
    one is open (null ``valid_to``).
    """
    before = F.lag("lprice").over(series.product_window())
    runs = series.numbered_runs(obs, ~F.col("lprice").eqNullSafe(before), "period")
    periods = runs.groupBy("product_id", "period").agg(
        F.first("lprice").alias("lprice"), F.min("dt").alias("valid_from"), F.max("dt").alias("last_seen"),
        F.count(F.lit(1)).alias("observations"))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("period"))
    return periods.withColumn("valid_to", following).select(*PERIODS.fieldNames())


def alert_episodes(obs: DataFrame, ratio: float = 0.8) -> DataFrame:
    """Each spell in which a product stayed at most ``ratio`` of its highest price so far,
    with the number of hourly alerts that repeated it."""
    order = series.product_window()
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    low = F.col("lprice").cast("double") <= F.col("highest").cast("double") * F.lit(float(ratio))
    judged = (obs.select("product_id", "dt", "seq", "lprice")
              .withColumn("highest", F.max("lprice").over(so_far))
              .withColumn("alerts", low & (F.min("lprice").over(so_far) != F.col("highest")))
              .withColumn("newest", F.lead("seq").over(order).isNull()))
    starts = F.col("alerts") & ~F.coalesce(F.lag("alerts").over(order), F.lit(False))
    return (series.numbered_runs(judged, starts, "episode").filter("alerts")
            .groupBy("product_id", "episode")
            .agg(F.min("dt").alias("start_dt"), F.max("dt").alias("end_dt"), F.count(F.lit(1)).alias("alerts"),
                 F.max("highest").alias("peak_price"), F.min("lprice").alias("lowest_price"),
                 (~F.bool_or("newest")).alias("recovered")))


def backtest(obs: DataFrame, min_points: int = 12, near_min: float = 1.05, max_pct: float = -5.0) -> DataFrame:
    """When the buy-timing rule would have signalled, and whether the price then held for a day.

    Every observation but a product's first is judged as if it were the
    newest, on the 24 hours before it.  A product has one observation an
    hour, so the rows around each one are few.
    """
    numbered = obs.select("id", "product_id", "dt", "seq", "lprice").withColumn(
        "n", F.row_number().over(series.product_window()))
    around = numbered.withColumn("around", F.expr("""
        array_sort(collect_list(struct(n, lprice, dt)) OVER (
            PARTITION BY product_id ORDER BY dt RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 24 HOURS FOLLOWING))"""))

    def recent(row: Column) -> Column:
        return row["n"].between(2, F.col("n")) & (row["dt"] > F.col("dt") - F.make_dt_interval(hours=F.lit(24)))

    def prices(rows: Column) -> Column:
        return F.transform(rows, lambda row: row["lprice"])

    total = F.aggregate(F.slice("window", -min_points, min_points), F.lit(0).cast("bigint"), lambda a, b: a + b)
    price = F.col("lprice").cast("double")
    return (
        around.withColumn("window", prices(F.filter("around", recent)))
        .withColumn("next_min_price", F.array_min(prices(F.filter("around", lambda row: row["n"] > F.col("n")))))
        .filter(F.size("window") >= min_points)
        .withColumn("price_diff_pct", pct_change(F.get("window", F.lit(0)), "lprice"))
        .filter((price < total / min_points) & (price <= F.array_min("window").cast("double") * F.lit(float(near_min)))
                & (F.col("price_diff_pct") <= F.lit(float(max_pct))))
        .select("id", "product_id", "dt", "lprice", "price_diff_pct", "next_min_price",
                (F.col("next_min_price") >= F.col("lprice")).alias("held"))
    )


def genuine_drops(history: DataFrame, ratio: float = 0.8) -> DataFrame:
    """Products far below their peak, and whether they are as far below what they usually cost.

    ``usual_price`` is the lowest price at or under which the product sold for half of the time.  Blank (zero)
    prices are ignored.  ``low_since`` is when it fell to its last price or less, to stay there.
    """
    sold = summaries.with_product(history).filter("lprice > 0").select("product_id", "dt", "seq", "lprice")
    alerted = mart.below_peak(history, ratio, ignore_zero_prices=True).select(
        "product_id", "last_price", "min_price", "max_price").checkpoint()
    rows = sold.join(alerted.select("product_id", "last_price"), "product_id")

    # Of rows at one time only the last holds for any time, so a product has one row per poll time here.
    shown = rows.groupBy("product_id", "dt").agg(F.max_by("lprice", "seq").alias("price"))
    until = F.lead("dt").over(Window.partitionBy("product_id").orderBy("dt"))
    held = shown.withColumn("held", F.coalesce(F.timestamp_diff("MICROSECOND", F.col("dt"), until), F.lit(0))).groupBy(
        "product_id", "price").agg(F.sum("held").alias("held"))
    product = Window.partitionBy("product_id")
    usual = (
        held.withColumn("up_to", F.sum("held").over(product.orderBy("price"))).withColumn("all", F.sum("held").over(product))
        .filter("all > 0 and 2 * up_to >= all").groupBy("product_id").agg(F.min("price").alias("usual_price"))
    )
    place = F.struct("dt", "seq")
    dearer = rows.filter("lprice > last_price").groupBy("product_id").agg(F.max(place).alias("dearer"))
    since = rows.join(dearer, "product_id", "left").filter(F.col("dearer").isNull() | (place > F.col("dearer"))).groupBy(
        "product_id").agg(F.min("dt").alias("low_since"))
    usual_price = F.coalesce("usual_price", "min_price")  # all rows at one time: none of them held
    return alerted.join(since, "product_id").join(usual, "product_id", "left").withColumn("usual_price", usual_price).select(
        "product_id", "last_price", "max_price", "usual_price",
        ((F.col("usual_price") - F.col("last_price")) / F.col("usual_price") * 100).alias("below_usual_pct"), "low_since",
        (F.col("last_price").cast("double") <= F.col("usual_price").cast("double") * F.lit(float(ratio))).alias("genuine"))


# -- queries over a data folder ------------------------------------------------------------


def _observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.with_product(series.hourly_series(read_table(spark, data_dir, "price_history")))


def genuine_price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which price-drop alerts are real deals, and which only compare with a short-lived peak."""
    return genuine_drops(read_table(spark, data_dir, "price_history"))


def price_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history compacted into a table of price periods, in which any past price can be looked up."""
    table = Workspace(spark).versioned("price_periods", PERIODS)
    table.replace(price_periods(_observations(spark, data_dir)))
    return table.read()


def drop_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price-drop alert replayed over the history, to see how often it repeats itself."""
    return alert_episodes(_observations(spark, data_dir))


def buy_signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The buy-timing rule tested on the whole history; a price of 0 stands for a blank one and is left out."""
    return backtest(_observations(spark, data_dir).filter(F.col("lprice") > 0))


# -- the same questions in plain SQL, used to test the jobs --------------------------------

_OBSERVED = """
WITH observed AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY dt, seq) AS n FROM (
    SELECT * FROM price_history WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq) = 1)
  WHERE product_id IS NOT NULL AND {condition})"""

# A run's rows share the difference between their place among all rows and among rows of the same price.
PRICE_VALIDITY_PERIODS_SQL = _OBSERVED.format(condition="true") + """,
runs AS (
  SELECT product_id, lprice, min(n) AS start, min(dt) AS valid_from, max(dt) AS last_seen, count(*) AS observations
  FROM (SELECT *, n - row_number() OVER (PARTITION BY product_id, lprice ORDER BY n) AS run FROM observed)
  GROUP BY product_id, lprice, run)
SELECT a.product_id, CAST(row_number() OVER (PARTITION BY a.product_id ORDER BY a.start) AS INTEGER) AS period,
       a.lprice, a.valid_from, b.dt AS valid_to, a.last_seen, a.observations
FROM runs a LEFT JOIN observed b ON b.product_id = a.product_id AND b.n = a.start + a.observations"""

DROP_ALERT_EPISODES_SQL = _OBSERVED.format(condition="true") + """,
judged AS (
  SELECT now.product_id, now.n, any_value(now.dt) AS dt, any_value(now.lprice) AS price, max(past.lprice) AS highest
  FROM observed now JOIN observed past ON past.product_id = now.product_id AND past.n <= now.n
  GROUP BY now.product_id, now.n
  HAVING count(DISTINCT past.lprice) > 1 AND price <= 0.8::DOUBLE * highest)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY min(n)) AS INTEGER) AS episode,
       min(dt) AS start_dt, max(dt) AS end_dt, count(*) AS alerts, max(highest) AS peak_price, min(price) AS lowest_price,
       max(n) < (SELECT max(n) FROM observed WHERE observed.product_id = runs.product_id) AS recovered
FROM (SELECT *, n - row_number() OVER (PARTITION BY product_id ORDER BY n) AS run FROM judged) runs
GROUP BY product_id, run"""

BUY_SIGNAL_BACKTEST_SQL = _OBSERVED.format(condition="lprice > 0") + """,
signals AS (
  SELECT now.id, now.product_id, now.n, now.dt, now.lprice,
         (now.lprice - arg_min(past.lprice, past.n)) / arg_min(past.lprice, past.n)::DOUBLE * 100 AS price_diff_pct
  FROM observed now JOIN observed past
    ON past.product_id = now.product_id AND past.n BETWEEN 2 AND now.n AND past.dt > now.dt - INTERVAL 24 HOUR
  GROUP BY now.id, now.product_id, now.n, now.dt, now.lprice
  HAVING count(*) >= 12 AND now.lprice < avg(past.lprice) FILTER (past.n > now.n - 12)
     AND now.lprice <= 1.05::DOUBLE * min(past.lprice) AND price_diff_pct <= -5)
SELECT id, product_id, dt, lprice, price_diff_pct, next_min_price, next_min_price >= lprice AS held
FROM (SELECT *, (SELECT min(lprice) FROM observed later
                 WHERE later.product_id = signals.product_id AND later.n > signals.n
                   AND later.dt <= signals.dt + INTERVAL 24 HOUR) AS next_min_price
      FROM signals)"""


# A price's share of time is summed anew for every price of the product.
GENUINE_PRICE_DROPS_SQL = """
WITH alerted AS (""" + mart.PRODUCTS_BELOW_PEAK_IGNORE_ZERO_SQL + """),
sold AS (
  SELECT product_id, dt, seq, lprice, last_price,
         epoch_us(lead(dt, 1, dt) OVER series) - epoch_us(dt) AS held, row_number() OVER series AS n
  FROM price_history JOIN (SELECT product_id, last_price FROM alerted) USING (product_id)
  WHERE lprice > 0 WINDOW series AS (PARTITION BY product_id ORDER BY dt, seq)),
usual AS (
  SELECT product_id, min(p.lprice) AS usual_price
  FROM (SELECT DISTINCT product_id, lprice FROM sold) p
  WHERE 2 * (SELECT sum(held) FROM sold s WHERE s.product_id = p.product_id AND s.lprice <= p.lprice)
        >= (SELECT sum(held) FROM sold s WHERE s.product_id = p.product_id)
  GROUP BY product_id),
lows AS (
  SELECT product_id, min(dt) AS low_since FROM sold s
  WHERE n > (SELECT coalesce(max(n), 0) FROM sold d WHERE d.product_id = s.product_id AND d.lprice > d.last_price)
  GROUP BY product_id)
SELECT product_id, last_price, max_price, usual_price, (usual_price - last_price) / usual_price * 100 AS below_usual_pct,
       low_since, last_price <= usual_price * 0.8::DOUBLE AS genuine
FROM alerted JOIN usual USING (product_id) JOIN lows USING (product_id)"""
