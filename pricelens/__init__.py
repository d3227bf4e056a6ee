"""Price tracking analytics on Spark.

Turns landed shopping-search responses into a clean price history, keeps a
keyed snapshot store, an append-only warehouse history and a product mart,
and derives summaries, price-drop alerts, buy-timing signals, keyword
anomalies and near-duplicate listing clusters from them.  Every job is a
DataFrame plan; nothing is collected to the driver.
"""

__version__ = "0.1.0"
