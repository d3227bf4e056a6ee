"""Compare a Spark result with the same question answered by DuckDB."""

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("search_responses", "price_history", "tracked_prices", "mart_products", "keyword_map", "poll_runs")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (v is pd.NaT or (not isinstance(v, (list, str)) and pd.isna(v))) else v)
                         for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, data_dir: str, columns=None):
    columns = columns or spark_df.columns
    got = rows_of(spark_df.toPandas(), columns)
    want = rows_of(duck(sql, data_dir), columns)
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for g, w in zip(got, want):
        assert g == w, f"\n got  {g}\n want {w}"
    return len(got)
