"""Compare a Spark job with its DuckDB reference SQL over the same extract folder."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

from carelens.sources.extracts import EXTRACT_COLUMNS


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in EXTRACT_COLUMNS:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        f = float(v)
        return int(f) if f.is_integer() else round(f, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, pd.Timestamp):
        return _cell(v.to_pydatetime())
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def bag_of_spark(df) -> Counter:
    return Counter(tuple(_cell(v) for v in row) for row in df.collect())


def bag_of_duck(con, sql: str, columns) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_cell(r[i]) for i in idx) for r in rel.fetchall())


def assert_same_rows(spark_df, con, sql: str) -> None:
    duck_cols = con.sql(sql).columns
    assert list(spark_df.columns) == list(duck_cols), (spark_df.columns, duck_cols)
    got, want = bag_of_spark(spark_df), bag_of_duck(con, sql, spark_df.columns)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing={list(missing.items())[:3]} extra={list(extra.items())[:3]}"
