"""Comparison of Spark results with DuckDB SQL over the same tables."""

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_sort_key)


def rows_of_duckdb(sql: str, data_dir: str, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for p in Path(data_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == list(columns), f"oracle columns {names} != {list(columns)}"
    return sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_sort_key)


def assert_matches_sql(df, sql: str, data_dir: str):
    got = rows_of_spark(df)
    want = rows_of_duckdb(sql, data_dir, df.columns)
    assert len(got) == len(want), f"{len(got)} rows, oracle has {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark  {g}\n oracle {w}"
