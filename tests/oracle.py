"""Compare a Spark result with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (list, dict)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and all(isinstance(p, tuple) for p in v):
            return tuple(sorted((k, _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def assert_same_rows(spark_df, tables_dir: str, sql: str, key: list[str], rel: float = 1e-9, abs_: float = 1e-9):
    actual = spark_df.toPandas()
    expected = duckdb_frame(tables_dir, sql)
    columns = list(actual.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))

    def sort_key(row):
        return tuple((x is None, str(x)) for x in row[: len(key)])

    order = key + [c for c in columns if c not in key]
    a = sorted(rows_of(actual, order), key=sort_key)
    e = sorted(rows_of(expected, order), key=sort_key)
    assert len(a) == len(e), f"row counts differ: spark {len(a)} vs sql {len(e)}"
    for ra, re_ in zip(a, e):
        assert _same(ra, re_, rel, abs_), f"\nspark: {ra}\nsql:   {re_}\ncolumns: {order}"
    return len(a)
