"""Compare a Spark result with reference SQL run by DuckDB over the same extracts."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("payables", "receivables", "expense_claims", "ledger_entries", "budget_forecast",
          "fx_rates", "fx_daily")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if hasattr(v, "isoformat"):
        return v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
    return v


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows_of([r.asDict(recursive=True) for r in df.collect()], cols)


def duck_rows(base_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duck(base_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = [dict(zip(names, row)) for row in res.fetchall()]
    assert set(columns) <= set(names), f"oracle lacks columns {set(columns) - set(names)}"
    return rows_of(data, columns)


def assert_same(df, base_dir: str, sql: str) -> int:
    cols, got = spark_rows(df)
    want = duck_rows(base_dir, sql, cols)
    if got != want:
        gs, ws = set(got), set(want)
        only_spark = [r for r in got if r not in ws][:5]
        only_duck = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} spark rows vs {len(want)} oracle rows\nonly spark: {only_spark}\nonly oracle: {only_duck}")
    return len(got)


def assert_same_cols(df, base_dir: str, sql: str) -> int:
    """Like :func:`assert_same`, comparing only the columns the SQL states."""
    con = duck(base_dir)
    names = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    return assert_same(df.select(*[c for c in df.columns if c in names]), base_dir, sql)
