"""Running reference SQL in DuckDB and comparing its rows with a Spark DataFrame.

Both sides are compared as native Python values (ints, floats, decimals,
dates, timestamps, strings, None); floats and decimals are compared to a number
of significant digits.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ("sessions", "users", "flights", "hotels")


class Result:
    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duckdb_rows(tables_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{Path(tables_dir) / (t + '.parquet')}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    """Order rows by exact values, floats rounded coarsely so tiny differences
    between engines do not change the order."""
    out = []
    for v in row:
        if isinstance(v, float):
            v = float(f"{v:.4g}") if v != 0 else 0.0
        out.append((v is None, type(v).__name__, v if v is not None else 0))
    return tuple(out)


def _close(x, y, rel: float, abs_tol: float) -> bool:
    if isinstance(x, bool) or isinstance(y, bool) or not isinstance(x, (int, float)) or not isinstance(y, (int, float)):
        return x == y
    return math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)


def assert_same_rows(
    spark_df, expected: Result, ordered: bool = False, rel: float = 1e-9, abs_tol: float = 1e-9
) -> None:
    """Spark rows equal the expected rows as a multiset (or in order); numbers
    agree within ``rel`` relative or ``abs_tol`` absolute difference; column
    names and order included."""
    assert spark_df.columns == expected.columns, (spark_df.columns, expected.columns)
    a = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    e = [tuple(_norm(v) for v in r) for r in expected.rows]
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    bad = [
        (x, y)
        for x, y in zip(a, e)
        if len(x) != len(y) or not all(_close(p, q, rel, abs_tol) for p, q in zip(x, y))
    ]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:2]}"
