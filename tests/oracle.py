"""Comparison of a query's rows with its DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "rentscope" / "plans" / "sql"
TABLES = ("listings", "calendar", "reviews", "neighbourhoods", "holidays")


def duckdb_rows(sql: str, data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.sql(sql)
    cols = res.columns
    return cols, [tuple(r) for r in res.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def compare(spark_cols, spark_rows, duck_cols, duck_rows, ordered=False):
    """Return a list of differences (empty when the results match)."""
    problems = []
    if list(spark_cols) != list(duck_cols):
        problems.append(f"columns differ: {list(spark_cols)} vs {list(duck_cols)}")
        return problems
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if not all(_close(p, q) for p, q in zip(x, y)):
            bad = [(spark_cols[j], x[j], y[j]) for j in range(len(x)) if not _close(x[j], y[j])]
            problems.append(f"row {i}: {bad[:4]}")
            if len(problems) > 5:
                break
    return problems
