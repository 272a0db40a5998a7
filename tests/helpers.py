"""Comparison helpers for test results."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("study_settings", "site_registry", "site_aliases", "logger_files", "logger_lines",
          "file_picks", "splice_points", "deployment_bounds", "edit_marks", "partner_series",
          "archive_hourly")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(root, t + '.parquet')}'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _sort_key(value):
    if isinstance(value, float):
        value = round(value, 4)
    if isinstance(value, tuple):
        return tuple(_sort_key(x) for x in value)
    return (value is None, str(value))


def rows(records, columns) -> list[tuple]:
    """Rows as tuples with NaN as None, sorted with floats compared to 4 places."""
    out = [tuple(_norm(r[c]) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple(_sort_key(x) for x in t))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got: list[tuple], expected: list[tuple]) -> bool:
    """Equal row lists, floats equal up to rounding error."""
    return len(got) == len(expected) and all(_close(g, e) for g, e in zip(got, expected))


def spark_rows(df) -> list[tuple]:
    cols = df.columns
    return rows([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql: str, columns) -> list[tuple]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return rows([dict(zip(names, r)) for r in cur.fetchall()], columns)
