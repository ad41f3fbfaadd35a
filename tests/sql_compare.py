"""Compare DataFrame results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

from lotwise.sources.tables import TABLES, table_path


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(data_dir, t)}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def difference(spark_rows, duck_rows) -> str | None:
    """None when both row multisets agree (floats to relative 1e-6), else the first difference."""
    s = sorted([tuple(_norm(v) for v in r) for r in spark_rows], key=_key)
    d = sorted([tuple(_norm(v) for v in r) for r in duck_rows], key=_key)
    if len(s) != len(d):
        return f"row count {len(s)} vs {len(d)}"
    for i, (x, y) in enumerate(zip(s, d)):
        if len(x) != len(y) or not all(_same(p, q) for p, q in zip(x, y)):
            return f"row {i}: {x} vs {y}"
    return None
