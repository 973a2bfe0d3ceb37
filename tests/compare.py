"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["catalog", "catalog_export", "omics_denominators", "connectivity_scores"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _as_float(v):
    if isinstance(v, str):
        try:
            return float(v)
        except ValueError:
            return None
    return None


def _canon(v):
    if isinstance(v, str) and _as_float(v) is not None:
        v = _as_float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return (2, tuple(_canon(x) for x in v))
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (3, str(v))
    if isinstance(v, int):
        return (1, f"{float(v):.9g}")
    return (4, str(v))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, str) and isinstance(b, str) and a != b:
        fa, fb = _as_float(a), _as_float(b)
        return fa is not None and fb is not None and _close(fa, fb)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(spark_rows: list, sql_rows: list, columns: list[str]) -> None:
    left = sorted((tuple(r[c] for c in columns) for r in spark_rows), key=lambda t: tuple(_canon(x) for x in t))
    right = sorted((tuple(r) for r in sql_rows), key=lambda t: tuple(_canon(x) for x in t))
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert all(_close(x, y) for x, y in zip(a, b)), f"row {i} differs: spark {a} vs sql {b}"


def check_against_sql(df, sql: str, folder: str) -> None:
    cols = df.columns
    con = duck(folder)
    assert_same_rows(df.collect(), con.execute(sql).fetchall(), cols)
