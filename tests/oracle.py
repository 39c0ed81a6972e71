"""Comparing a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

TABLES = (
    "people", "platforms", "profile_payloads", "post_payloads", "platform_profiles",
    "platform_posts", "profile_vectors", "insert_batches", "profile_loads", "record_owners", "lookup_requests",
)


def data_dir(name: str) -> str:
    """A folder of input tables under the test-data root (sf0.001, sf0.01, sf0.1 or odd)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, unordered: bool):
    if hasattr(v, "asDict") and callable(v.asDict):
        return tuple(_norm(x, unordered) for x in tuple(v))
    if isinstance(v, dict):
        return tuple(_norm(x, unordered) for x in v.values())
    if isinstance(v, tuple):
        return tuple(_norm(x, unordered) for x in v)
    if isinstance(v, list):
        items = [_norm(x, unordered) for x in v]
        if unordered:
            items = sorted(items, key=_sort_key)
        return items
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(v):
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_sort_key(x) for x in v))
    return ("v", "" if v is None else type(v).__name__, repr(v) if v is not None else "")


def _close(a, b, path="") -> str | None:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return None if a is b else f"{path}: {a!r} != {b!r}"
        if isinstance(a, str) or isinstance(b, str):
            return None if a == b else f"{path}: {a!r} != {b!r}"
        if math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12):
            return None
        return f"{path}: {a!r} != {b!r}"
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        if len(a) != len(b):
            return f"{path}: length {len(a)} != {len(b)}"
        for i, (x, y) in enumerate(zip(a, b)):
            err = _close(x, y, f"{path}[{i}]")
            if err:
                return err
        return None
    return None if a == b else f"{path}: {a!r} != {b!r}"


def rows_of(spark_rows, unordered_arrays: bool = False) -> list:
    return [_norm(r, unordered_arrays) for r in spark_rows]


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str, ordered: bool = False,
            unordered_arrays: bool = False) -> None:
    """Assert the Spark result equals the SQL result: same columns, rows as a multiset, floats within 1e-9."""
    got = rows_of(spark_df.collect(), unordered_arrays)
    rel = con.sql(sql)
    want = [_norm(r, unordered_arrays) for r in rel.fetchall()]
    assert list(spark_df.columns) == list(rel.columns), (spark_df.columns, rel.columns)
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    err = _close(got, want)
    assert err is None, err
