"""Comparison helpers for query results."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = [
    "reviews",
    "holdout_pairs",
    "user_profiles",
    "business_profiles",
    "rating_upload_lines",
    "profile_lines",
    "scoring_requests",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the folder's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _key(row: tuple) -> tuple:
    return tuple(repr(round(x, 6)) if isinstance(x, float) else repr(x) for x in row)


def rows(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=_key)


def same_rows(got, expected, rel: float = 1e-9, abs_: float = 1e-9) -> tuple[bool, str]:
    """Compare two row lists as multisets, floats within tolerance."""
    g, e = rows(got), rows(expected)
    if len(g) != len(e):
        return False, f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        if len(a) != len(b):
            return False, f"width {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False, f"{a} != {b}"
                elif not math.isclose(x, y, rel_tol=rel, abs_tol=abs_):
                    return False, f"{a} != {b}"
            elif x != y:
                return False, f"{a} != {b}"
    return True, ""
