"""Comparison of Spark results with expected-result SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 9)
    if isinstance(value, Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return round(float(value), 9)
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records), key=repr)


def assert_same_rows(df, con, sql: str) -> None:
    """The Spark result equals the DuckDB result as a multiset (doubles to 9 decimals)."""
    cols = df.columns
    expected = con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    actual = [tuple(r) for r in df.select(*cols).collect()]
    a, b = rows_of(actual), rows_of(expected)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    mismatches = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mismatches, f"{len(mismatches)} differing rows, first: {mismatches[0]}"
