"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else float(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)) or hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=_sort_key)


def _sort_key(row):
    return tuple((x is None, f"{x:.4g}" if isinstance(x, float) else str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_match(got, expected) -> bool:
    """Same rows in any order; floats equal within a relative 1e-9."""
    a, b = normalized(got), normalized(expected)
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def assert_same_rows(got, expected, label: str = "") -> None:
    a, b = normalized(got), normalized(expected)
    if not rows_match(got, expected):
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{label}: {len(a)} rows vs {len(b)} expected; "
            f"unexpected {sorted(sa - sb, key=str)[:3]}; missing {sorted(sb - sa, key=str)[:3]}"
        )
