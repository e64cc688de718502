"""Order-insensitive comparison of query results with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or (
            isinstance(b, float) and isinstance(a, (float, int))):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff_rows(left, right, limit: int = 5) -> list[str]:
    """Describes up to ``limit`` differences between two row multisets."""
    a, b = normalise(left), normalise(right)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    unmatched_b = list(b)
    for row in a:
        for i, other in enumerate(unmatched_b):
            if _close(row, other):
                unmatched_b.pop(i)
                break
        else:
            problems.append(f"only left: {row}")
            if len(problems) >= limit:
                return problems
    for row in unmatched_b[:limit]:
        problems.append(f"only right: {row}")
    return problems
