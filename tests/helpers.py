"""Small helpers shared by the tests."""

from __future__ import annotations

import math


def rows(df, *order):
    """Collected rows as tuples, sorted by the given columns (all columns by default)."""
    data = [tuple(r) for r in df.collect()]
    return sorted(data, key=lambda r: tuple((v is None, v) for v in r))


def approx(a, b, places=6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(round(a, places), round(b, places), abs_tol=10 ** -places)
