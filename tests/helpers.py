"""Row comparison helpers for tests."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def row_multiset(rows) -> list[tuple]:
    return sorted((tuple(str(_norm(x)) for x in r) for r in rows))
