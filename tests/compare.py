"""Result comparison helpers for tests."""

from __future__ import annotations

import math
from collections import Counter


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalize(rows, digits: int = 6):
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def same_multiset(a, b, digits: int = 6) -> bool:
    return Counter(normalize(a, digits)) == Counter(normalize(b, digits))


def diff(a, b, digits: int = 6):
    ca, cb = Counter(normalize(a, digits)), Counter(normalize(b, digits))
    return list((ca - cb).items())[:5], list((cb - ca).items())[:5]
