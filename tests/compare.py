"""Compare query results as multisets, doubles within a small mixed tolerance.

Rows are grouped by their non-double values; within a group the doubles are
sorted and compared pairwise, allowing ``1e-6 * max(1, |a|, |b|)``.
"""

from __future__ import annotations

import collections
import math

TOLERANCE = 1e-6


def _plain(value):
    if hasattr(value, "item"):
        value = value.item()
    return value


def _split(row):
    row = [_plain(v) for v in row]
    floats = tuple(v for v in row if isinstance(v, float))
    exact = tuple("<float>" if isinstance(v, float) else v for v in row)
    return exact, floats


def _close(a: float, b: float) -> bool:
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= TOLERANCE * max(1.0, abs(a), abs(b))


def _sort_key(floats):
    return tuple((math.isnan(f), 0.0 if math.isnan(f) else f) for f in floats)


def diff(left_rows, right_rows, limit=3):
    """Rows only on the left and rows only on the right (empty lists when equal)."""
    left, right = collections.defaultdict(list), collections.defaultdict(list)
    for row in left_rows:
        k, f = _split(row)
        left[k].append(f)
    for row in right_rows:
        k, f = _split(row)
        right[k].append(f)
    only_left, only_right = [], []
    for key in set(left) | set(right):
        a = sorted(left.get(key, []), key=_sort_key)
        b = sorted(right.get(key, []), key=_sort_key)
        if len(a) != len(b):
            only_left.append((key, a[:2]))
            only_right.append((key, b[:2]))
            continue
        for x, y in zip(a, b):
            if not all(_close(p, q) for p, q in zip(x, y)):
                only_left.append((key, x))
                only_right.append((key, y))
                break
    return only_left[:limit], only_right[:limit]
