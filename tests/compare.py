"""Order-insensitive comparison of result rows, with a tolerance for doubles."""

from __future__ import annotations

import math
from collections.abc import Sequence


def _key(row: Sequence) -> tuple:
    return tuple((v is None, "" if isinstance(v, float) else repr(v)) for v in row)


def _floats_close(a: Sequence, b: Sequence, rel: float) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) or isinstance(y, float):
            if x is None or y is None:
                if x is not y:
                    return False
            elif not (math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
                      or (math.isnan(x) and math.isnan(y))):
                return False
        elif x != y:
            return False
    return True


def same_rows(actual: list[Sequence], expected: list[Sequence], rel: float = 1e-9) -> str | None:
    """None when both hold the same rows (any order); otherwise a short reason."""
    if len(actual) != len(expected):
        return f"row counts differ: {len(actual)} vs {len(expected)}"
    a = sorted((tuple(r) for r in actual), key=lambda r: (_key(r), repr(r)))
    e = sorted((tuple(r) for r in expected), key=lambda r: (_key(r), repr(r)))
    for x, y in zip(a, e):
        if not _floats_close(x, y, rel):
            return f"first difference: {x} vs {y}"
    return None
