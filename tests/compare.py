"""Result comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v, digits=6):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, columns, digits=6):
    out = [tuple(_norm(r[c], digits) for c in columns) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_rows, duck_rows, columns, rel=1e-6):
    a = normalise(spark_rows, columns)
    b = normalise(duck_rows, columns)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        for c, u, v in zip(columns, x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (c, x, y)
            else:
                assert u == v, (c, x, y)
