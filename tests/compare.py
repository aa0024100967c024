"""Order-insensitive comparison of Spark results with reference rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def canon(v, digits: int = 10):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(canon(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(canon(x, digits) for x in v)
    return v


def spark_rows(df, digits: int = 10) -> Counter:
    return Counter(canon(tuple(r), digits) for r in df.collect())


def duck_rows(con, sql: str, digits: int = 10) -> Counter:
    return Counter(canon(tuple(r), digits) for r in con.sql(sql).fetchall())


def assert_same(got: Counter, want: Counter, label: str = "") -> None:
    if got == want:
        return
    extra = list((got - want).elements())[:3]
    missing = list((want - got).elements())[:3]
    raise AssertionError(
        f"{label}: {sum(got.values())} rows vs {sum(want.values())} expected\n"
        f"unexpected: {[str(x)[:300] for x in extra]}\nmissing: {[str(x)[:300] for x in missing]}"
    )
