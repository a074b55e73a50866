"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(values) -> list[tuple]:
    out = [tuple(norm(v) for v in r) for r in values]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def same_rows(spark_df, duck_rows) -> tuple[bool, str]:
    a, b = rows_of(spark_df.collect()), rows_of(duck_rows)
    if a == b:
        return True, ""
    sa, sb = set(a), set(b)
    return False, f"spark={len(a)} duck={len(b)} only spark={list(sa - sb)[:3]} only duck={list(sb - sa)[:3]}"
