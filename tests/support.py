"""Row comparison helpers for Spark results and SQL check results."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, places)
        return 0.0 if r == 0 else r
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, datetime):
        return v.isoformat()
    return v


def normalize(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def sql_rows(con, sql: str):
    return con.execute(sql).fetchall()


def assert_same_rows(got, want, places: int = 6, context: str = "") -> None:
    g, w = normalize(got, places), normalize(want, places)
    if g != w:
        missing = list((w - g).elements())[:5]
        extra = list((g - w).elements())[:5]
        raise AssertionError(
            f"{context}: {sum(g.values())} rows vs {sum(w.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
