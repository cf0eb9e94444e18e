"""Order-insensitive comparison of a DataFrame with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def norm(v):
    if v is None or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(norm(x) for x in list(v))
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in records)


def assert_same(df, con, sql: str):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = rows_of(res.fetchall())
    got = rows_of(df.collect())
    assert df.columns == cols
    missing, extra = expected - got, got - expected
    assert not missing and not extra, f"missing {list(missing.elements())[:3]} extra {list(extra.elements())[:3]}"
