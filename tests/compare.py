"""Compare a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def normalise(value):
    """A hashable, engine-neutral form of one cell."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "tolist"):
        return normalise(value.tolist())
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return [tuple(normalise(row[c]) for c in columns) for row in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    index = [names.index(c) for c in columns]
    return [tuple(normalise(row[i]) for i in index) for row in rel.fetchall()]


def multiset_diff(left, right, limit=5):
    """Rows only on each side (with multiplicity), as two short samples and counts."""
    cl, cr = Counter(left), Counter(right)
    only_left = cl - cr
    only_right = cr - cl
    return (
        sum(only_left.values()),
        sum(only_right.values()),
        list(only_left.items())[:limit],
        list(only_right.items())[:limit],
    )
