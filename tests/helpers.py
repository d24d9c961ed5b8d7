import datetime as dt
import math
from collections import Counter
from contextlib import contextmanager


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 7)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(df, cols=None) -> Counter:
    cols = cols or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def bag_of(items, cols) -> Counter:
    return Counter(tuple(norm(it[c]) for c in cols) for it in items)


@contextmanager
def broadcasts_fail(spark):
    """Any join that collects one of its sides to broadcast it raises."""
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        yield
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
