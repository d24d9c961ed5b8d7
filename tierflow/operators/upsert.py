"""Keyed upsert (SCD type 1) as a DataFrame plan.

Stored rows whose key equals a batch key are replaced whole by the batch row;
other stored rows are kept; new keys are inserted.  Null keys never match, so
a null-key row is kept, and a null-key batch row is inserted on every load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def newest_per_key(
    records: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] | None,
    keep_null_keys: bool = True,
    row_id: str | None = None,
) -> DataFrame:
    """One row per non-null key: the one with the greatest ``order_by``.

    Rows with a null key are all kept (they can never match).  Without
    ``order_by`` a repeated key is an error, since which row wins would be
    arbitrary.  The max-by aggregate combines map-side, so a key holding a
    large share of the rows is reduced before the shuffle.

    Rows with a null key are read separately, so ``records`` is computed twice.  With
    ``row_id`` each of them is a group of its own, and one pass over ``records`` finds
    all rows.  It names a column in which rows with equal keys differ, needs an order,
    and is left out of the result.
    """
    cols = [c for c in records.columns if c != row_id]
    one_pass = row_id is not None and order_by is not None and keep_null_keys
    keyed = records if one_pass else records.where(~_any_null(keys))
    groups = [*keys, F.when(_any_null(keys), F.col(row_id)).alias("_apart")] if one_pass else keys
    if order_by is None:
        dup = keyed.groupBy(*keys).count().where("count > 1").limit(1).count()
        if dup:
            raise ValueError(f"batch repeats a key of {list(keys)} and no order_by was given")
        newest = keyed
    else:
        value = F.struct(*[F.col(c) for c in cols if c not in keys])
        order = F.struct(*[F.col(c) for c in order_by])
        newest = keyed.groupBy(*groups).agg(F.max_by(value, order).alias("_v"))
        newest = newest.select(*keys, "_v.*").select(*cols)
    if keep_null_keys and not one_pass:
        return newest.unionByName(records.where(_any_null(keys)))
    return newest


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows whose key matches no batch key, then the batch rows.

    ``batch`` must hold at most one row per non-null key (see
    ``newest_per_key``).  Null-key stored rows bypass the join, so they can
    neither match nor pile onto the one reducer that a null hash would pick.
    The anti join lets adaptive execution pick a broadcast when the batch's
    measured key set is small, and split skewed partitions otherwise.
    """
    columns = target.columns
    batch_keys = batch.where(~_any_null(keys)).select(*keys).distinct()
    kept = target.where(~_any_null(keys)).join(batch_keys, on=list(keys), how="left_anti")
    null_rows = target.where(_any_null(keys))
    return (
        kept.select(*columns)
        .unionByName(null_rows.select(*columns))
        .unionByName(batch.select(*columns))
    )
