"""The dated history of every brewery: one row per state, with the period it held.

A sighting is a record in a usable landed page.  A state begins with the first
sighting of an id and with each one that differs from the one before, and ends where
the next begins.  So from its first sighting on, every instant lies in exactly one of
an id's periods, however late or out of order its pages have landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.operators.sequence import with_previous
from tierflow.operators.upsert import newest_per_key
from tierflow.sources.landing import usable_records
from tierflow.specs import RAW_FIELDS


def brewery_states(landing: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """The sixteen raw fields, valid_from and valid_to (null for the last state) of
    all ids in ``landing``, or of those in the single column ``only``."""
    seen = usable_records(landing, keep=("fetch_id", "fetched_at"), deduplicate=False).where(F.col("id").isNotNull())
    if only is not None:
        seen = seen.join(only, "id", "left_semi")
    # One sighting counts per id and instant, so replayed copies need no removal first.
    seen = newest_per_key(seen, ("id", "fetched_at"), ("fetch_id", "position"), keep_null_keys=False)
    state = F.struct(*[F.col(f) for f in RAW_FIELDS if f != "id"]).alias("state")
    flagged = with_previous(seen.select("id", "fetched_at", state), "id", ["fetched_at"], ["state"])
    begins = flagged.where(~F.col("has_prev") | ~F.col("prev_state").eqNullSafe(F.col("state")))
    begins = begins.select("id", F.col("fetched_at").alias("valid_from"), "state", (-F.unix_micros("fetched_at")).alias("back"))
    # Taken backwards in time, the state before is the one that follows.
    periods = with_previous(begins, "id", ["back"], ["valid_from", "state"])
    fields = [F.col("id") if f == "id" else F.col("state")[f].alias(f) for f in RAW_FIELDS]
    return periods.select(*fields, "valid_from", F.when(F.col("has_prev"), F.col("prev_valid_from")).alias("valid_to"))


def update_states(history: DataFrame, landing: DataFrame, arrived: DataFrame) -> DataFrame:
    """``history`` after more pages have landed: the periods of ids that ``arrived``
    mentions are worked out again from all of ``landing``, which includes them."""
    ids = usable_records(arrived, fields=("id",), deduplicate=False).select("id").distinct().checkpoint(eager=True)
    return history.join(ids, "id", "left_anti").unionByName(brewery_states(landing, ids))
