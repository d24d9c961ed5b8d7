"""The landing (bronze) table: one row per landed page fetch.

Rows are appended as fetches land; a replay can append a row twice, and such
copies are identical, so a plain ``distinct`` over rows (which always include
``fetch_id``) removes them without ordering anything.  A fetch is *usable*
when it answered 200 with a JSON-array body.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.functions.json_text import array_length, object_elements
from tierflow.specs import LANDING_COLUMNS, LANDING_SCHEMA, RAW_FIELDS

PAGE_KEY = ("fetch_date", "page", "per_page")
RECENCY = ("fetched_at", "fetch_id")


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read landed pages with the declared schema."""
    return spark.read.schema(LANDING_SCHEMA).parquet(path).select(*LANDING_COLUMNS)


def distinct_fetches(landing: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per fetch_id, keeping ``columns`` (always with fetch_id)."""
    cols = list(columns) if columns else list(LANDING_COLUMNS)
    if "fetch_id" not in cols:
        cols.insert(0, "fetch_id")
    return landing.select(*cols).distinct()


def usable_condition(status: Column | str = "status", body: Column | str = "body") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce((s == 200) & array_length(body).isNotNull(), F.lit(False))


def usable_fetches(landing: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct usable fetches, with ``elements``: the length of the body's array."""
    cols = list(columns) if columns else list(LANDING_COLUMNS)
    for needed in ("fetch_id", "status", "body"):
        if needed not in cols:
            cols.append(needed)
    return (
        distinct_fetches(landing.where(usable_condition()), cols)
        .withColumn("elements", array_length("body"))
    )


def latest_per_page(
    usable: DataFrame, key: Sequence[str] = PAGE_KEY, carry: Sequence[str] = ("body",)
) -> DataFrame:
    """Per page key, the usable fetch with the greatest (fetched_at, fetch_id).

    A max-by aggregate reduces each map task to one candidate per key before
    the shuffle, so a hot page (page 1 is fetched by almost every request)
    does not pile all of its fetches onto one reducer.  ``fetches`` counts the
    distinct usable fetches of the key.
    """
    value = F.struct(*[F.col(c) for c in ("fetch_id", "fetched_at", *carry)])
    order = F.struct(*[F.col(c) for c in RECENCY])
    agg = usable.groupBy(*key).agg(
        F.max_by(value, order).alias("_w"), F.count(F.lit(1)).alias("fetches")
    )
    return agg.select(
        *key,
        *[F.col("_w")[c].alias(c) for c in ("fetch_id", "fetched_at", *carry)],
        "fetches",
    )


def page_records(
    pages: DataFrame, keep: Sequence[str] = ("fetch_id",), fields: Sequence[str] = RAW_FIELDS
) -> DataFrame:
    """Expand page bodies into one row per object element, fields as text."""
    return object_elements(pages, keep=keep, fields=fields)


def usable_records(
    landing: DataFrame,
    keep: Sequence[str] = ("fetch_id",),
    fields: Sequence[str] = RAW_FIELDS,
    deduplicate: bool = True,
) -> DataFrame:
    """Records of every distinct usable fetch (not resolved across refetches).

    Reports that only take distinct values, minima or maxima of records are
    not changed by a replayed copy of a fetch; they pass
    ``deduplicate=False`` and skip the shuffle of whole bodies that removing
    copies needs.
    """
    if not deduplicate:
        return page_records(landing.where(usable_condition()), keep=keep, fields=fields)
    cols = list(dict.fromkeys([*keep, "fetch_id", "status", "body"]))
    return page_records(usable_fetches(landing, cols), keep=keep, fields=fields)


def failure_reason(status: Column | str = "status", body: Column | str = "body") -> Column:
    """Why a fetch is not usable: no_response, http_error or bad_body; null if usable."""
    s = F.col(status) if isinstance(status, str) else status
    return (
        F.when(s.isNull(), "no_response")
        .when(s != 200, "http_error")
        .when(array_length(body).isNull(), "bad_body")
    )


def fetch_metrics(landing: DataFrame, objects: bool = False, chars: bool = False) -> DataFrame:
    """One row per distinct fetch with the body reduced to numbers.

    The body is measured map-side (usable flag, array length and, on request,
    object count and length in code points) and dropped before the
    de-duplicating shuffle, so no page text crosses the network.
    """
    from tierflow.functions.json_text import object_count

    usable = usable_condition()
    cols = [c for c in LANDING_COLUMNS if c != "body"]
    derived = [
        usable.alias("usable"),
        F.when(usable, array_length("body")).alias("elements"),
    ]
    if objects:
        derived.append(F.when(usable, object_count("body")).alias("objects"))
    if chars:
        derived.append(F.length("body").alias("body_chars"))
    derived.append(failure_reason().alias("reason"))
    return landing.select(*cols, *derived).distinct()
