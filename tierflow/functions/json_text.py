"""Reading page bodies: JSON arrays of flat records, kept as raw text.

A body is usable when it is a JSON array (``[]`` included) with nothing after
it.  Its object elements become records whose fields are text: a JSON string as
is, any other JSON value as its compact JSON text, and null or an absent key as
null.  Unknown keys are ignored, and of a repeated key one value is taken.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tierflow.specs import RAW_FIELDS


def array_length(body: Column | str) -> Column:
    """Number of elements of a JSON-array body; null for anything else."""
    b = F.col(body) if isinstance(body, str) else body
    # Text after the array would make the outer array invalid or longer.
    alone = F.json_array_length(F.concat(F.lit("["), b, F.lit("]"))) == 1
    return F.when(alone, F.json_array_length(b))


def is_json_array(body: Column | str) -> Column:
    return array_length(body).isNotNull()


def _record_type(fields: Sequence[str]) -> str:
    schema = StructType([StructField(f, StringType()) for f in fields])
    return schema.simpleString()


def object_texts(body: Column | str) -> Column:
    """The JSON text of each element of the body that is an object, null for the
    other elements (null if the body is not an array)."""
    b = F.col(body) if isinstance(body, str) else body
    texts = F.from_json(b, "array<string>")
    # An element that is a string holding "{..." would look like an object, so a
    # second reading puts a space before such text.
    spaced = F.from_json(F.regexp_replace(b, r'([\[,]\s*)"\{', '$1" {'), "array<string>")
    marks = F.when(b.contains('"{'), spaced).otherwise(texts)
    return F.zip_with(texts, marks, lambda text, mark: F.when(mark.startswith("{"), text))


def object_elements(
    pages: DataFrame,
    keep: Sequence[str],
    fields: Sequence[str] = RAW_FIELDS,
    body: str = "body",
    with_variant: bool = False,
) -> DataFrame:
    """One row per object element of each page's body.

    ``position`` is the element's place in the array from 1, counting every
    element; null and non-object elements give no row.  ``keep`` columns of the
    page are carried along.
    """
    exploded = pages.select(*keep, F.posexplode(object_texts(body)).alias("_pos", "_text")).where(
        F.col("_text").isNotNull()
    )
    record = F.from_json("_text", _record_type(fields))
    cols = [*keep, (F.col("_pos") + 1).alias("position"), record.alias("_rec")]
    if with_variant:
        cols.append(F.try_parse_json("_text").alias("_elem"))
    out = exploded.select(*cols).where(F.col("_rec").isNotNull())
    extra = ["_elem"] if with_variant else []
    return out.select(*keep, "position", *[F.col("_rec")[f].alias(f) for f in fields], *extra)


def object_count(body: Column | str) -> Column:
    """Number of object elements of a JSON-array body (null if not an array)."""
    return F.size(F.filter(object_texts(body), lambda text: text.isNotNull()))
