"""Declared schemas and table specs.

The raw record of the source has sixteen text fields.  The stored (silver)
table keeps them in the same order, with the coordinates as 32-bit floats,
and adds the load time.  Declaring every schema up front avoids an inference
pass over the data and makes absent keys read as null instead of failing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The sixteen raw fields of a source record, in the source's declared order.
RAW_FIELDS = (
    "id",
    "brewery_type",
    "name",
    "country",
    "state",
    "state_province",
    "city",
    "latitude",
    "longitude",
    "postal_code",
    "street",
    "address_1",
    "address_2",
    "address_3",
    "phone",
    "website_url",
)

COORDINATE_FIELDS = ("latitude", "longitude")
LOCATION_FIELDS = ("country", "state", "city")
LOAD_TIME = "ingest_timestamp"

RAW_RECORD_SCHEMA = StructType([StructField(f, StringType()) for f in RAW_FIELDS])

STORED_SCHEMA = StructType(
    [
        StructField(f, FloatType() if f in COORDINATE_FIELDS else StringType())
        for f in RAW_FIELDS
    ]
    + [StructField(LOAD_TIME, TimestampType())]
)

STORED_DESCRIPTIONS = {
    "id": "Identifier of the brewery at the source; a load replaces the row that has it",
    "brewery_type": "Kind of brewery, such as micro, brewpub or closed",
    "name": "Name of the brewery",
    "country": "Country, null if unknown",
    "state": "State or region, null if unknown",
    "state_province": "State or province as the source's newer field gives it",
    "city": "City, null if unknown",
    "latitude": "Degrees north, null if the source's text is no number",
    "longitude": "Degrees east, null if the source's text is no number",
    "postal_code": "Postal code",
    "street": "Street and house number",
    "address_1": "First line of the address",
    "address_2": "Second line of the address",
    "address_3": "Third line of the address",
    "phone": "Phone number as the source writes it",
    "website_url": "Address of the website",
    LOAD_TIME: "When the load that wrote the row ran",
}

LANDING_SCHEMA = StructType(
    [
        StructField("fetch_id", LongType()),
        StructField("run_id", LongType()),
        StructField("page", IntegerType()),
        StructField("per_page", IntegerType()),
        StructField("url", StringType()),
        StructField("status", IntegerType()),
        StructField("attempts", IntegerType()),
        StructField("error", StringType()),
        StructField("body", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("fetch_date", DateType()),
        StructField("landed_at", TimestampType()),
    ]
)
LANDING_COLUMNS = tuple(f.name for f in LANDING_SCHEMA.fields)

REQUEST_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("extract_all", BooleanType()),
        StructField("pages", ArrayType(IntegerType())),
        StructField("per_page", IntegerType()),
        StructField("meta_total", StringType()),
    ]
)

CATALOG_SCHEMA = RAW_RECORD_SCHEMA

DEFAULT_PAGE_SIZE = 100


@dataclass(frozen=True)
class TableSpec:
    """A keyed table: its schema, merge keys and storage partition columns."""

    name: str
    schema: StructType
    keys: tuple[str, ...]
    partitions: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


@dataclass(frozen=True)
class ReportSpec:
    """A grouped distinct-count report published as a view."""

    view: str
    dimensions: tuple[str, ...]
    counted: str
    renames: dict[str, str] = field(default_factory=dict)
    count_name: str = "total"
    descriptions: dict[str, str] = field(default_factory=dict)


BREWERY_TABLE = TableSpec(
    name="breweries",
    schema=STORED_SCHEMA,
    keys=("id",),
    partitions=LOCATION_FIELDS,
)

# The gold report: distinct breweries per country and type, as published.
LOCATION_REPORT = ReportSpec(
    view="breweries_location",
    dimensions=("country", "brewery_type"),
    counted="id",
    renames={"country": "Location", "brewery_type": "Type"},
    count_name="Total_Breweries",
    descriptions={
        "Location": "Country of the brewery",
        "Type": "Type/size of the brewery",
        "Total_Breweries": "Total amount of breweries with that `Type` within the `Location`",
    },
)

# Label of the count column in the published view; it holds a space.
PUBLISHED_COUNT_LABEL = "Total Breweries"
