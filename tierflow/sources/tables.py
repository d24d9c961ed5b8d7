"""Reading the project's Parquet tables by name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierflow.specs import CATALOG_SCHEMA, LANDING_SCHEMA, REQUEST_SCHEMA, STORED_SCHEMA

# Declared schemas of the project's own tables, so no inference pass is needed.
DECLARED = {
    "page_fetches": LANDING_SCHEMA,
    "fetch_runs": REQUEST_SCHEMA,
    "api_catalog": CATALOG_SCHEMA,
    "brewery_current": STORED_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    schema = schema or DECLARED.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df


def stream_source(root: str, name: str) -> str:
    """A path a file stream source can watch for the table ``name``.

    File streams read folders or globs, not a single file, so a table stored
    as one file is matched by a one-file glob; a folder table is used as is.
    """
    import os

    path = table_path(root, name)
    if os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path
