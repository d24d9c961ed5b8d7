"""Ready-to-run jobs and reports over a folder of the project's tables.

Each function takes a SparkSession and the folder holding ``page_fetches``,
``fetch_runs``, ``api_catalog`` and ``brewery_current`` as Parquet, and
returns a DataFrame.  Jobs that write take a fresh folder under the session's
shared checkpoint folder.
"""
