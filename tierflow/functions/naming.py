"""Names of raw page files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def page_file_name(fetch_date: Column | str, page: Column | str) -> Column:
    """``<yyyy-MM-dd>_raw_breweries_page_<page, 9 digits>.json``.

    ``%09d`` pads to nine digits and leaves longer numbers whole (``lpad``
    would cut them).  Two page sizes on one day share a name.
    """
    d = F.col(fetch_date) if isinstance(fetch_date, str) else fetch_date
    p = F.col(page) if isinstance(page, str) else page
    return F.concat(
        F.date_format(d, "yyyy-MM-dd"),
        F.lit("_raw_breweries_page_"),
        F.format_string("%09d", p),
        F.lit(".json"),
    )
