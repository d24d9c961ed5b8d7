import re

import pytest

from tierflow.queries.ml_reports import brewery_type_classifier


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_held_out_accuracy_and_determinism(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    first = brewery_type_classifier(spark, root)
    comment = first.schema["predicted_type"].metadata["comment"]
    acc, base = map(float, re.findall(r"[0-9.]+", comment)[-2:])
    assert acc >= 0.6 and acc >= base + 0.1
    rows = sorted(tuple(r) for r in first.collect())
    assert rows == sorted(tuple(r) for r in brewery_type_classifier(spark, root).collect())
    from tierflow.sources import tables

    catalog = tables.load(spark, root, "api_catalog")
    seen = {r[0] for r in catalog.where("brewery_type IS NOT NULL AND NOT endswith(id, '0')").select("brewery_type").distinct().collect()}
    wanted = catalog.where("endswith(id, '0') OR brewery_type IS NULL").count()
    assert len(rows) == wanted and all(p in seen for _, p in rows)
