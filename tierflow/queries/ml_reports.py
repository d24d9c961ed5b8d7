"""Predicting missing brewery types from the records' text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.operators.classify import accuracy, train_text_classifier
from tierflow.sources import tables


def held_out(id_col: str = "id") -> "F.Column":
    """Rows kept out of training to measure accuracy: ids ending in 0."""
    return F.col(id_col).endswith("0")


def brewery_type_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted type for held-out rows and rows without a type.

    The held-out accuracy and the share of the most common training type are
    attached as comments of the ``predicted_type`` column.
    """
    catalog = tables.load(spark, root, "api_catalog")
    test = held_out()
    train = catalog.where(F.col("brewery_type").isNotNull() & ~test)
    clf = train_text_classifier(train, "brewery_type")
    target = catalog.where(test | F.col("brewery_type").isNull())
    scored = clf.predict(target, keep=("id", "brewery_type"))
    acc = accuracy(scored, "brewery_type", "predicted_brewery_type")
    top = train.groupBy("brewery_type").count().orderBy(F.desc("count")).first()
    base = top["count"] / train.count() if top else float("nan")
    out = scored.select("id", F.col("predicted_brewery_type").alias("predicted_type"))
    return out.withMetadata(
        "predicted_type",
        {"comment": f"held-out accuracy {acc:.4f}; most common training type share {base:.4f}"},
    )
