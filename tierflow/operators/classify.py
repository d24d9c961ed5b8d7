"""Text classification of records with Spark ML.

A business name is usually a distinctive brand (its leading words) followed
by words saying what kind of business it is ("... Brewpub", "... Brewing
Corporation", "... (coming soon)").  The features are therefore the name's
tail -- the words after the first ``brand_words`` -- taken whole and word by
word, hashed into term counts.  A multinomial Naive Bayes model is trained in
one aggregation pass over the labelled rows, so training scales like a
group-by, and prediction is a per-row dot product.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def name_tail_terms(name: str = "name", brand_words: int = 2) -> Column:
    """Terms of the name's tail: the whole tail, and each of its words."""
    words = F.split(F.lower(F.trim(F.coalesce(F.col(name), F.lit("")))), r"\s+")
    tail = F.slice(words, brand_words + 1, 1 << 20)
    whole = F.concat(F.lit("tail:"), F.array_join(tail, " "))
    return F.concat(F.array(whole), F.transform(tail, lambda w: F.concat(F.lit("word:"), w)))


@dataclass
class TextClassifier:
    model: PipelineModel
    label: str

    def predict(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        scored = self.model.transform(df.withColumn("_terms", name_tail_terms()))
        return scored.select(*keep, F.col("_predicted").alias(f"predicted_{self.label}"))


def train_text_classifier(
    labelled: DataFrame, label: str, features: int = 1 << 12, smoothing: float = 0.1
) -> TextClassifier:
    data = labelled.where(F.col(label).isNotNull()).withColumn("_terms", name_tail_terms())
    # The label index is applied to training rows only, so prediction keeps
    # rows whose label is missing.
    indexer = StringIndexer(inputCol=label, outputCol="_label").fit(data)
    data = indexer.transform(data)
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="_terms", outputCol="_features", numFeatures=features),
        NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_index",
                   smoothing=smoothing, modelType="multinomial"),
        IndexToString(inputCol="_index", outputCol="_predicted", labels=indexer.labels),
    ])
    return TextClassifier(pipeline.fit(data), label)


def accuracy(predicted: DataFrame, truth: str, guess: str) -> float:
    row = predicted.where(F.col(truth).isNotNull()).agg(
        F.avg((F.col(truth) == F.col(guess)).cast("double")).alias("a")
    ).first()
    return float(row["a"]) if row and row["a"] is not None else float("nan")
