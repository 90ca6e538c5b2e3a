"""A Naive Bayes sentiment classifier, fitted on Spark.

Features are hashed term indicators, so the feature space is fixed and nothing is collected to
the driver; the fitted pipeline saves and loads like any other.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmill.operators.annotation import DocumentAssembler, Finisher, SentenceDetector, Tokenizer

FEATURES = 1 << 18


def balanced_thresholds(train: DataFrame, label_col: str = "label") -> list[float]:
    """Per-class thresholds equal to the training class shares, in the label indexer's order
    (most frequent first, ties alphabetical). Naive Bayes predicts argmax p(k|x) / t_k, so
    these thresholds cancel the class prior and noisy, unbalanced labels do not tilt the
    decision. Only one row per class reaches the driver."""
    counts = [(r[label_col], r["n"]) for r in train.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")).collect()
              if r[label_col] is not None]
    total = sum(n for _, n in counts)
    return [n / total for _, n in sorted(counts, key=lambda kv: (-kv[1], kv[0]))]


def sentiment_classifier(label_col: str = "label", smoothing: float = 1.0,
                         thresholds: list[float] | None = None) -> Pipeline:
    """text -> predicted_label: lower-cased token presence, multinomial Naive Bayes with
    add-one smoothing, labels mapped back to their strings."""
    extra = {"thresholds": thresholds} if thresholds else {}
    return Pipeline(stages=[
        DocumentAssembler(), SentenceDetector(), Tokenizer(), Finisher(inputCols=["token"]),
        SQLTransformer(statement="SELECT *, transform(finished_token, t -> lower(t)) AS terms FROM __THIS__"),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True),
        StringIndexer(inputCol=label_col, outputCol="label_index", handleInvalid="skip"),
        NaiveBayes(featuresCol="features", labelCol="label_index", smoothing=smoothing, modelType="multinomial",
                   predictionCol="prediction_index", probabilityCol="probability", rawPredictionCol="raw", **extra),
    ])


def with_label_strings(model: PipelineModel) -> PipelineModel:
    """Append an IndexToString stage that names predictions with the fitted labels."""
    indexer = [s for s in model.stages if s.__class__.__name__ == "StringIndexerModel"][0]
    back = IndexToString(inputCol="prediction_index", outputCol="predicted_label", labels=indexer.labels)
    return PipelineModel(model.stages + [back])


def scoring_chain(model: PipelineModel) -> PipelineModel:
    """The fitted classifier without its label indexer, for texts that carry no label."""
    stages = [s for s in model.stages if s.__class__.__name__ != "StringIndexerModel"]
    return PipelineModel(stages)
