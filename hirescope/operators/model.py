"""A text model for job fields, trained on rule-labelled titles.

The ordered rules leave many titles as ``Other``. A multinomial logistic
regression over hashed word features (Spark ML: tokenizer, feature hashing,
IDF, logistic regression) learns the fields from titles the rules do label and
predicts one for the others. Training runs distributed (tree aggregation of
gradients); the feature space is fixed by hashing, so model size does not grow
with the vocabulary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 16
_INTERNAL = ("_label", "_words", "_tf", "_features", "_raw", "_probability", "_prediction")


@dataclass
class TitleModel:
    """A fitted feature pipeline and classifier, plus the label names."""

    pipeline: PipelineModel
    labels: list[str]
    title: str


def fit_title_model(
    labelled: DataFrame,
    title: str = "job_title",
    label: str = "category",
    weight: str | None = None,
    max_iter: int = 20,
) -> TitleModel:
    """Fit on ``(title, label[, weight])`` rows."""
    indexer = StringIndexer(inputCol=label, outputCol="_label", handleInvalid="skip").fit(labelled)
    stages = [
        RegexTokenizer(inputCol=title, outputCol="_words", pattern=r"(?U)[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="_tf", outputCol="_features"),
        LogisticRegression(
            featuresCol="_features",
            labelCol="_label",
            predictionCol="_prediction",
            probabilityCol="_probability",
            rawPredictionCol="_raw",
            maxIter=max_iter,
            regParam=0.001,
            family="multinomial",
            **({"weightCol": weight} if weight else {}),
        ),
    ]
    pipeline = Pipeline(stages=stages).fit(indexer.transform(labelled))
    return TitleModel(pipeline, list(indexer.labels), title)


def predict_fields(model: TitleModel, titles: DataFrame, out: str = "predicted_category") -> DataFrame:
    """``titles`` with the predicted field and the model's confidence in it."""
    scored = model.pipeline.transform(titles)
    named = IndexToString(inputCol="_prediction", outputCol=out, labels=model.labels).transform(scored)
    confidence = F.array_max(vector_to_array("_probability"))
    return named.withColumn("confidence", confidence).drop(*_INTERNAL)
