"""Binary classifier shared by the payment and abuse models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptrail.sources.literals import literal_table

_NUM_FEATURES = 4_096


def fit_classifier(
    examples: DataFrame, features: Sequence[str], label: str, path: str
) -> PipelineModel:
    """Fit a logistic regression of the boolean ``label`` on numeric and string features, and save it to ``path``.

    Features may be null. Feature hashing keeps the model size fixed, and unseen values need no special handling.
    One all-null example per class acts as a prior and keeps the fit well defined on any input.
    """
    prior = literal_table(examples.sparkSession, [(0.0,), (1.0,)], "label double")
    labelled = examples.select(*features, col(label).cast("double").alias("label"))
    stages = [
        FeatureHasher(
            inputCols=list(features), outputCol="features", numFeatures=_NUM_FEATURES
        ),
        LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4),
    ]
    Pipeline(stages=stages).fit(
        labelled.unionByName(prior, allowMissingColumns=True)
    ).write().overwrite().save(path)
    # Reload the model: a newly fitted one references the SparkSession, which cannot always be serialised to executors.
    return PipelineModel.load(path)


def with_score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``score``, the predicted probability of the positive class."""
    return model.transform(df).select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )
