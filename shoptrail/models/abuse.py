"""Click abuse detection: train on previous bans to score users who stay under the daily click limit."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, pmod, when, xxhash64

from shoptrail.functions.times import DAY_MS, HOUR_MS, SECOND_MS, period_index
from shoptrail.models.classifier import fit_classifier, with_score
from shoptrail.models.evaluation import report_quality, roc_auc
from shoptrail.operators.joins import with_membership
from shoptrail.workspace import materialize, run_concurrently, scratch_folder

_DIMENSIONS = ("ad_id", "city", "day_no", "hour_no", "minute_no")
_NIGHT_END_HOUR = 6
FEATURES = (
    "volume",
    "night_share",
    *[f"{dim}_{metric}" for dim in _DIMENSIONS for metric in ("variety", "focus")],
)


def build_click_features(clicks: DataFrame) -> DataFrame:
    """Compute ``click_count``, ``first_minute`` and the `FEATURES` for each user.

    For each dimension, such as ad or hour, ``variety`` is the log of the user's distinct value count, and ``focus``
    is the fraction of their clicks on the most frequent value.
    """
    ts, count = col("ts"), col("count")
    facts = clicks.withColumns(
        {
            "day_no": period_index(ts, DAY_MS),
            "hour_no": period_index(ts, HOUR_MS),
            "minute_no": period_index(ts, 60 * SECOND_MS),
        }
    )
    dim_counts = facts.groupingSets(
        [["user_id", dim] for dim in _DIMENSIONS], "user_id", *_DIMENSIONS
    ).count()
    total = F.sum(when(col("ad_id").isNotNull(), count))
    night_clicks = F.sum(
        when(col("hour_no") % 24 < _NIGHT_END_HOUR, count).otherwise(0)
    )
    return dim_counts.groupBy("user_id").agg(
        total.alias("click_count"),
        F.min("minute_no").alias("first_minute"),
        log(total).alias("volume"),
        (night_clicks / total).alias("night_share"),
        *[log(F.count(dim)).alias(f"{dim}_variety") for dim in _DIMENSIONS],
        *[
            (F.max(when(col(dim).isNotNull(), count)) / total).alias(f"{dim}_focus")
            for dim in _DIMENSIONS
        ],
    )


def train_and_score(
    clicks: DataFrame, blacklist: DataFrame, output: str, folds: int = 3
) -> DataFrame:
    """Compute an out-of-fold ``score`` for every user with k-fold cross-validation.

    Folds are assigned by hashing click behaviour, so neither a user's id nor their own ban leaks into their score.
    Saves a model trained on all users to ``<output>/model``, and the AUC of the scores and of a click count baseline
    to ``<output>/quality``.
    """
    spark = clicks.sparkSession
    users = materialize(
        with_membership(build_click_features(clicks), blacklist, "user_id", "banned")
    )
    fold_id = pmod(xxhash64("first_minute", "click_count"), lit(folds))

    def score_fold(fold: int) -> DataFrame:
        model = fit_classifier(
            users.filter(fold_id != fold),
            FEATURES,
            "banned",
            scratch_folder(spark, "fold"),
        )
        return with_score(users.filter(fold_id == fold), model)

    fit_full_model = partial(
        fit_classifier, users, FEATURES, "banned", f"{output}/model"
    )
    _, *scored_folds = run_concurrently(
        spark, fit_full_model, *[partial(score_fold, fold) for fold in range(folds)]
    )
    scored = reduce(DataFrame.unionByName, scored_folds).select(
        "user_id", "click_count", "banned", "score"
    )
    metrics = {
        "auc": roc_auc(scored, "score", "banned"),
        "click_count_auc": roc_auc(users, "click_count", "banned"),
    }
    report_quality(users.agg(F.count("*").alias("users")).withColumns(metrics), output)
    return scored


def score_users(clicks: DataFrame, output: str) -> DataFrame:
    """Score new users with the model that `train_and_score` saved under ``output``."""
    model = PipelineModel.load(f"{output}/model")
    return with_score(build_click_features(clicks), model).select(
        "user_id", "click_count", "score"
    )
