"""Payment conversion prediction from the first minute of a session."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log1p, max_by

from shoptrail.analytics.sessions import get_timestamped_steps
from shoptrail.functions.actions import KINDS, action_kind, age_band
from shoptrail.functions.times import format_timestamp
from shoptrail.models.classifier import fit_classifier, with_score
from shoptrail.models.evaluation import report_quality, roc_auc
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import top_k
from shoptrail.workspace import materialize

FEATURE_WINDOW_S = 60
FEATURES = (
    "steps",
    *KINDS,
    "unpaid_order",
    "active_share",
    "last_page",
    "professional",
    "gender",
    "age_band",
)


def build_session_features(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each session's ``start``, `FEATURES` and ``paid`` label (a payment after the feature window).

    Features come from the window's actions and the user's attributes. Pre-aggregating per second bounds the number of
    rows in the window, so a top-k can select them without shuffling the whole session to one task.
    """
    steps = get_timestamped_steps(actions)
    counts = {
        "steps": F.count("*"),
        **{kind: count_if(action_kind() == kind) for kind in KINDS},
    }
    counts_per_second = steps.groupBy("session_id", "second").agg(
        F.min("user_id").alias("user_id"),
        F.max("page_id").alias("page_id"),
        *[count.alias(name) for name, count in counts.items()],
    )
    window_features = (
        top_k(counts_per_second, FEATURE_WINDOW_S + 1, ["second"], ["session_id"])
        .withColumn("start", F.min("second").over(Window.partitionBy("session_id")))
        .filter(col("second") <= col("start") + FEATURE_WINDOW_S)
        .groupBy("session_id", "start")
        .agg(
            F.min("user_id").alias("user_id"),
            (F.sum("order") > F.sum("pay")).alias("unpaid_order"),
            ((F.max("second") - col("start")) / FEATURE_WINDOW_S).alias("active_share"),
            max_by("page_id", "second").cast("string").alias("last_page"),
            *[log1p(F.sum(name)).alias(name) for name in counts],
        )
    )
    payments = steps.filter(col("pay_category_ids").isNotNull())
    user_features = users.select(
        "user_id", "professional", "gender", age_band().cast("string").alias("age_band")
    )
    paid = coalesce(col("last_payment") > col("start") + FEATURE_WINDOW_S, lit(False))
    last_payments = payments.groupBy("session_id").agg(
        F.max("second").alias("last_payment")
    )
    sessions = lookup_join(
        window_features.join(last_payments, "session_id", "left"),
        user_features,
        "user_id",
        "left",
    )
    return sessions.select("session_id", "start", paid.alias("paid"), *FEATURES)


def train_and_score(
    actions: DataFrame, users: DataFrame, first_test_day: str, output: str
) -> DataFrame:
    """Train on sessions that start before ``first_test_day``, and compute a ``score`` for the rest.

    Saves the model to ``<output>/model`` and its test set metrics to ``<output>/quality``.
    """
    sessions = materialize(build_session_features(actions, users))
    is_test = format_timestamp(col("start")) >= first_test_day
    model = fit_classifier(
        sessions.filter(~is_test), FEATURES, "paid", f"{output}/model"
    )
    scored = with_score(sessions.filter(is_test), model).select(
        "session_id", "paid", "score"
    )
    metrics = scored.agg(F.count("*").alias("sessions")).withColumn(
        "auc", roc_auc(scored, "score", "paid")
    )
    report_quality(metrics, output)
    return scored


def score_sessions(actions: DataFrame, users: DataFrame, output: str) -> DataFrame:
    """Score new sessions with the model that `train_and_score` saved under ``output``."""
    model = PipelineModel.load(f"{output}/model")
    return with_score(build_session_features(actions, users), model).select(
        "session_id", "score"
    )
