"""Next-page prediction from a visitor's last two pages, using a second-order Markov model with backoff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from shoptrail.analytics.pages import with_adjacent_pages, aggregate_page_views
from shoptrail.analytics.sessions import get_timestamped_steps
from shoptrail.models.evaluation import report_quality
from shoptrail.operators.joins import null_safe_join
from shoptrail.sinks.parquet import replace_table
from shoptrail.workspace import materialize

CONTEXT = ("previous_page_id", "page_id")
# Pseudo-count for smoothing each context towards its page's overall transition distribution.
_PRIOR_TRANSITIONS = 5.0


def count_context_transitions(actions: DataFrame, first_test_day: str) -> DataFrame:
    """Count the transitions (``jumps``) from each `CONTEXT` to each ``next_page_id``, split by ``is_test``."""
    return (
        with_adjacent_pages(
            aggregate_page_views(get_timestamped_steps(actions)), before=2
        )
        .filter(col("previous_1_page_id").isNotNull())
        .groupBy(
            "previous_2_page_id",
            "previous_1_page_id",
            "page_id",
            col("action_time") >= first_test_day,
        )
        .agg(F.sum("weight"))
        .toDF(*CONTEXT, "next_page_id", "is_test", "jumps")
    )


def learn(transitions: DataFrame) -> DataFrame:
    """Build the model table: a ``predicted_page_id`` per context (``depth`` 2), per page (1) and overall (0).

    Context counts are smoothed with a page-level prior, so noise in a rare context cannot override the page's counts.
    """

    def argmax(weight_col: str) -> Column:
        return F.min(
            struct((-col(weight_col)).alias("order"), "next_page_id")
        ).next_page_id.alias("predicted_page_id")

    successors = transitions.groupBy("page_id", "next_page_id").agg(
        F.sum("jumps").alias("page_jumps")
    )
    pages = successors.groupBy("page_id").agg(
        argmax("page_jumps"), F.sum("page_jumps").alias("departures")
    )
    backoff = transitions.join(pages, "page_id").select(
        *CONTEXT, col("predicted_page_id").alias("next_page_id")
    )
    contexts = (
        transitions.unionByName(
            backoff.withColumn("jumps", lit(0)), allowMissingColumns=True
        )
        .join(successors, ["page_id", "next_page_id"])
        .join(pages.select("page_id", "departures"), "page_id")
        .withColumn(
            "belief",
            col("jumps") + _PRIOR_TRANSITIONS * col("page_jumps") / col("departures"),
        )
        .groupBy(*CONTEXT)
        .agg(argmax("belief"), lit(2).alias("depth"))
    )
    overall = (
        transitions.groupBy("next_page_id")
        .agg(F.sum("jumps").alias("jumps"))
        .agg(argmax("jumps"))
    )
    return contexts.unionByName(
        pages.drop("departures").withColumn("depth", lit(1)), True
    ).unionByName(overall.withColumn("depth", lit(0)), True)


def predict(contexts: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_page_id`` to rows with a `CONTEXT`, backing off to a shorter context when there is no match."""

    def select_level(depth: int, *keys: str) -> DataFrame:
        return model.filter(col("depth") == depth).select(
            *keys, col("predicted_page_id").alias(f"at_{depth}")
        )

    df = null_safe_join(contexts, select_level(2, *CONTEXT), CONTEXT, "left")
    df = df.join(select_level(1, "page_id"), "page_id", "left")
    return df.select(
        *contexts.columns,
        coalesce("at_2", "at_1", select_level(0).scalar()).alias("predicted_page_id"),
    )


def train_and_test(actions: DataFrame, first_test_day: str, output: str) -> DataFrame:
    """Train on transitions before ``first_test_day``, and count correct predictions per context on the rest.

    Saves the model table used by `predict` to ``<output>/model``, and the total hit count to ``<output>/quality``.
    """
    transitions = materialize(count_context_transitions(actions, first_test_day))
    model = replace_table(learn(transitions.filter(~col("is_test"))), f"{output}/model")
    hits = when(
        col("next_page_id") == col("predicted_page_id"), col("jumps")
    ).otherwise(0)
    metrics = materialize(
        predict(transitions.filter("is_test"), model)
        .groupBy(*CONTEXT, "predicted_page_id")
        .agg(F.sum("jumps").alias("jump_count"), F.sum(hits).alias("hit_count"))
        .select(*CONTEXT, "jump_count", "predicted_page_id", "hit_count")
    )
    report_quality(
        metrics.agg(
            F.sum("jump_count").alias("jumps"), F.sum("hit_count").alias("hits")
        ),
        output,
    )
    return metrics
