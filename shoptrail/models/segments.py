"""Segment users by the categories they click."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    from_json,
    lit,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from shoptrail.functions.actions import is_category_click
from shoptrail.functions.formats import safe_divide
from shoptrail.operators.joins import skew_join
from shoptrail.operators.ranking import number_rows
from shoptrail.sinks.parquet import replace_table
from shoptrail.workspace import freeing_scratch, materialize


@freeing_scratch()
def interest_segments(
    actions: DataFrame, output: str, segments: int = 8, min_clicks: int = 5
) -> DataFrame:
    """Assign a ``segment`` to each user with at least ``min_clicks``, using k-means on per-category click shares.

    Writes the assignments to ``<output>/users``, and each segment's size and mean share per category
    to ``<output>/profiles``.
    """
    clicks = actions.filter(is_category_click()).withColumnRenamed(
        "click_category_id", "category_id"
    )
    click_counts = materialize(
        clicks.groupBy("user_id", "category_id").agg(count("*").alias("clicks"))
    )
    profiles = materialize(
        _build_user_profiles(click_counts).filter(col("click_count") >= min_clicks)
    )
    if profiles.isEmpty():
        assignments = profiles.withColumn("segment", lit(0))
    else:
        # The row solver works even when there are fewer distinct profiles than segments.
        kmeans = KMeans(
            k=segments,
            seed=1,
            maxIter=20,
            tol=1e-3,
            solver="row",
            predictionCol="segment",
        )
        assignments = kmeans.fit(profiles).transform(profiles)
    users = replace_table(
        assignments.select("user_id", "click_count", "segment"), f"{output}/users"
    )
    replace_table(_compute_centroids(click_counts, users), f"{output}/profiles")
    return users


def _build_user_profiles(click_counts: DataFrame) -> DataFrame:
    """Return each user's ``click_count`` and ``features``, a sparse vector of click shares indexed by category."""
    category_index = materialize(
        number_rows(
            click_counts.select("category_id").distinct(), ["category_id"], "axis"
        )
    )
    entries = sort_array(
        collect_list(struct((col("axis") - 1).alias("axis"), "clicks"))
    )
    users = skew_join(click_counts, category_index, "category_id").groupBy("user_id")
    users = users.agg(F.sum("clicks").alias("click_count"), entries.alias("entries"))
    vector_struct = struct(
        lit(0).alias("type"),
        lit(category_index.count()).alias("size"),
        col("entries.axis").alias("indices"),
        transform(
            "entries.clicks", lambda clicks: safe_divide(clicks, "click_count")
        ).alias("values"),
    )
    # Spark has no built-in function to create a sparse vector, but it can parse one from JSON.
    parsed = from_json(
        to_json(struct(vector_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )
    return users.select("user_id", "click_count", parsed.vector.alias("features"))


def _compute_centroids(click_counts: DataFrame, users: DataFrame) -> DataFrame:
    segment_sizes = users.groupBy("segment").agg(count("*").alias("user_count"))
    return (
        click_counts.join(users, "user_id")
        .groupBy("segment", "category_id")
        .agg(F.sum(safe_divide("clicks", "click_count")).alias("shares"))
        .join(segment_sizes, "segment")
        .select(
            "segment",
            "user_count",
            "category_id",
            safe_divide("shares", "user_count").alias("mean_share"),
        )
    )
