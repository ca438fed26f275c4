"""Recommend products that a user has not clicked yet.

Products are clustered into families by co-clicks within sessions. A product's score for a user is its popularity (share
of all users) plus its proportional share of the user's clicks in its family. The ranking within a family is the same
for every user, so the top k is exact over all histories and products, at a cost proportional to the history size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    flatten,
    floor,
    lag,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from shoptrail.analytics.products import PRIOR_CO_CLICKS, co_click_pulls, product_clicks
from shoptrail.functions.formats import safe_divide
from shoptrail.models.evaluation import report_quality
from shoptrail.operators.graphs import detect_communities
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import number_rows, top_k
from shoptrail.sinks.parquet import ReportFolder
from shoptrail.workspace import freeing_scratch, materialize, run_concurrently

_USER_PRODUCT_KEY = ["user_id", "product_id"]
_RANKS_PER_LIST = 4_096


def count_user_product_clicks(actions: DataFrame) -> DataFrame:
    """Count ``clicks`` per user and product."""
    return (
        product_clicks(actions)
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(count("*").alias("clicks"))
    )


def cluster_products(
    actions: DataFrame, max_distance: int = 2, passes: int = 4
) -> DataFrame:
    """Assign each co-clicked product a ``family``, with its ``cohesion``: the share of co-clicks within the family."""
    edges = materialize(co_click_pulls(actions, max_distance))
    families = detect_communities(
        edges.select("source", "target", col("pull").alias("weight")), passes
    )
    labelled_edges = lookup_join(edges, families.toDF("source", "family"), "source")
    labelled_edges = lookup_join(
        labelled_edges, families.toDF("target", "met"), "target"
    )
    internal_weight = F.sum(
        when(col("family") == col("met"), col("weight")).otherwise(0)
    )
    cohesion = labelled_edges.groupBy("family").agg(
        (internal_weight / (F.sum("weight") + PRIOR_CO_CLICKS)).alias("cohesion")
    )
    return lookup_join(families.toDF("product_id", "family"), cohesion, "family")


def get_popular_unseen_products(
    user_clicks: DataFrame, products: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` unclicked ``products`` by ``users``, for each user and ``family`` they clicked in.

    Adds the user's ``family_clicks`` and the total ``family_users``. Unseen products are found as the first gaps in
    the popularity ranks of the user's clicked products, so only ``k`` ranks per user and family are exploded into rows.
    """
    ranked = materialize(
        number_rows(products, ["family", desc("users"), "product_id"], "place")
    )
    family_stats = ranked.groupBy("family").agg(
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        F.sum("users").alias("family_users"),
    )
    seen_ranks = (
        lookup_join(
            user_clicks, ranked.select("product_id", "family", "place"), "product_id"
        )
        .groupBy(
            "user_id", "family", floor(col("place") / _RANKS_PER_LIST).alias("list_no")
        )
        .agg(F.sum("clicks").alias("clicks"), collect_list("place").alias("seen"))
    )
    # Each list covers the ranks after the previous list's maximum. The last list also covers the rest of the family.
    list_window = Window.partitionBy("user_id", "family").orderBy("list_no")
    max_seen_rank = array_max("seen")
    start = coalesce(lag(max_seen_rank).over(list_window) + 1, "first")
    end = when(lead("list_no").over(list_window).isNull(), col("last")).otherwise(
        max_seen_rank
    )
    candidates = sequence("start", least("end", col("start") + size("seen") + k - 1))
    unseen_ranks = (
        lookup_join(seen_ranks, family_stats, "family")
        .withColumns({"start": start, "end": end})
        .withColumn("gaps", F.slice(array_except(candidates, "seen"), 1, k))
        .groupBy("user_id", "family", "family_users")
        .agg(
            F.sum("clicks").alias("family_clicks"),
            sort_array(flatten(collect_list("gaps"))).alias("gaps"),
        )
        .select(
            "user_id",
            "family_clicks",
            "family_users",
            posexplode(F.slice("gaps", 1, k)).alias("ranks", "place"),
        )
    )
    return lookup_join(unseen_ranks, ranked, "place").withColumn(
        "ranks", col("ranks").cast("long") + 1
    )


def recommend(
    related: DataFrame,
    popular: DataFrame,
    total_users: Column,
    k: int,
    family_weight: float,
) -> DataFrame:
    """Return each user's top ``k`` products from the per-family and global `get_popular_unseen_products` results."""
    popularity = safe_divide("users", total_users)
    affinity = (
        col("family_clicks") * col("cohesion") * safe_divide("users", "family_users")
    )
    scored = related.select(
        *_USER_PRODUCT_KEY, (popularity + family_weight * affinity).alias("score")
    )
    sort_order = [desc("score"), "product_id"]
    candidates = (
        top_k(scored, k, sort_order, ["user_id"])
        .drop("ranks")
        .union(popular.select(*_USER_PRODUCT_KEY, popularity))
    )
    max_scores = candidates.groupBy(*_USER_PRODUCT_KEY).agg(
        F.max("score").alias("score")
    )
    return top_k(max_scores, k, sort_order, ["user_id"]).select(
        "user_id", "ranks", "product_id"
    )


@freeing_scratch()
def train_and_publish(
    actions: DataFrame,
    first_test_day: str,
    output: str,
    k: int = 10,
    passes: int = 4,
    family_weight: float = 0.5,
) -> DataFrame:
    """Train on clicks before ``first_test_day`` and overwrite ``<output>/recommendations``.

    Writes the number of test-period hits to ``<output>/quality``, along with the hits of a popularity baseline.
    """
    spark = actions.sparkSession
    train_actions = actions.filter(col("action_date") < first_test_day)
    test_clicks = (
        product_clicks(actions.filter(col("action_date") >= first_test_day))
        .select(*_USER_PRODUCT_KEY)
        .distinct()
    )
    user_clicks = materialize(count_user_product_clicks(train_actions))
    user_counts = user_clicks.groupBy("product_id").agg(count("*").alias("users"))

    def generate_candidates(products: DataFrame) -> DataFrame:
        return materialize(get_popular_unseen_products(user_clicks, products, k))

    related, popular = run_concurrently(
        spark,
        lambda: generate_candidates(
            user_counts.join(
                cluster_products(train_actions, passes=passes), "product_id"
            )
        ),
        lambda: generate_candidates(user_counts.withColumn("family", lit(0))),
    )
    total_users = user_clicks.agg(count_distinct("user_id")).scalar()
    recommendations = recommend(related, popular, total_users, k, family_weight)
    published = ReportFolder(spark, output).refresh("recommendations", recommendations)

    def count_hits(predictions: DataFrame) -> Column:
        return (
            predictions.join(test_clicks, _USER_PRODUCT_KEY, "left_semi")
            .agg(count("*"))
            .scalar()
        )

    report_quality(
        spark.range(1).select(
            count_hits(published).alias("hits"),
            count_hits(popular).alias("popularity_hits"),
        ),
        output,
    )
    return published
