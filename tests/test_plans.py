"""Tests for the physical plan properties that determine whether the analyses scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when

from shoptrail.analytics import (
    ads,
    areas,
    estimates,
    orders,
    pages,
    search,
    sessions,
    tasks,
    users,
)
from shoptrail.analytics.cohort import select_cohort
from shoptrail.condition import Condition
from shoptrail.operators.joins import lookup_join, skew_join
from shoptrail.operators.ordered import running_total, with_neighbours
from shoptrail.queries.settings import STANDARD_CONDITION
from shoptrail.sources.tables import ParquetTables

CONDITION = Condition.from_json(STANDARD_CONDITION)
TASKS = {"standard": CONDITION, "everyone": Condition(hops=CONDITION.hops)}

# Each analysis and its expected number of action log scans.
ANALYSES = {
    "flow conversion": (
        lambda t: pages.compute_flow_conversion(
            select_standard_cohort(t), CONDITION.hops
        ),
        1,
    ),
    "flows of all tasks": (
        lambda t: tasks.flow_conversions(t.actions, t.users, TASKS),
        1,
    ),
    "categories of all tasks": (
        lambda t: tasks.category_leaders(t.actions, t.users, TASKS),
        1,
    ),
    "top paths": (lambda t: pages.get_top_paths(t.actions), 1),
    "engagement": (lambda t: pages.compute_page_engagement(t.actions), 1),
    "funnel": (lambda t: pages.compute_funnel(t.actions, [1, 2, 3]), 1),
    "top products": (lambda t: areas.get_top_products(t.actions, t.cities), 1),
    "rollup": (lambda t: areas.build_click_rollup(t.actions, t.cities, t.products), 1),
    "session summary": (lambda t: sessions.summarise_sessions(t.actions), 1),
    "profiles": (lambda t: users.build_activity_profiles(t.actions, t.users), 1),
    "category overlap": (lambda t: estimates.estimate_category_overlap(t.actions), 1),
    "ad attribution": (
        lambda t: ads.attribute_orders_to_last_click(t.ad_clicks, t.actions),
        1,
    ),
    "search attribution": (lambda t: search.attribute_clicks_to_searches(t.actions), 2),
    "payments": (lambda t: orders.match_payments(t.actions), 2),
}


@pytest.fixture(scope="module")
def cluster_like(spark):
    """Return a session with auto-broadcast and partition coalescing disabled, and very low skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture
def tables(cluster_like, odd_shop):
    return ParquetTables(cluster_like, odd_shop)


@pytest.fixture
def skewed(cluster_like):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1_000 + 1)
    return cluster_like.range(60_000, numPartitions=8).select(
        key.alias("key"), "id", lit(1).alias("weight")
    )


def select_standard_cohort(tables):
    return select_cohort(tables.actions, tables.users, CONDITION)


def max_task_share(df):
    rows_per_partition = Counter(df.select(spark_partition_id()).collect())
    return max(rows_per_partition.values()) / rows_per_partition.total()


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("name", ANALYSES)
def test_plan_has_expected_scans_and_no_python_udf_cross_join_or_broadcast(
    tables, name
):
    analysis, expected_scans = ANALYSES[name]
    plan = get_final_plan(analysis(tables))
    assert (
        len(re.findall(r"FileScan parquet .*user_visit_action", plan)) == expected_scans
    )
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|BroadcastExchange", plan)


def test_top_k_per_group_applies_limit_before_shuffle(tables):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_final_plan(areas.get_top_products(tables.actions, tables.cities)),
    )
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_final_plan(search.get_top_keywords(tables.actions, tables.cities)),
    )


def test_lookup_join_between_aggregations_splits_skewed_partition(skewed):
    joined_df = lookup_join(skewed, skewed.groupBy("key").count(), "key")
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg(F.max(col("id") / col("count")))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_distributes_duplicate_rows_across_tasks(cluster_like, how):
    row_id = col("id")
    key = (
        when(row_id % 4 == 0, 0)
        .when(row_id % 4 == 1, when(row_id % 8 == 1, -1))
        .otherwise(row_id)
    )
    left_df = cluster_like.range(40_000, numPartitions=64).select(key.alias("key"))
    right_df = cluster_like.range(20_000).select(
        row_id.alias("key"), (row_id * 2).alias("value")
    )

    joined_df = skew_join(left_df, right_df, "key", how)
    baseline_df = left_df.join(right_df, "key", how)

    assert Counter(joined_df.collect()) == Counter(baseline_df.collect())
    # For every join type, a single key accounts for at least 25% of the output rows.
    assert max_task_share(baseline_df) >= 0.25
    assert max_task_share(joined_df) < 0.22


def test_skew_join_broadcasts_full_table_only_within_threshold(spark):
    left_df = spark.range(1_000).hint("shuffle_merge")
    assert "BroadcastHashJoin" in get_final_plan(
        skew_join(left_df, spark.range(1_000), "id")
    )
    assert "BroadcastHashJoin" not in get_final_plan(
        skew_join(left_df, spark.range(2_000_000), "id")
    )


def test_ordered_operators_distribute_hot_key_across_tasks(skewed):
    bucket = floor(col("id") / 100)
    for result_df in (
        with_neighbours(
            skewed.repartition("key"), ["key"], ["id"], bucket, ["id"], after=1
        ),
        running_total(
            skewed.repartition("key"), ["key"], ["id"], bucket, col("weight"), "total"
        ),
    ):
        pdf = result_df.withColumn("task", spark_partition_id()).toArrow().to_pandas()
        assert pdf[pdf.key == 0].task.value_counts(normalize=True).max() < 0.2
