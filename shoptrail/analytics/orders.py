"""Order analytics: line items, payment matching and market basket analysis."""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    map_from_arrays,
    posexplode,
    size,
    split,
    when,
)

from shoptrail.analytics.sessions import get_timestamped_actions
from shoptrail.functions.actions import ID_LIST_COLUMNS, is_product_click
from shoptrail.functions.formats import safe_divide
from shoptrail.functions.lists import to_sorted_set, split_ids, parse_numeric_id
from shoptrail.functions.times import HOUR_S, period_index, format_timestamp
from shoptrail.operators.itemsets import frequent_itemsets
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ordered import with_latest_event
from shoptrail.operators.ranking import top_k
from shoptrail.workspace import materialize

PAYMENT_TIMEOUT_S = 1_800


def get_timestamped_orders(actions: DataFrame) -> DataFrame:
    """Return order actions with a valid timestamp, adding the epoch ``second``. Supports batch and streaming input."""
    return get_timestamped_actions(actions.filter(col("order_product_ids").isNotNull()))


def explode_line_items(actions: DataFrame) -> DataFrame:
    """Explode the four ID lists into one row per element. The lists are not aligned, so they are never zipped."""
    actions_with_ids = actions.filter(
        reduce(Column.__or__, [col(name).isNotNull() for name in ID_LIST_COLUMNS])
    )
    context_cols = ["user_id", "session_id", "action_time"]
    return (
        actions_with_ids.unpivot(
            context_cols, list(ID_LIST_COLUMNS), "list_name", "ids"
        )
        .select(
            *context_cols,
            "list_name",
            posexplode(split_ids("ids")).alias("item_no", "item_text"),
        )
        .withColumn("item_no", (col("item_no") + 1).cast("long"))
        .withColumn("item_id", parse_numeric_id(col("item_text")))
    )


def match_payments(
    actions: DataFrame, max_wait_s: int = PAYMENT_TIMEOUT_S
) -> DataFrame:
    """Match each distinct order to the user's first payment for the same products within ``max_wait_s``."""
    # Negate the timestamp so that a backward as-of join finds the next payment.
    negated_time = (-col("second")).alias("countdown")

    def extract_baskets(ids_col: str, *extra_cols: str) -> DataFrame:
        df = get_timestamped_actions(actions.filter(col(ids_col).rlike("[^,]")))
        return df.select(
            "user_id",
            array_join(to_sorted_set(ids_col), ",").alias("basket"),
            negated_time,
            *extra_cols,
        ).distinct()

    orders = extract_baskets("order_product_ids", "order_product_ids")
    payments = extract_baskets("pay_product_ids")
    hour_bucket = period_index(col("countdown"), HOUR_S)
    wait_s = col("countdown") - col("event.countdown")
    return with_latest_event(
        orders, payments, ["user_id", "basket"], "countdown", hour_bucket
    ).select(
        "user_id",
        format_timestamp(-col("countdown")).alias("order_time"),
        "order_product_ids",
        when(wait_s <= max_wait_s, format_timestamp(-col("event.countdown"))).alias(
            "pay_time"
        ),
        when(wait_s <= max_wait_s, wait_s).alias("wait_s"),
    )


def count_unpaid_orders_by_product(
    actions: DataFrame, max_wait_s: int = PAYMENT_TIMEOUT_S
) -> DataFrame:
    """For each ordered product, count the orders containing it that were not paid within ``max_wait_s``."""
    return (
        match_payments(actions, max_wait_s)
        .withColumn("product_id", explode(to_sorted_set("order_product_ids")))
        .groupBy("product_id")
        .agg(
            count("*").alias("order_count"),
            count_if(col("wait_s").isNull()).alias("unpaid_count"),
        )
        .withColumn("unpaid_share", safe_divide("unpaid_count", "order_count"))
    )


def build_order_baskets(actions: DataFrame) -> DataFrame:
    """Return each distinct non-empty set of ordered products as ``items``, with its order count as ``weight``."""
    return (
        _filter_non_empty_orders(actions)
        .groupBy(to_sorted_set("order_product_ids").alias("items"))
        .agg(count("*").alias("weight"))
    )


def _filter_non_empty_orders(actions: DataFrame) -> DataFrame:
    return actions.filter(col("order_product_ids").rlike("[^,]"))


def _count_baskets(actions: DataFrame) -> Column:
    return _filter_non_empty_orders(actions).agg(count("*")).scalar()


def find_frequent_itemsets(
    actions: DataFrame, min_baskets: int = 5, max_size: int = 5
) -> DataFrame:
    """Find itemsets of two to ``max_size`` products that appear in at least ``min_baskets`` orders."""
    _, *multi_product_itemsets = frequent_itemsets(
        build_order_baskets(actions), min_baskets, max_size
    )
    return reduce(DataFrame.unionByName, multi_product_itemsets).select(
        array_join("items", ",").alias("product_ids"),
        size("items").cast("long").alias("set_size"),
        "basket_count",
        safe_divide("basket_count", _count_baskets(actions)).alias("support"),
    )


def get_co_purchased_products(
    actions: DataFrame, k: int = 5, min_baskets: int = 2
) -> DataFrame:
    """Return the top ``k`` co-purchased products for each product, with confidence and lift.

    Pairs that occur only in duplicates of one basket all have the same count, and ties go to the lowest IDs. Such a
    basket therefore contributes only its first ``k`` + 1 items as candidates for each of its products, regardless of
    its size or frequency.
    """
    baskets = materialize(build_order_baskets(actions))
    _, pairs = frequent_itemsets(baskets, min_baskets, max_size=2, min_different=2)
    candidate_pairs = (
        pairs.union(baskets.filter(col("weight") >= min_baskets))
        .select(
            "basket_count",
            F.slice("items", 1, k + 1).alias("firsts"),
            explode("items").alias("product_id"),
        )
        .withColumn("partner_id", explode(array_remove("firsts", col("product_id"))))
        .groupBy("product_id", "partner_id")
        .agg(F.max("basket_count").alias("pair_count"))
    )
    top_pairs = top_k(
        candidate_pairs, k, [desc("pair_count"), "partner_id"], ["product_id"]
    )
    item_counts = (
        baskets.select("weight", explode("items").alias("item"))
        .groupBy("item")
        .agg(F.sum("weight"))
    )
    for role in ("product", "partner"):
        top_pairs = lookup_join(
            top_pairs, item_counts.toDF(f"{role}_id", f"{role}_baskets"), f"{role}_id"
        )
    confidence = safe_divide("pair_count", "product_baskets")
    return top_pairs.select(
        "product_id",
        "partner_id",
        "pair_count",
        confidence.alias("confidence"),
        safe_divide(
            confidence, safe_divide("partner_baskets", _count_baskets(actions))
        ).alias("lift"),
        "ranks",
    )


def build_purchase_journeys(actions: DataFrame) -> DataFrame:
    """Return the first click time and the subsequent order and payment times for each user and clicked product.

    ``click_count`` and ``session_count`` cover clicks up to the order. Each funnel stage uses an aggregation and a
    lookup join, so a shared account's many visits to one product are never sorted in a single task.
    """
    join_keys = ["user_id", "product"]
    action_time = col("action_time")
    clicked_ids = when(
        is_product_click(), array(col("click_product_id").cast("string"))
    )
    stages = {
        "click": clicked_ids,
        "order": split("order_product_ids", ","),
        "pay": split("pay_product_ids", ","),
    }
    products_by_stage = map_from_arrays(lit(list(stages)), array(*stages.values()))
    events = materialize(
        get_timestamped_actions(actions)
        .select(
            "user_id",
            "session_id",
            action_time,
            explode(products_by_stage).alias("stage", "products"),
        )
        .withColumn("product", explode("products"))
        .groupBy("stage", *join_keys, "session_id", action_time)
        .count()
    )
    clicks = events.filter(col("stage") == "click")
    journeys = materialize(
        clicks.groupBy(*join_keys).agg(F.min(action_time).alias("click_time"))
    )
    for prev_stage, stage in pairwise(stages):
        eligible = lookup_join(
            events.filter(col("stage") == stage), journeys, join_keys
        ).filter(action_time >= col(f"{prev_stage}_time"))
        stage_times = eligible.groupBy(*join_keys).agg(
            F.min(action_time).alias(f"{stage}_time")
        )
        journeys = journeys.join(stage_times, join_keys, "left")
    return (
        lookup_join(clicks, journeys, join_keys)
        .filter(action_time <= coalesce("order_time", action_time))
        .withColumn("product_id", col("product").try_cast("long"))
        .groupBy("user_id", "product_id", "click_time", "order_time", "pay_time")
        .agg(
            F.sum("count").alias("click_count"),
            count_distinct("session_id").alias("session_count"),
        )
    )
