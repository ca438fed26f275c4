"""Product clicks by area and city. Cities with a missing area or name are grouped under null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from shoptrail.analytics.products import product_clicks
from shoptrail.functions.formats import format_percent, safe_divide
from shoptrail.operators.joins import skew_join
from shoptrail.operators.ranking import rank_by_count, top_k_with_ties

# Chinese for "other". Labels the combined share of the remaining cities in a remark.
OTHER_LABEL = "其他"


def join_clicks_to_cities(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Enrich product clicks with ``area`` and ``city_name``, dropping clicks from unknown cities."""
    enriched_clicks = skew_join(product_clicks(actions), cities, "city_id")
    return enriched_clicks.select(
        "area", "city_id", "city_name", "product_id", "user_id"
    )


def count_product_clicks(clicks: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``click_count`` for city-enriched clicks, grouped by ``group_cols``."""
    return clicks.groupBy(*group_cols).agg(count("*").alias("click_count"))


def compute_city_breakdown(
    clicks: DataFrame, group_cols: Sequence[str], num_top_cities: int = 2
) -> DataFrame:
    """Compute each group's click count, number of named cities and ``main_cities`` array for `format_city_remark`.

    Cities with the same name count as one.
    """
    has_name = col("city_name").isNotNull()
    rank_window = Window.partitionBy(*group_cols).orderBy(
        has_name.desc(), desc("click_count"), "city_name"
    )
    top_city = when(
        has_name & (col("place") <= num_top_cities),
        struct("place", "city_name", "click_count"),
    )
    return (
        count_product_clicks(clicks, [*group_cols, "city_name"])
        .withColumn("place", row_number().over(rank_window))
        .groupBy(*group_cols)
        .agg(
            F.sum("click_count").alias("click_count"),
            count("city_name").alias("city_count"),
            sort_array(collect_list(top_city)).alias("main_cities"),
        )
    )


def format_city_remark(other_label: str = OTHER_LABEL) -> Column:
    """Format a `compute_city_breakdown` row as text, e.g. ``Ash:50.00%, Birch:33.33%, 其他:16.67%``.

    The remainder is computed from integer click counts because subtracting shares could produce ``-0.00%``.
    """

    def format_share(label: Column, clicks: Column) -> Column:
        return concat(
            label, lit(":"), format_percent(safe_divide(clicks, "click_count"))
        )

    other_clicks = aggregate(
        "main_cities", col("click_count"), lambda acc, city: acc - city.click_count
    )
    top_city_shares = transform(
        "main_cities", lambda city: format_share(city.city_name, city.click_count)
    )
    return concat_ws(
        ", ", top_city_shares, format_share(lit(other_label), other_clicks)
    )


def get_top_products(actions: DataFrame, cities: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` products by clicks in each area, including ties, with their city remarks."""
    products = compute_city_breakdown(
        join_clicks_to_cities(actions, cities), ["area", "product_id"]
    )
    top_products = top_k_with_ties(products, k, [desc("click_count")], ["area"])
    return top_products.select(
        "area",
        "product_id",
        "click_count",
        format_city_remark().alias("remark"),
        "ranks",
    )


def build_product_remarks(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Build a city remark for each clicked product across all areas."""
    products = compute_city_breakdown(
        join_clicks_to_cities(actions, cities), ["product_id"]
    )
    return products.select(
        "product_id", "click_count", "city_count", format_city_remark().alias("remark")
    )


def rank_products(click_counts: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products by clicks within each area, adding product details and their share of the area's clicks."""
    return (
        rank_by_count(click_counts, "click_count", ["area"])
        .join(products, "product_id", "left")
        .withColumn("area_share", safe_divide("click_count", "group_total"))
        .select(
            "area",
            "product_id",
            "product_name",
            "extend_info",
            "click_count",
            "area_share",
            "ranks",
        )
    )


def build_click_rollup(
    actions: DataFrame, cities: DataFrame, products: DataFrame
) -> DataFrame:
    """Roll up click, user and product counts by area, city and seller type, with subtotals at ``depth`` 0 to 3.

    Users and products are deduplicated at the finest grain before being replicated to the coarser levels.
    """
    dimensions = ["area", "city_name", "extend_info"]
    seller_types = products.select("product_id", "extend_info")
    clicks = skew_join(
        join_clicks_to_cities(actions, cities), seller_types, "product_id", "left"
    )
    base_counts = (
        clicks.unpivot(dimensions, ["user_id", "product_id"], "role", "id")
        .groupBy(*dimensions, "role", "id")
        .count()
    )
    depth = col("depth")
    is_user = col("role") == "user_id"
    return (
        base_counts.withColumn("depth", explode(sequence(lit(0), lit(len(dimensions)))))
        .withColumns(
            {
                dimension: when(depth > index, col(dimension))
                for index, dimension in enumerate(dimensions)
            }
        )
        .groupBy("depth", *dimensions, "role", "id")
        .agg(F.sum("count").alias("clicks"))
        .groupBy("depth", *dimensions)
        .agg(
            F.sum(when(is_user, col("clicks"))).alias("click_count"),
            count_if(is_user).alias("user_count"),
            count_if(~is_user).alias("product_count"),
        )
    )
