"""Queries for products, product clicks by area, and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import areas, orders, products
from shoptrail.plans.warehouse import register_area_views
from shoptrail.queries import shared_sql as sql
from shoptrail.sources.tables import ParquetTables

_BASKETS = """baskets AS MATERIALIZED (
    SELECT row_number() OVER () AS basket, items FROM (
        SELECT list_distinct([x FOR x IN string_split(order_product_ids, ',') IF x <> '']) AS items
        FROM user_visit_action
    ) WHERE len(items) > 0
), basket_items AS (
    SELECT basket, unnest(items) AS item FROM baskets
)"""


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click, order and payment counts and conversion rates for every product in the catalog."""
    tables = ParquetTables(spark, data_dir)
    return products.conversion(tables.actions, tables.products)


PRODUCT_CONVERSION_SQL = """
WITH mentions AS (
    SELECT 'click' AS kind, click_product_id::VARCHAR AS item FROM user_visit_action WHERE click_product_id <> -1
    UNION ALL SELECT 'order', unnest(string_split(order_product_ids, ',')) FROM user_visit_action
    UNION ALL SELECT 'pay', unnest(string_split(pay_product_ids, ',')) FROM user_visit_action
)
SELECT product_id, product_name, count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count,
    order_count / nullif(click_count, 0) AS order_rate, pay_count / nullif(order_count, 0) AS pay_rate
FROM product_info LEFT JOIN mentions ON item = product_id::VARCHAR GROUP BY product_id, product_name"""


def product_city_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clicked product with the click shares of its top two cities."""
    tables = ParquetTables(spark, data_dir)
    return areas.build_product_remarks(tables.actions, tables.cities)


PRODUCT_CITY_REMARKS_SQL = f"""
WITH {sql.LOCATED_CLICKS}, breakdown AS (
    SELECT product_id, sum(n)::BIGINT AS click_count, count(city_name) AS city_count,
        (list({{'city': city_name, 'n': n}} ORDER BY n DESC, city_name) FILTER (city_name IS NOT NULL))[:2] AS main
    FROM (SELECT product_id, city_name, count(*) AS n FROM located GROUP BY ALL) GROUP BY product_id
)
SELECT product_id, click_count, city_count, array_to_string([
    printf('%s:%.2f%%', part.city, (part.n::DOUBLE / click_count) * 100)
    FOR part IN list_append(main, {{'city': '其他', 'n': click_count - coalesce(list_sum([m.n FOR m IN main]), 0)}})
], ', ') AS remark FROM breakdown"""


def area_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the area views for Spark SQL and query them for the full product ranking."""
    register_area_views(ParquetTables(spark, data_dir))
    return spark.sql("SELECT * FROM area_product_ranks")


AREA_PRODUCT_RANKING_SQL = f"""
WITH {sql.LOCATED_CLICKS}
SELECT area, product_id, product_name, extend_info, count(*) AS click_count,
    click_count / sum(click_count) OVER (PARTITION BY area) AS area_share,
    rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS ranks
FROM located LEFT JOIN product_info USING (product_id) GROUP BY area, product_id, product_name, extend_info"""


def area_city_click_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, distinct users and distinct products by area, city and seller type, with rollup subtotals."""
    tables = ParquetTables(spark, data_dir)
    return areas.build_click_rollup(tables.actions, tables.cities, tables.products)


AREA_CITY_CLICK_ROLLUP_SQL = f"""
WITH {sql.LOCATED_CLICKS}
SELECT (3 - bit_count(grouping(area, city_name, extend_info)))::INTEGER AS depth, area, city_name, extend_info,
    count(*) AS click_count, count(DISTINCT user_id) AS user_count, count(DISTINCT product_id) AS product_count
FROM located LEFT JOIN product_info USING (product_id)
GROUP BY ROLLUP (area, city_name, extend_info) HAVING click_count > 0"""


def product_click_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by their centrality in the click transition graph."""
    return products.click_rank(ParquetTables(spark, data_dir).actions)


def approx_similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar product pairs by the Jaccard similarity of the sets of users who clicked them."""
    return products.similar_products(ParquetTables(spark, data_dir).actions)


APPROX_SIMILAR_PRODUCTS_SQL = """
WITH audiences AS (
    SELECT click_product_id AS product, user_id, count(*) OVER (PARTITION BY click_product_id) AS size
    FROM user_visit_action WHERE click_product_id <> -1 GROUP BY click_product_id, user_id QUALIFY size >= 5
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS shared_users,
    shared_users / (a.size + b.size - shared_users) AS similarity
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.product < b.product
GROUP BY a.product, b.product, a.size, b.size HAVING similarity >= 0.5"""


def explode_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the category and product ID lists of orders and payments into one row per item."""
    return orders.explode_line_items(ParquetTables(spark, data_dir).actions)


EXPLODE_ID_LISTS_SQL = """
WITH lists AS (
    SELECT user_id, session_id, action_time, list_name, [x FOR x IN string_split(ids, ',') IF x <> ''] AS items
    FROM user_visit_action
    UNPIVOT (ids FOR list_name IN (order_category_ids, order_product_ids, pay_category_ids, pay_product_ids))
)
SELECT *, CASE WHEN regexp_full_match(item_text, '[0-9]{1,18}') THEN item_text::BIGINT END AS item_id
FROM (SELECT * EXCLUDE (items), generate_subscripts(items, 1) AS item_no, unnest(items) AS item_text FROM lists)"""


def order_payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its payment time, which is null if it was not paid within 30 minutes."""
    return orders.match_payments(ParquetTables(spark, data_dir).actions)


ORDER_PAYMENT_MATCHING_SQL = f"""
WITH {sql.TYPED_ACTIONS}, lists AS (
    SELECT *, list_sort(list_distinct([x FOR x IN string_split(order_product_ids, ',') IF x <> ''])) AS ordered,
        list_sort(list_distinct([x FOR x IN string_split(pay_product_ids, ',') IF x <> ''])) AS paid
    FROM typed WHERE t IS NOT NULL
)
SELECT o.user_id, o.action_time AS order_time, o.order_product_ids, min(p.action_time) AS pay_time,
    min(epoch(p.t) - epoch(o.t))::BIGINT AS wait_s
FROM lists o LEFT JOIN lists p
    ON p.user_id = o.user_id AND p.paid = o.ordered AND p.t BETWEEN o.t AND o.t + INTERVAL 1800 SECOND
WHERE len(o.ordered) > 0 GROUP BY ALL"""


def unpaid_order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of unpaid orders per product."""
    return orders.count_unpaid_orders_by_product(ParquetTables(spark, data_dir).actions)


UNPAID_ORDER_PRODUCTS_SQL = f"""
WITH items AS (
    SELECT unnest(list_distinct(string_split(order_product_ids, ','))) AS product_id, pay_time
    FROM ({ORDER_PAYMENT_MATCHING_SQL})
)
SELECT product_id, count(*) AS order_count, count(*) - count(pay_time) AS unpaid_count,
    unpaid_count / order_count AS unpaid_share
FROM items WHERE product_id <> '' GROUP BY product_id"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return itemsets of two to five products that appear in at least five orders."""
    return orders.find_frequent_itemsets(ParquetTables(spark, data_dir).actions)


FREQUENT_PRODUCT_SETS_SQL = f"""
WITH RECURSIVE {_BASKETS}, held AS (
    SELECT basket, item AS product_ids, item AS greatest_item, 1::BIGINT AS set_size FROM basket_items
    UNION ALL
    SELECT basket, product_ids || ',' || item AS larger, item, set_size + 1 FROM held JOIN basket_items USING (basket)
    WHERE set_size < 5 AND item > greatest_item QUALIFY count(*) OVER (PARTITION BY larger) >= 5
)
SELECT product_ids, set_size, count(*) AS basket_count, count(*) / (SELECT count(*) FROM baskets) AS support
FROM held WHERE set_size > 1 GROUP BY product_ids, set_size"""


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased products for each product."""
    return orders.get_co_purchased_products(ParquetTables(spark, data_dir).actions)


PRODUCTS_ORDERED_TOGETHER_SQL = f"""
WITH {_BASKETS}, counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS n FROM basket_items)
SELECT a.item AS product_id, b.item AS partner_id, count(*) AS pair_count, pair_count / a.n AS confidence,
    confidence / (b.n / (SELECT count(*) FROM baskets)) AS lift,
    row_number() OVER (PARTITION BY a.item ORDER BY pair_count DESC, b.item) AS ranks
FROM counted a JOIN counted b ON a.basket = b.basket AND a.item <> b.item
GROUP BY a.item, b.item, a.n, b.n HAVING pair_count >= 2 QUALIFY ranks <= 5"""


def purchase_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-session purchase journey (first click, order, payment) per user and product."""
    return orders.build_purchase_journeys(ParquetTables(spark, data_dir).actions)


PURCHASE_JOURNEYS_SQL = f"""
WITH {sql.TYPED_ACTIONS}, timed AS (SELECT * FROM typed WHERE t IS NOT NULL), clicks AS (
    SELECT user_id, click_product_id AS product_id, product_id::VARCHAR AS item, action_time, session_id
    FROM timed WHERE click_product_id <> -1
), journeys AS (
    SELECT c.user_id, product_id, click_time, order_time, pay_time
    FROM (SELECT user_id, product_id, item, min(action_time) AS click_time FROM clicks GROUP BY ALL) c
    ASOF LEFT JOIN (
        SELECT user_id, unnest(string_split(order_product_ids, ',')) AS item, action_time AS order_time FROM timed
    ) o ON c.user_id = o.user_id AND c.item = o.item AND click_time <= order_time
    ASOF LEFT JOIN (
        SELECT user_id, unnest(string_split(pay_product_ids, ',')) AS item, action_time AS pay_time FROM timed
    ) p ON c.user_id = p.user_id AND c.item = p.item AND order_time <= pay_time
)
SELECT user_id, product_id, click_time, order_time, pay_time, count(*) AS click_count,
    count(DISTINCT session_id) AS session_count
FROM journeys JOIN clicks USING (user_id, product_id)
WHERE order_time IS NULL OR action_time <= order_time GROUP BY ALL"""
