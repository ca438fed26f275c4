"""Validate approximate aggregates against exact counts, and iterative page and product scores against their equations."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, when

from shoptrail.analytics import estimates as sketches
from shoptrail.queries import estimates, pages, products, streams
from shoptrail.queries.shared_sql import AD_CLICKS, TYPED_ACTIONS
from tests.support import assert_same_rows, connect_duckdb


@pytest.fixture(params=["odd rows", "sf0.1"])
def shop(request, odd_shop, data_root):
    return odd_shop if request.param == "odd rows" else str(data_root / request.param)


def run_reference_query(data_dir, sql):
    return (
        connect_duckdb(data_dir)
        .execute(f"WITH {TYPED_ACTIONS}, {AD_CLICKS} {sql}")
        .fetchall()
    )


def test_visitor_estimates_within_five_percent(spark, shop):
    expected = {
        (period, first_day): counts
        for period in ("day", "week", "month")
        for first_day, *counts in run_reference_query(
            shop,
            f"""SELECT strftime(date_trunc('{period}', d), '%Y-%m-%d'), count(*), count(DISTINCT user_id),
            count(DISTINCT session_id) FROM typed WHERE d IS NOT NULL GROUP BY ALL""",
        )
    }
    actual = {
        tuple(row[:2]): list(row[2:])
        for row in estimates.approx_daily_visitors(spark, shop).collect()
    }
    assert actual.keys() == expected.keys()
    for key, counts in expected.items():
        assert actual[key][0] == counts[0]
        assert actual[key] == pytest.approx(counts, rel=0.05)


def test_quantile_rank_error_within_half_percent(spark, shop):
    durations = dict(
        run_reference_query(
            shop,
            """SELECT strftime(since, '%Y-%m-%d'), list(duration ORDER BY duration) FROM (
                SELECT min(t) AS since, epoch(max(t)) - epoch(min(t)) AS duration FROM timed_steps GROUP BY session_id
            ) GROUP BY ALL""",
        )
    )
    actual = estimates.approx_session_quantiles(spark, shop).collect()
    assert {row.start_day: row.session_count for row in actual} == {
        day: len(values) for day, values in durations.items()
    }
    for day, count, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in durations[day]
            assert (
                bisect_left(durations[day], value) <= (probability + 0.005) * count + 1
            )
            assert (
                bisect_right(durations[day], value) >= (probability - 0.005) * count - 1
            )


def assert_dominant_keywords(actual, exact_counts):
    total = sum(exact_counts.values())
    assert {
        keyword for keyword, count in exact_counts.items() if count >= 0.002 * total
    } <= {row.keyword for row in actual}
    for keyword, estimate, search_total in actual:
        assert search_total == total
        assert (
            exact_counts[keyword]
            >= 0.001 * total
            >= abs(estimate - exact_counts[keyword])
        )


def test_frequent_keywords_within_error_bounds(spark, shop):
    exact_counts = dict(
        run_reference_query(
            shop,
            "SELECT keyword, count(*) FROM typed WHERE keyword IS NOT NULL GROUP BY ALL",
        )
    )
    assert_dominant_keywords(
        estimates.approx_frequent_keywords(spark, shop).collect(), exact_counts
    )


def test_frequent_keywords_when_cardinality_exceeds_sketch_size(spark):
    row_id = col("id")
    keyword = (
        when(row_id % 500 == 0, -1)
        .when(row_id % 1_100 == 1, -2)
        .when(row_id % 3 == 0, -3)
        .otherwise(row_id)
    )
    searches_df = spark.range(1_500_000).select(
        keyword.cast("string").alias("search_keyword")
    )
    exact_counts = Counter(searches_df.toArrow()["search_keyword"].to_pylist())
    assert_dominant_keywords(
        sketches.find_frequent_keywords(searches_df).collect(), exact_counts
    )


def test_category_overlap_within_five_percent_of_union_size(spark, shop):
    rows = run_reference_query(
        shop,
        "SELECT click_category_id, list(DISTINCT user_id) FROM typed WHERE kind = 'click' GROUP BY ALL",
    )
    audiences = {category: set(users) for category, users in rows}
    actual = estimates.approx_category_overlap(spark, shop).collect()
    assert sorted(tuple(row[:2]) for row in actual) == list(
        combinations(sorted(audiences), 2)
    )
    for a, b, union_estimate, intersection_estimate in actual:
        union_size = len(audiences[a] | audiences[b])
        intersection_size = len(audiences[a] & audiences[b])
        assert (union_estimate, intersection_estimate) == pytest.approx(
            (union_size, intersection_size), abs=0.05 * union_size
        )


def test_category_overlap_when_cardinality_exceeds_sketch_size(spark):
    click_dfs = [
        spark.range(start, start + 300_000).withColumn("category", lit(start))
        for start in (0, 200_000)
    ]
    actual = sketches.estimate_category_overlap(
        click_dfs[0].union(click_dfs[1]).toDF("user_id", "click_category_id")
    ).first()
    assert (actual.either_estimate, actual.both_estimate) == pytest.approx(
        (500_000, 100_000), abs=25_000
    )


def test_ad_reach_within_five_percent(spark, shop):
    expected_rows = run_reference_query(
        shop,
        "SELECT day, ad_id, count(*), count(DISTINCT user_id) FROM clicks GROUP BY ALL",
    )
    actual = {
        tuple(row[:3]): row.user_estimate
        for row in streams.stream_approx_ad_reach(spark, shop).collect()
    }
    assert actual == pytest.approx(
        {tuple(row[:3]): row[3] for row in expected_rows}, rel=0.05
    )


def test_payment_probabilities_satisfy_absorption_equations(spark, shop):
    transitions = run_reference_query(
        shop,
        """SELECT *, count(*) FROM (
            SELECT page_id, pay_category_ids IS NOT NULL AS pays,
                lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id, pays) FROM steps
        ) GROUP BY ALL""",
    )
    actual = pages.page_payment_probability(spark, shop).collect()
    probabilities = {row.page_id: row.pay_probability for row in actual}
    view_counts, weighted_sums = Counter(), Counter()
    for page, is_payment, next_page, count in transitions:
        view_counts[page] += count
        weighted_sums[page] += count * (
            1 if is_payment else probabilities.get(next_page, 0)
        )
    assert {row.page_id: row.view_count for row in actual} == view_counts
    assert probabilities == pytest.approx(
        {page: weighted_sums[page] / view_counts[page] for page in view_counts},
        abs=1e-12,
    )


def test_click_rank_matches_twenty_page_rank_iterations(spark, odd_shop):
    edges = run_reference_query(
        odd_shop,
        """SELECT click_product_id AS source,
            lead(source) OVER (PARTITION BY session_id ORDER BY action_time, source) AS target
        FROM steps WHERE click_product_id <> -1 QUALIFY source <> target""",
    )
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    nodes = {node for edge in edges for node in edge}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        contributions = Counter()
        for node, score in scores.items():
            for target in adjacency[node] or nodes:
                contributions[target] += score / len(adjacency[node] or nodes)
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    assert_same_rows(products.product_click_rank(spark, odd_shop), scores.items())
