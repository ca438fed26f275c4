"""Compare each user's most popular unclicked products with a brute-force reference, and check shuffle volume."""

import random

from shoptrail.models.recommendations import get_popular_unseen_products
from shoptrail.session import temporary_defaults
from tests.support import assert_same_rows, make_df, work_done

HISTORIES = "user_id long, product_id long, clicks long"
MEMBERS = "product_id long, users long, family long"


def test_finds_unseen_products_for_any_history_length(spark):
    families = {0: range(9_000), 1: range(9_000, 9_004)}
    seen_by_user = {
        1: set(range(9_004)) - {7, 4_095, 8_999, 9_001},
        2: set(range(9_004)),
        3: {8_500, 9_003},
        4: set(range(4_095)) | {8_600},
        5: set(random.Random(0).sample(range(9_004), 8_990)),
    }
    members = [
        (product, 10_000 - product // 2, family)
        for family in families
        for product in families[family]
    ]
    histories = [
        (user, product, 2) for user in seen_by_user for product in seen_by_user[user]
    ]
    expected = [
        (user, product, rank, 2 * len(seen_products.intersection(products)))
        for user, seen_products in seen_by_user.items()
        for products in families.values()
        if seen_products.intersection(products)
        for rank, product in enumerate(
            [product for product in products if product not in seen_products][:5], 1
        )
    ]
    result_df = get_popular_unseen_products(
        make_df(spark, histories, HISTORIES), make_df(spark, members, MEMBERS), 5
    )
    assert_same_rows(
        result_df.select("user_id", "product_id", "ranks", "family_clicks"), expected
    )


def test_recommendations_are_shuffled_only_once(spark):
    histories_df = make_df(
        spark, [(user, user % 100, 1) for user in range(300)], HISTORIES
    )
    members_df = make_df(spark, [(product, 3, 0) for product in range(100)], MEMBERS)
    with temporary_defaults(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), work_done(spark) as metrics:
        recommendations = get_popular_unseen_products(
            histories_df, members_df, 30
        ).collect()
    assert len(recommendations) == 9_000 and metrics["shuffled"] < 1.5 * len(
        recommendations
    )
