"""Evaluate each model against a simple baseline on held-out data, and test it on edge cases."""

import json
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from shoptrail.models import (
    abuse,
    forecast,
    next_page,
    payment,
    recommendations,
    segments,
)
from shoptrail.queries.settings import FIRST_TEST_DAY, FORECAST_DAY
from shoptrail.queries.shared_sql import AD_CLICKS, SESSION_ORDER, TYPED_ACTIONS
from shoptrail.sources.tables import ParquetTables
from tests.support import (
    make_action,
    assert_same_rows,
    connect_duckdb,
    make_df,
    collect_sorted_rows,
)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def sample(request, spark, data_root):
    return ParquetTables(spark, data_root / request.param)


@pytest.fixture(scope="module")
def odd(spark, odd_shop):
    return ParquetTables(spark, odd_shop)


def run_reference_query(tables, sql):
    return (
        connect_duckdb(tables.folder)
        .execute(f"WITH {TYPED_ACTIONS}, {AD_CLICKS} {sql}")
        .fetchall()
    )


def quality(spark, output_dir):
    return spark.read.parquet(f"{output_dir}/quality").first()


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank().to_numpy()
    labels = np.array(labels)
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


class TestPayment:
    def test_auc_exceeds_threshold(self, spark, sample, store):
        _, labels, scores = zip(
            *payment.train_and_score(
                sample.actions, sample.users, FIRST_TEST_DAY, store
            ).collect()
        )
        assert area_under_curve(scores, labels) > 0.68
        assert quality(spark, store).auc == pytest.approx(
            area_under_curve(scores, labels), abs=1e-3
        )

    def test_labels_edge_case_sessions_and_scores_on_first_minute_only(
        self, spark, odd, store
    ):
        scored_df = payment.train_and_score(
            odd.actions, odd.users, FIRST_TEST_DAY, store
        )
        labels_sql = f"""SELECT session_id, bool_or(pay_category_ids IS NOT NULL AND t > since + INTERVAL 60 SECOND)
            FROM (SELECT *, min(t) OVER (PARTITION BY session_id) AS since FROM timed_steps)
            WHERE since >= '{FIRST_TEST_DAY}' GROUP BY ALL"""
        assert_same_rows(
            scored_df.where("score BETWEEN 0 AND 1").drop("score"),
            run_reference_query(odd, labels_sql),
        )

        payment_after_cutoff = make_action(
            "longer", "2024-01-10 10:01:01", user_id=2, page_id=7, pay_category_ids="1"
        )
        new_actions_df = make_df(
            spark,
            [
                make_action("short", user_id=404),
                make_action("longer", user_id=404),
                payment_after_cutoff,
            ],
            "user_visit_action",
        )
        scores = dict(
            payment.score_sessions(new_actions_df, odd.users, store).collect()
        )
        assert scores["short"] == scores["longer"]


class TestAbuse:
    def test_outperforms_click_count_baseline(self, spark, sample, store):
        _, click_counts, labels, scores = zip(
            *abuse.train_and_score(
                sample.ad_clicks, sample.banned_users, store
            ).collect()
        )
        aucs = area_under_curve(scores, labels), area_under_curve(click_counts, labels)
        assert aucs[0] > aucs[1] + 0.03
        assert (
            quality(spark, store).auc,
            quality(spark, store).click_count_auc,
        ) == pytest.approx(aucs, abs=1e-3)

    def test_user_ban_label_does_not_leak_into_own_score(self, spark, odd, store):
        def compute_scores(banned_users_df):
            return dict(
                abuse.train_and_score(odd.ad_clicks, banned_users_df, store)
                .select("user_id", "score")
                .collect()
            )

        scores_with_ban = compute_scores(odd.banned_users)
        scores_without_ban = compute_scores(odd.banned_users.where("user_id <> '3'"))
        assert scores_with_ban["3"] == pytest.approx(
            scores_without_ban["3"]
        ) and scores_with_ban != pytest.approx(scores_without_ban)
        rescored_df = abuse.score_users(odd.ad_clicks, store).where(
            "score BETWEEN 0 AND 1"
        )
        assert_same_rows(
            rescored_df.drop("score"),
            run_reference_query(
                odd, "SELECT user_id, count(*) FROM clicks GROUP BY ALL"
            ),
        )


class TestNextPage:
    JUMPS = f""", jumps AS (
        SELECT lag(page_id, 2) OVER w AS previous, lag(page_id) OVER w AS page, page_id AS next_page,
            action_time >= '{FIRST_TEST_DAY}' AS is_test
        FROM timed_steps WINDOW w AS ({SESSION_ORDER}) QUALIFY page IS NOT NULL)"""

    def test_outperforms_first_order_markov_baseline(self, spark, sample, store):
        hits = sum(
            row.hit_count
            for row in next_page.train_and_test(
                sample.actions, FIRST_TEST_DAY, store
            ).collect()
        )
        baseline_sql = f"""{self.JUMPS} SELECT count(*) FROM jumps SEMI JOIN (
            SELECT page, next_page FROM jumps WHERE NOT is_test GROUP BY page, next_page
            QUALIFY row_number() OVER (PARTITION BY page ORDER BY count(*) DESC, next_page) = 1
        ) USING (page, next_page) WHERE is_test"""
        assert (
            quality(spark, store).hits
            == hits
            > run_reference_query(sample, baseline_sql)[0][0]
        )

    def test_predicts_for_every_context_and_reports_correct_hit_counts(
        self, spark, odd, store
    ):
        transition_counts = Counter(
            run_reference_query(
                odd,
                f"{self.JUMPS} SELECT previous, page, next_page FROM jumps WHERE is_test",
            )
        )
        actual = next_page.train_and_test(odd.actions, FIRST_TEST_DAY, store).collect()
        assert {tuple(row[:2]): row.jump_count for row in actual} == Counter(
            transition[:2] for transition in transition_counts.elements()
        )
        assert all(
            row.hit_count
            == transition_counts[
                row.previous_page_id, row.page_id, row.predicted_page_id
            ]
            for row in actual
        )
        unseen_df = make_df(
            spark, [(None, 404), (404, 4)], "previous_page_id bigint, page_id bigint"
        )
        predictions = collect_sorted_rows(
            next_page.predict(unseen_df, spark.read.parquet(f"{store}/model"))
        )
        assert predictions[0][2] is not None and predictions[1] == (404, 4, 5)


class TestRecommendations:
    @staticmethod
    def clicked(tables, comparison):
        sql = f"""SELECT user_id, list(DISTINCT click_product_id) FROM typed
            WHERE click_product_id <> -1 AND action_date {comparison} '{FIRST_TEST_DAY}' GROUP BY ALL"""
        return defaultdict(
            set,
            {
                user: set(products)
                for user, products in run_reference_query(tables, sql)
            },
        )

    def test_outperforms_popularity_baseline(self, spark, sample, store):
        train_clicks = self.clicked(sample, "<")
        test_clicks = self.clicked(sample, ">=")
        user_counts = Counter(
            product for products in train_clicks.values() for product in products
        )
        popular_products = sorted(
            user_counts, key=lambda product: (-user_counts[product], product)
        )
        baseline_hits = sum(
            len(
                test_clicks[user].intersection(
                    [
                        product
                        for product in popular_products[: len(seen) + 10]
                        if product not in seen
                    ][:10]
                )
            )
            for user, seen in train_clicks.items()
        )
        recs = recommendations.train_and_publish(
            sample.actions, FIRST_TEST_DAY, store
        ).collect()
        hits = sum(product in test_clicks[user] for user, _, product in recs)
        assert tuple(quality(spark, store)) == (hits, baseline_hits)
        assert hits > baseline_hits

    def test_recommends_up_to_ten_unseen_products_per_user(self, odd, store):
        train_clicks = self.clicked(odd, "<")
        recs_by_user = defaultdict(dict)
        known_products = set().union(*train_clicks.values())
        for user, rank, product in recommendations.train_and_publish(
            odd.actions, FIRST_TEST_DAY, store
        ).collect():
            recs_by_user[user][product] = rank
        assert recs_by_user.keys() <= train_clicks.keys()
        for user, seen in train_clicks.items():
            assert recs_by_user[user].keys() <= known_products - seen
            assert sorted(recs_by_user[user].values()) == list(
                range(1, min(10, len(known_products - seen)) + 1)
            )

    def test_candidates_include_sixteenth_nearest_neighbour(self, spark, store):
        rows = [
            make_action(None, user_id=1, click_product_id=product)
            for product in range(16)
        ]
        for neighbour in range(1, 17):
            for visit in range(20 - neighbour):
                rows += [
                    make_action(
                        f"{neighbour}/{visit}", user_id=2, click_product_id=product_id
                    )
                    for product_id in (0, neighbour)
                ]
        rows += [
            make_action(None, user_id=user, click_product_id=100 + user % 20)
            for user in range(10, 70)
        ]
        recs_df = recommendations.train_and_publish(
            make_df(spark, rows, "user_visit_action"), FIRST_TEST_DAY, store
        )
        assert recs_df.where("user_id = 1 AND ranks = 1").first().product_id == 16


class TestSegments:
    def test_eight_segments_explain_over_thirty_percent_of_variance(
        self, spark, sample, store
    ):
        segments_pdf = (
            segments.interest_segments(sample.actions, store)
            .toArrow()
            .to_pandas()
            .set_index("user_id")
        )
        clicks_sql = "SELECT user_id, click_category_id, count(*) FROM typed WHERE kind = 'click' GROUP BY ALL"
        counts = (
            pd.DataFrame(run_reference_query(sample, clicks_sql))
            .pivot(index=0, columns=1, values=2)
            .fillna(0)
        )
        counts = counts[counts.sum(axis=1) >= 5]
        assert segments_pdf.click_count.to_dict() == counts.sum(axis=1).to_dict()
        shares = counts.div(counts.sum(axis=1), axis=0)
        by_segment = shares.groupby(segments_pdf.segment)
        assert sorted(by_segment.groups) == list(range(8))
        within_sq_errors = (shares - by_segment.transform("mean")) ** 2
        total_sq_errors = (shares - shares.mean()) ** 2
        assert within_sq_errors.sum().sum() < 0.7 * total_sq_errors.sum().sum()
        sizes = by_segment.size()
        centroids = by_segment.mean()
        for segment, size, category, share in spark.read.parquet(
            f"{store}/profiles"
        ).collect():
            assert (size, share) == pytest.approx(
                (sizes[segment], centroids.loc[segment, category])
            )

    def test_identical_profiles_share_segment_with_few_users(self, spark, store):
        clicks = {
            1: [1, 2] * 3,
            2: [1, 2] * 5,
            3: [2**40] * 5,
            4: [1, None, -1, 1, 1, 1],
        }
        rows = [
            make_action(user_id=user, click_category_id=category)
            for user in clicks
            for category in clicks[user]
        ]
        segments_df = segments.interest_segments(
            make_df(spark, rows, "user_visit_action"), store
        )
        actual = dict(segments_df.select("user_id", "segment").collect())
        assert actual.keys() == {1, 2, 3} and actual[1] == actual[2] != actual[3]

    def test_rare_categories_distinguish_segments(self, spark, store):
        common_clicks = [
            make_action(user_id=0, click_category_id=category)
            for category in range(1, 301)
        ] * 30
        rare_clicks = [
            make_action(user_id=user, click_category_id=1_000 + user % 4)
            for user in range(1, 21)
        ] * 5
        segments_df = segments.interest_segments(
            make_df(spark, common_clicks + rare_clicks, "user_visit_action"), store
        )
        groups = {
            (row.user_id % 4, row.segment)
            for row in segments_df.where("user_id > 0").collect()
        }
        assert len(groups) == len({segment for _, segment in groups}) == 4


class TestForecast:
    def test_daily_seasonality_outperforms_mean_baseline(self, spark, sample, store):
        forecasts = forecast.forecast_day(
            sample.ad_clicks, FORECAST_DAY, store
        ).collect()
        baseline_sql = "SELECT area, count(*) / 120 FROM clicks WHERE day BETWEEN '2024-01-23' AND '2024-01-27' GROUP BY ALL"
        mean_by_area = dict(run_reference_query(sample, baseline_sql))
        model_error = sum(
            abs(row.forecast_clicks - row.actual_clicks) for row in forecasts
        )
        baseline_error = sum(
            abs(mean_by_area.get(row.area, 0) - row.actual_clicks) for row in forecasts
        )
        assert tuple(quality(spark, store)) == pytest.approx(
            (model_error, baseline_error)
        )
        assert model_error < 0.7 * baseline_error

    def test_forecast_day_is_excluded_from_training(self, odd, store):
        def run_forecast(clicks_df):
            return forecast.forecast_day(clicks_df, FORECAST_DAY, store)

        history_only_forecasts = collect_sorted_rows(
            run_forecast(odd.ad_clicks.where(f"day < '{FORECAST_DAY}'")).drop(
                "actual_clicks"
            )
        )
        forecast_df = run_forecast(odd.ad_clicks)
        assert_same_rows(
            forecast_df.where("forecast_clicks >= 0").drop("actual_clicks"),
            history_only_forecasts,
        )
        actual_clicks_sql = f"SELECT area, hour(epoch_ms(ts)), count(*) FROM clicks WHERE day = '{FORECAST_DAY}' GROUP BY ALL"
        assert_same_rows(
            forecast_df.where("actual_clicks > 0").drop("forecast_clicks"),
            run_reference_query(odd, actual_clicks_sql),
        )

    def test_training_includes_eleventh_user_click_and_six_day_old_click(
        self, spark, store
    ):
        previous_day_ts = 1_706_313_600_000
        day_ms = 86_400_000
        rows = [("ten", previous_day_ts, "u")] * 10 + [
            ("eleven", previous_day_ts, "u")
        ] * 11
        rows += [("old", previous_day_ts - 5 * day_ms, "u")]
        forecast_df = forecast.forecast_day(
            make_df(spark, rows, "area string, ts bigint, user_id string"),
            FORECAST_DAY,
            store,
        )
        by_area = {
            row.area: row.forecast_clicks
            for row in forecast_df.where("hour_of_day = 0").collect()
        }
        assert by_area["eleven"] > by_area["ten"] > by_area["old"] > 0
