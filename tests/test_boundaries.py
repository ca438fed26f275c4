"""Boundary tests for time windows and count thresholds, using synthetic rows and hand-computed results."""

from datetime import datetime, timedelta, timezone

import pytest

from shoptrail.queries import ads, pages, products, streams, tasks, visitors
from tests.support import make_action, collect_sorted_rows, write_tables

START = datetime(2024, 1, 10, tzinfo=timezone.utc)
START_MS = int(START.timestamp()) * 1_000
HOUR = 3_600_000
DAY = 86_400_000


def make_click_row(offset_ms, user="u", ad="1", batch=0, arrives=None, city="Ash"):
    received_at = START + timedelta(
        milliseconds=offset_ms if arrives is None else arrives
    )
    return batch, received_at, f"{START_MS + offset_ms},N,{city},{user},{ad}"


def format_timestamp(offset_s):
    return f"{START + timedelta(seconds=offset_s):%Y-%m-%d %H:%M:%S}"


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, *columns, clicks=(), actions=(), **tables):
        messages = [(msg_id, *message) for msg_id, message in enumerate(clicks)]
        result = query(
            spark,
            write_tables(
                tmp_path, ads_log=messages, user_visit_action=actions, **tables
            ),
        )
        return collect_sorted_rows(result.select(*(columns or "*")))

    return run_query


def test_ban_triggers_at_exactly_100_daily_clicks(answer):
    clicks = [
        make_click_row(DAY - 1, user)
        for user in ("99", "100", "midnight")
        for _ in range(99)
    ]
    clicks += [
        make_click_row(0, "100", batch=1),
        make_click_row(DAY, "midnight", batch=1),
        make_click_row(0, "99", ad="2", batch=1),
    ]
    clicks += [
        make_click_row(5 * DAY, user, ad="3", batch=2)
        for user in ("99", "100", "midnight")
    ]
    assert answer(streams.ad_blacklist, clicks=clicks) == [("100", 1, 100, 1)]


def test_backfilled_ban_starts_at_next_five_second_boundary(answer):
    clicks = [make_click_row(0)] * 100 + [
        make_click_row(0, arrives=4_999),
        make_click_row(0, arrives=5_000),
    ]
    assert answer(ads.ad_blacklist_backfill, clicks=clicks) == [
        ("u", START_MS + 5_000, 101, 1)
    ]


def test_rolling_window_excludes_clicks_exactly_24_hours_old(answer):
    clicks = [make_click_row(HOUR, user) for user in ("in", "out") for _ in range(99)]
    clicks += [make_click_row(HOUR + DAY - 1, "in"), make_click_row(HOUR + DAY, "out")]
    assert answer(ads.ad_abuse_rolling_day, clicks=clicks) == [
        ("in", "1", 100, START_MS + HOUR + DAY - 1, False)
    ]


def test_attribution_window_includes_order_exactly_24_hours_after_click(answer):
    clicks = [
        make_click_row(0, user="1", ad="in"),
        make_click_row(-1, user="2", ad="out"),
    ]
    actions = [
        make_action("s", format_timestamp(86_400), user_id=user, order_product_ids="5")
        for user in (1, 2)
    ]
    actual = answer(
        ads.ad_order_attribution, "ad_id", "order_count", clicks=clicks, actions=actions
    )
    assert actual == [("in", 1), ("out", 0)]


def test_payment_matches_order_within_1800_seconds_inclusive(answer):
    actions = [
        make_action(product_id, format_timestamp(0), order_product_ids=product_id)
        for product_id in "12"
    ]
    actions += [
        make_action("1", format_timestamp(1_800), pay_product_ids="1"),
        make_action("2", format_timestamp(1_801), pay_product_ids="2"),
    ]
    wait_times = answer(
        products.order_payment_matching, "order_product_ids", "wait_s", actions=actions
    )
    assert wait_times == [("1", 1_800), ("2", None)]
    assert answer(products.unpaid_order_products, actions=actions) == [
        ("1", 1, 0, 0.0),
        ("2", 1, 1, 1.0),
    ]


def test_hourly_window_closes_exactly_two_hours_after_window_end(answer):
    clicks = [make_click_row(3 * HOUR - 1, ad="clock"), make_click_row(5, batch=1)]
    clicks += [
        make_click_row(3 * HOUR, ad="clock", batch=1),
        make_click_row(6, batch=2),
    ]
    assert answer(streams.stream_ad_closed_hours, clicks=clicks)[0] == (
        "1",
        START_MS,
        1,
        1,
    )


def test_ban_expires_after_exactly_48_hours_and_can_be_reapplied(answer):
    clicks = [make_click_row(0)] * 100 + [
        make_click_row(2 * DAY - 1, ad="2", batch=1),
        make_click_row(2 * DAY, ad="2", batch=2),
    ]
    clicks += [
        make_click_row(2 * DAY, ad="2", batch=3),
        make_click_row(0, batch=4),
        make_click_row(0, batch=5, arrives=9 * DAY),
    ]
    assert answer(streams.ad_blacklist_expiry, clicks=clicks) == [
        ("u", 0, 0, 2, 2),
        ("u", 4, 5, None, 1),
    ]


def test_late_click_increments_archived_counter_and_triggers_ban(answer):
    stored_counters = [
        ("u:2024-01-10:1", 99),
        ("u:2024-01-11:1", 5),
        ("u:2023-02-30:1", 7),
    ]
    clicks = [
        (0, START, "no click"),
        (1, START + timedelta(days=2), "no click"),
        make_click_row(0, batch=2),
    ]
    assert answer(
        streams.ad_counter_retention, clicks=clicks, stored_user_counter=stored_counters
    ) == [
        ("blacklist", "u", None, "live"),
        ("city", "2024-01-10:N:Ash:1", 1, "archive"),
        ("user", "u:2023-02-30:1", 7, "live"),
        ("user", "u:2024-01-10:1", 100, "archive"),
        ("user", "u:2024-01-11:1", 5, "live"),
    ]


def test_purchase_journey_matches_each_stage_at_or_after_previous_stage(answer):
    actions = [
        make_action(
            "early", format_timestamp(0), order_product_ids="7,8", pay_product_ids="7"
        ),
        make_action("a", format_timestamp(1), click_product_id=7),
        make_action(
            None, format_timestamp(2), click_product_id=7, order_product_ids="07"
        ),
        make_action(
            "b",
            format_timestamp(3),
            click_product_id=7,
            order_product_ids="1,7",
            pay_product_ids="7",
        ),
        make_action("c", format_timestamp(4), click_product_id=7),
        make_action("c", format_timestamp(5), click_product_id=8, pay_product_ids="8"),
    ]
    expected = [
        (1, 7, format_timestamp(1), format_timestamp(3), format_timestamp(3), 3, 2),
        (1, 8, format_timestamp(5), None, None, 1, 1),
    ]
    assert answer(products.purchase_journeys, actions=actions) == expected


def test_session_is_active_from_first_to_last_event_inclusive(answer):
    session_offsets = {
        "long": (3_599, 10_800),
        "short": (3_610, 3_611),
        "single": (3_611,),
    }
    actions = [
        make_action(session_id, format_timestamp(offset_s))
        for session_id, offsets in session_offsets.items()
        for offset_s in offsets
    ]
    assert answer(visitors.concurrent_sessions, actions=actions) == [
        (format_timestamp(0), 1, 1, format_timestamp(3_599), 1 / 3_600),
        (format_timestamp(3_600), 3, 3, format_timestamp(3_611), 3_603 / 3_600),
        (format_timestamp(10_800), 1, 1, format_timestamp(10_800), 1 / 3_600),
    ]


def test_page_transition_across_midnight_counts_toward_start_day(answer):
    actions = [
        make_action("s", format_timestamp(86_399), page_id=1),
        make_action("s", format_timestamp(86_400), page_id=2),
        make_action("t", format_timestamp(5), page_id=1),
    ]
    actual = answer(
        pages.page_conversion_daily,
        "event_day",
        "page_jump",
        "jump_count",
        "visit_count",
        actions=actions,
    )
    assert actual == [("2024-01-10", "1->2", 1, 2), ("2024-01-11", "2->3", 0, 1)]


def test_session_filters_can_match_different_rows(answer):
    actions = [
        make_action("both", search_keyword="tea"),
        *[
            make_action(session_id, click_category_id=3)
            for session_id in ("both", "one")
        ],
    ]
    tables = {
        "user_info": [{"user_id": 1}],
        "task_condition": [("t", '{"keywords": "tea", "categoryIds": "3"}')],
    }
    assert answer(
        tasks.task_matching_sessions, "session_id", actions=actions, **tables
    ) == [("both",)]


def test_location_lookup_is_case_sensitive(answer):
    clicks = [make_click_row(0), make_click_row(0, city="ASH")]
    assert answer(
        ads.ad_unlisted_places, "city", clicks=clicks, city_info=[(1, "Ash", "N")]
    ) == [("ASH",)]
