"""Tests for order replication in the matching job's salted join state. The ad log lines are synthetic."""

from pathlib import Path

import pytest

from shoptrail.streaming.ad_events import OrderMatches
from tests.support import Inbox, make_action, make_message


@pytest.fixture
def inboxes(spark, tmp_path):
    clicks, orders = (
        Inbox(spark, tmp_path / table, table)
        for table in ("ads_log", "user_visit_action")
    )
    clicks.deliver(
        [
            make_message(offset, f"5,N,Ash,{user_id},1")
            for offset, user_id in enumerate([1, *[13] * 299])
        ]
    )
    orders.deliver(
        [
            make_action(
                "s", "1970-01-01 00:00:01", user_id=user_id, order_product_ids="1"
            )
            for user_id in (1, 2, 3, 13)
        ]
    )
    return clicks, orders


def count_stored_orders_by_user(spark, store_path):
    state_df = (
        spark.read.format("statestore")
        .option("joinSide", "right")
        .load(f"{store_path}/checkpoint")
    )
    return dict(state_df.groupBy("value.user_id").count().collect())


def test_salts_only_hot_keys_and_preserves_salts_on_restart(spark, store, inboxes):
    clicks, orders = inboxes
    OrderMatches(spark, store, salts=4, busy_users=["3"]).catch_up(
        clicks.stream, orders.stream
    )
    assert count_stored_orders_by_user(spark, store) == {1: 2, 2: 2, 3: 8, 13: 8}

    clicks.deliver(
        [
            make_message(offset, f"5,N,Ash,{user_id},1")
            for offset, user_id in enumerate([13, *[2] * 99], 300)
        ]
    )
    job = OrderMatches(spark, store)
    job.catch_up(clicks.stream, orders.stream)
    assert dict(job.matches.read().groupBy("user_id").count().collect()) == {
        1: 1,
        2: 99,
        13: 300,
    }


def test_preserves_uniform_salting_from_existing_store(spark, store, inboxes):
    Path(store, "salts").mkdir(parents=True)
    Path(store, "salts", "3").touch()
    OrderMatches(spark, store).catch_up(*[inbox.stream for inbox in inboxes])
    assert count_stored_orders_by_user(spark, store) == dict.fromkeys([1, 2, 3, 13], 6)
