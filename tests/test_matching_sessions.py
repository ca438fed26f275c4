"""Tests for matching sessions against the filter conditions of multiple tasks at once."""

from shoptrail.analytics.tasks import matching_sessions
from shoptrail.condition import Condition
from tests.support import make_action, assert_same_rows, make_df, work_done


def test_sessions_are_not_shuffled_per_task(spark):
    rows = [
        make_action(str(session_id), search_keyword=keyword)
        for session_id in range(200)
        for keyword in (str(session_id % 2), None)
    ]
    users_df = make_df(spark, [{"user_id": 1, "age": 30}], "user_info")
    cities_df = make_df(spark, [], "city_info")
    tasks = {
        str(task_id): Condition(
            start_age=1 + task_id % 40, keywords=(str(task_id % 2),)
        )
        for task_id in range(70)
    }
    age_matched_task_ids = [task_id for task_id in range(70) if task_id % 40 < 30]
    expected = [
        (str(task_id), str(session_id), 2)
        for task_id in age_matched_task_ids
        for session_id in range(task_id % 2, 200, 2)
    ]
    with work_done(spark) as metrics:
        assert_same_rows(
            matching_sessions(
                make_df(spark, rows, "user_visit_action"), users_df, cities_df, tasks
            ),
            expected,
        )
    assert metrics["shuffled"] < 10 * len(rows)
