"""Tests for how deduplication distributes rows across partitions."""

from collections import Counter

from pyspark.sql.functions import spark_partition_id

from shoptrail.analytics.quality import deduplicate_actions
from shoptrail.operators import joins
from tests.support import make_action, make_df


def test_partition_size_is_bounded_when_all_rows_share_a_timestamp(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_PARTITION", 100, raising=False)
    rows = [make_action(page_id=page_id) for page_id in range(3_000)]
    deduplicated_df = deduplicate_actions(make_df(spark, rows * 2, "user_visit_action"))
    page_ids, partition_ids = zip(
        *deduplicated_df.select("page_id", spark_partition_id()).collect()
    )
    assert sorted(page_ids) == list(range(3_000))
    assert max(Counter(partition_ids).values()) <= 100
