from datetime import datetime, timezone

from pyspark.sql.functions import col

from shoptrail.functions.formats import format_percent, split_key
from shoptrail.functions.lists import is_malformed_list
from shoptrail.functions.times import format_date, parse_epoch_seconds, format_timestamp
from tests.odd_shop import BAD_TIMES, EDGE_CASE_TIMES
from tests.support import make_df, collect_sorted_rows


def test_invalid_timestamps_parse_to_null(spark):
    timestamps_df = make_df(spark, [(text,) for text in BAD_TIMES], "text string")
    assert timestamps_df.filter(parse_epoch_seconds("text").isNotNull()).collect() == []


def test_timestamps_round_trip_in_utc(spark):
    timestamps = [*EDGE_CASE_TIMES, "0001-01-01 00:00:00", "9999-12-31 23:59:59"]
    epoch_seconds = parse_epoch_seconds("text")
    parsed_df = make_df(spark, [(text,) for text in timestamps], "text string").select(
        format_timestamp(epoch_seconds), epoch_seconds
    )
    expected = {
        text: datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp()
        for text in timestamps
    }
    assert dict(parsed_df.collect()) == expected


def test_format_date_rolls_over_at_utc_midnight(spark):
    expected = {
        0: "1970-01-01",
        1553126399999: "2019-03-20",
        1553126400000: "2019-03-21",
        10**13 - 1: "2286-11-20",
    }
    timestamps_df = make_df(spark, [(ts,) for ts in expected], "ts bigint")
    assert (
        dict(timestamps_df.select("ts", format_date(col("ts"))).collect()) == expected
    )


def test_format_percent_rounds_exact_binary_value_half_even(spark):
    fractions = [
        (numerator, denominator)
        for denominator in (3, 32, 160, 800, 20_000)
        for numerator in range(min(denominator, 400) + 1)
    ]
    ratio = col("part") / col("whole")
    df = make_df(spark, fractions, "part int, whole int")
    formatted_df = df.select(
        "*", format_percent(ratio), format_percent(ratio, leading_zero=False)
    )
    for numerator, denominator, with_zero, without_zero in formatted_df.collect():
        assert with_zero == f"{numerator / denominator * 100:.2f}%"
        assert without_zero == with_zero.removeprefix("0")


def test_split_key_requires_exact_field_count(spark):
    keys_df = make_df(spark, [("a:b",), (":",), ("a",), ("a:b:c",)], "key string")
    actual = dict(keys_df.select("key", split_key("key", ["left", "right"])).collect())
    assert actual == {"a:b": ("a", "b"), ":": ("", ""), "a": None, "a:b:c": None}


def test_is_malformed_list_validates_long_lists_in_full(spark):
    long_list = ",".join(["12"] * 200_000)
    lists_df = make_df(
        spark, [(1, long_list), (2, long_list + ",")], "id int, ids string"
    )
    assert collect_sorted_rows(lists_df.select("id", is_malformed_list("ids"))) == [
        (1, False),
        (2, True),
    ]
