"""The ad feed's line format, ``ts,area,city,user,ad``.

``ts`` is the click's time in epoch milliseconds. The other four fields are text and stay exactly as sent;
quotes mean nothing and further fields are ignored. Everything here works on tables and on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, lit, split, when

from shoptrail.functions.times import format_date

CLICK_COLUMNS = ("msg_id", "ts", "day", "area", "city", "user_id", "ad_id")
CLICK_SCHEMA = "msg_id bigint, ts bigint, day string, area string, city string, user_id string, ad_id string"
REJECT_SCHEMA = "msg_id bigint, batch_no int, line string, reason string"

_TEXT_FIELDS = ("area", "city", "user_id", "ad_id")
_TIMESTAMP = r"\A[0-9]{1,13},"


def is_click() -> Column:
    """Check that ``line`` has a numeric timestamp and an ad ID. One anchored regex avoids a split in the filter."""
    return col("line").rlike(_TIMESTAMP + "[^,]*+,[^,]*+,[^,]*+,[^,]")


def reject_reason() -> Column:
    """Return the first validation failure for ``line``, or null for a valid click."""
    line = col("line")
    return (
        when(is_click(), lit(None))
        .when(line.isNull() | (line == ""), "empty")
        .when(~line.rlike(r"\A(?:[^,]*+,){4}"), "too_few_fields")
        .when(~line.rlike(_TIMESTAMP), "bad_timestamp")
        .otherwise("no_ad")
    )


def parse_clicks(messages_df: DataFrame) -> DataFrame:
    """Filter to valid clicks and parse them into `CLICK_COLUMNS`, dropping the raw line."""
    return _with_parsed_fields(messages_df.filter(is_click()), col("line")).drop("line")


def rejected_lines(messages_df: DataFrame) -> DataFrame:
    """Return the malformed messages with their raw line and rejection ``reason``."""
    rejected_df = messages_df.filter(~coalesce(is_click(), lit(False)))
    return rejected_df.select(
        "msg_id", "batch_no", "line", reject_reason().alias("reason")
    )


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Validate and parse all messages in one pass. Only rejected messages keep their line and have a ``reason``."""
    is_valid = col("reason").isNull()
    validated_df = messages_df.withColumn("reason", reject_reason())
    parsed_df = _with_parsed_fields(validated_df, when(is_valid, col("line")))
    return parsed_df.withColumn("line", when(~is_valid, col("line")))


def _with_parsed_fields(messages_df: DataFrame, line: Column) -> DataFrame:
    ts = get("fields", 0).try_cast("long")
    text_cols = {
        name: get("fields", index) for index, name in enumerate(_TEXT_FIELDS, start=1)
    }
    return (
        messages_df.withColumn("fields", split(line, ",", len(_TEXT_FIELDS) + 2))
        .withColumns({"ts": ts, "day": format_date(ts), **text_cols})
        .drop("fields")
    )
