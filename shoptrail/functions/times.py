"""Strict timestamp parsing and bucketing. All times are UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    substring,
    timestamp_add,
    when,
)

HOUR_S = 3_600
DAY_S = 24 * HOUR_S
SECOND_MS = 1_000
HOUR_MS = HOUR_S * SECOND_MS
DAY_MS = DAY_S * SECOND_MS

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_date(col_name: str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` column as a date; null for other formats and invalid dates."""
    return when(
        col(col_name).rlike(_DATE_PATTERN + r"\z"), col(col_name).try_cast("date")
    )


def parse_epoch_seconds(col_name: str) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` column as epoch seconds; null for invalid input."""
    is_well_formed = col(col_name).rlike(
        _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    )
    return when(
        is_well_formed,
        (col(col_name).try_cast("timestamp_ntz") - expr(EPOCH)).cast("long"),
    )


def format_timestamp(seconds: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``; the inverse of `parse_epoch_seconds`."""
    return timestamp_add("SECOND", seconds, expr(EPOCH)).cast("string")


def format_date(millis: Column) -> Column:
    """Format epoch milliseconds as ``yyyy-MM-dd``."""
    return date_from_unix_date(period_index(millis, DAY_MS).cast("int")).cast("string")


def period_start(epoch_time: Column, duration: int) -> Column:
    """Round ``epoch_time`` down to the start of its epoch-aligned period of ``duration``, in the same unit."""
    return epoch_time - pmod(epoch_time, lit(duration))


def period_index(epoch_time: Column, duration: int) -> Column:
    """Return the number of whole periods of ``duration`` between the epoch and ``epoch_time``."""
    return floor(epoch_time / duration)


def hour_prefix(col_name: str) -> Column:
    """Return a timestamp's ``yyyy-MM-dd HH`` prefix. It preserves string sort order, even for malformed values."""
    return substring(col_name, 1, 13)
