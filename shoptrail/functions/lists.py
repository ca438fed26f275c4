"""Parse the comma-separated id lists of orders and payments. Ids remain strings, so ``07`` and ``7`` differ."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    sort_array,
    split,
    when,
)


def split_ids(ids: Column | str) -> Column:
    """Split the list into its non-empty elements, preserving order, whitespace and duplicates."""
    return array_remove(split(ids, ","), "")


def to_sorted_set(ids: Column | str) -> Column:
    """Return a sorted, deduplicated array, so that lists with the same ids compare equal."""
    return sort_array(array_distinct(split_ids(ids)))


def is_malformed_list(ids: str) -> Column:
    """Return whether any element is empty or contains a non-digit character; null for a null list."""
    return col(ids).rlike(r"[^0-9,]|(\A|,)(,|\z)")


def parse_numeric_id(raw_id: Column) -> Column:
    """Cast an id of 1 to 18 digits, which cannot overflow, to a long; null for anything else."""
    return when(raw_id.rlike(r"\A[0-9]{1,18}\z"), raw_id.try_cast("long"))
