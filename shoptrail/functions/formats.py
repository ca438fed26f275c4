"""Ratio, bucketing and formatting expressions for reports and key-value stores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat_ws,
    create_map,
    get,
    lit,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double; null if ``denominator`` is 0."""
    return try_divide(numerator, denominator)


def band_start(value: Column, lower_bounds: Sequence[int]) -> Column:
    """Return the largest of ``lower_bounds`` that is at most ``value``; null if there is none."""
    return coalesce(
        *[when(value >= bound, bound) for bound in sorted(lower_bounds, reverse=True)]
    ).cast("long")


def format_percent(ratio: Column, leading_zero: bool = True) -> Column:
    """Format a ratio as a percentage with two decimals, rounded half-even: ``0.50%`` or ``.50%``."""
    return call_function(
        "format_number", ratio, lit("0.00%" if leading_zero else ".00%")
    )


def format_hop_label(page: Column | str, next_page: Column | str) -> Column:
    """Format a page transition, e.g. ``1->2``."""
    return concat_ws("->", page, next_page)


def compose_key(*fields: Column | str) -> Column:
    """Build a composite key like ``user:day:ad``. Colons are not escaped, so group by the fields, not by the key."""
    return concat_ws(":", *fields)


def split_key(key: Column | str, field_names: Sequence[str]) -> Column:
    """Split a composite key into a struct of ``field_names``; null if the number of parts does not match."""
    parts = split(key, ":")
    fields = [get(parts, index).alias(name) for index, name in enumerate(field_names)]
    return when(size(parts) == len(field_names), struct(*fields))


def to_ranking_entries(ranked_ads: Column) -> Column:
    """Convert (ad_id, click_count) structs to single-entry maps, preserving order in JSON: ``[{"3":5},{"1":2}]``."""
    return transform(
        ranked_ads, lambda entry: create_map(entry.ad_id, entry.click_count)
    )
