"""Column expressions for the action log. It has no type column, so types are inferred from the populated fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, substring, trim, when

from shoptrail.functions.times import parse_epoch_seconds

NO_ID = -1
KINDS = ("search", "click", "order", "pay")
ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)


def is_category_click() -> Column:
    """Return whether the row is a category click. Clients write either -1 or null for a missing id."""
    return col("click_category_id") != NO_ID


def is_product_click() -> Column:
    """Return whether the row is a product click. Clients write either -1 or null for a missing id."""
    return col("click_product_id") != NO_ID


def is_session_step() -> Column:
    """Return whether the row is a session step, which requires a non-null session id and action time."""
    return col("session_id").isNotNull() & col("action_time").isNotNull()


def category_kind() -> Column:
    """Classify the row as click, order or pay, in that order of precedence; null if it has no category."""
    return (
        when(is_category_click(), "click")
        .when(col("order_category_ids").isNotNull(), "order")
        .when(col("pay_category_ids").isNotNull(), "pay")
    )


def action_kind() -> Column:
    """Return the `category_kind`, falling back to search; null for a plain page view."""
    return category_kind().when(col("search_keyword").isNotNull(), "search")


def event_day() -> Column:
    """Return the action's event date, as opposed to its log date; null if the timestamp is missing or invalid."""
    return when(
        parse_epoch_seconds("action_time").isNotNull(),
        substring("action_time", 1, len("yyyy-MM-dd")),
    )


def search_term() -> Column:
    """Return the trimmed, lowercased search keyword; null if it is missing or empty."""
    trimmed = trim("search_keyword")
    return when(trimmed != "", lower(trimmed))


def age_band() -> Column:
    """Round the user's age down to a multiple of 10; null if it is missing or less than 1."""
    age = col("age")
    return when(age >= 1, age - age % 10)
