"""Data quality checks for the ad feed: late-arriving clicks and unmatched locations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, lower, trim, unix_millis, when

from shoptrail.analytics.ads import count_clicks
from shoptrail.functions.formats import band_start, safe_divide
from shoptrail.functions.times import SECOND_MS, format_date

# Lower bound of each delay band, in seconds.
DELAY_BANDS = (0, 5, 60, 600, 3_600, 7_200, 86_400)


def compute_delay_distribution(
    clicks: DataFrame, bands: Sequence[int] = DELAY_BANDS
) -> DataFrame:
    """Count clicks by arrival day and delay band, to help choose the allowed lateness for hourly totals.

    ``share_so_far`` is the cumulative share of the day's clicks up to and including this band. Clicks with an event
    time after their arrival time are caused by clock skew and have a null band.
    """
    received_ms = unix_millis("received_at")
    arrivals = clicks.withColumns(
        {
            "received_day": format_date(received_ms),
            "delay_from_s": band_start((received_ms - col("ts")) / SECOND_MS, bands),
        }
    )
    day_window = Window.partitionBy("received_day")
    total = F.sum("click_count")
    cumulative_share = safe_divide(
        total.over(day_window.orderBy("delay_from_s")), total.over(day_window)
    )
    return count_clicks(arrivals, ["received_day", "delay_from_s"]).withColumn(
        "share_so_far", cumulative_share
    )


def find_unmatched_locations(clicks: DataFrame, cities: DataFrame) -> DataFrame:
    """Return feed locations missing from the city table, with their click counts and the likely ``problem``.

    Totals and rankings use raw location values, so each mismatch causes a real area or city to be undercounted.
    """

    def normalize_location(city_col: str) -> Column:
        return lower(concat(trim("area"), lit(","), trim(city_col))).alias("spelling")

    mismatch_reason = (
        when((col("area") == "") | (col("city") == ""), "incomplete")
        .when(col("near_match"), "case_or_spaces")
        .otherwise("unknown")
    )
    return (
        count_clicks(clicks, ["area", "city"])
        .join(
            cities.withColumnRenamed("city_name", "city"), ["area", "city"], "left_anti"
        )
        .select("*", normalize_location("city"))
        .join(
            cities.select(
                normalize_location("city_name"), lit(True).alias("near_match")
            ).distinct(),
            "spelling",
            "left",
        )
        .select("area", "city", mismatch_reason.alias("problem"), "click_count")
    )
