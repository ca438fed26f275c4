"""Parse counter dumps from a key-value store, with keys like ``user:day:ad`` and ``day:area:city:ad``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, posexplode, size, split

from shoptrail.analytics.ads import CITY_TOTAL_KEY, USER_COUNTER_KEY
from shoptrail.functions.formats import split_key


def parse_city_totals(dump: DataFrame) -> DataFrame:
    """Parse well-formed city counters into ``click_count`` per day, area, city and ad."""
    parsed = dump.withColumn("key", split_key("counter_key", CITY_TOTAL_KEY))
    return parsed.filter(col("key").isNotNull()).select(
        "key.*", col("counter_value").alias("click_count")
    )


def find_malformed_city_counters(dump: DataFrame) -> DataFrame:
    """Return the raw counters that `parse_city_totals` rejects."""
    return dump.filter(split_key("counter_key", CITY_TOTAL_KEY).isNull())


def user_counters(dump: DataFrame) -> DataFrame:
    """Return ``click_count`` for every (user, day, ad) combination that concatenates to a key in the dump.

    User and ad IDs may contain colons, so a key is split at every interior segment that looks like a date.
    """
    parts, position = col("parts"), col("place")
    return (
        dump.withColumn("parts", split("counter_key", ":"))
        .select("*", posexplode(parts).alias("place", "day"))
        .filter(position.between(1, size(parts) - 2) & col("day").like("____-__-__"))
        .select(
            array_join(F.slice(parts, 1, position), ":").alias("user_id"),
            "day",
            array_join(F.slice(parts, position + 2, size(parts)), ":").alias("ad_id"),
            col("counter_value").alias("click_count"),
        )
    )


def reconcile_counters(user_dump: DataFrame, city_dump: DataFrame) -> DataFrame:
    """Compare the two dumps' totals per day and ad. They count the same clicks, so any ``difference`` is an error.

    Keys with the wrong number of segments are summed under a null day and ad.
    """

    def normalize_dump(
        dump: DataFrame,
        key_fields: tuple[str, ...],
        user_total: Column,
        city_total: Column,
    ) -> DataFrame:
        parsed_key = split_key("counter_key", key_fields)
        return dump.select(
            parsed_key.day, parsed_key.ad_id, user_total, city_total
        ).toDF("day", "ad_id", "users", "cities")

    value, zero = col("counter_value"), lit(0)
    return (
        normalize_dump(user_dump, USER_COUNTER_KEY, value, zero)
        .unionByName(normalize_dump(city_dump, CITY_TOTAL_KEY, zero, value))
        .groupBy("day", "ad_id")
        .agg(F.sum("users").alias("user_total"), F.sum("cities").alias("city_total"))
        .withColumn("difference", col("user_total") - col("city_total"))
    )
