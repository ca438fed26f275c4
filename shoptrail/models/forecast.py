"""Forecasting each area's hourly ad clicks for one day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    percentile,
    pmod,
    sequence,
    sqrt,
    when,
    zeroifnull,
)

from shoptrail.functions.formats import safe_divide
from shoptrail.functions.times import HOUR_MS, period_index
from shoptrail.models.evaluation import report_quality
from shoptrail.sinks.parquet import replace_table
from shoptrail.workspace import freeing_scratch, materialize

HOURS = 24
_BASELINE_HOURS = 120


@freeing_scratch()
def forecast_day(
    clicks: DataFrame, day: str, output: str, recency_days: float = 3
) -> DataFrame:
    """Return forecast and actual hourly clicks on ``day`` for every area with earlier clicks.

    Uses the full history, with a time-decay weight that halves over the first ``recency_days`` and never reaches 0.
    Each hour's volume is the weighted median of that hour on earlier days, pooled across areas because small areas have
    too few clicks to estimate their own daily seasonality. The volume is allocated by each area's weighted share of
    clicks, where n clicks by one user in one hour count as sqrt(n), since bursts are poor predictors of the next day.

    Writes the forecast to ``<output>/forecast``, and the absolute errors of the forecast and of a flat hourly mean
    baseline to ``<output>/quality``.
    """
    first_hour = (date.fromisoformat(day) - date(1970, 1, 1)).days * HOURS
    hour = col("hour")
    hourly = materialize(
        clicks.groupBy(
            "area",
            (period_index(col("ts"), HOUR_MS) - first_hour).alias("hour"),
            "user_id",
        )
        .count()
        .groupBy("area", "hour")
        .agg(F.sum("count").alias("clicks"), F.sum(sqrt("count")).alias("damped"))
        .withColumn("hour_of_day", pmod(hour, lit(HOURS)).cast("int"))
    )
    history = hourly.filter(hour < 0)
    time_decay = 1 / (1 + (hour / (HOURS * recency_days)) ** 2)
    volumes = (
        history.groupBy("hour_of_day", "hour")
        .agg(F.sum("clicks").alias("clicks"))
        .groupBy("hour_of_day")
        .agg(percentile("clicks", 0.5, ceil(time_decay * 1_000_000)).alias("volume"))
    )
    weight = F.sum(time_decay * col("damped"))
    baseline_mean = (
        F.sum(when(hour >= -_BASELINE_HOURS, col("clicks")).otherwise(0))
        / _BASELINE_HOURS
    )
    actual = hourly.filter(hour.between(0, HOURS - 1)).select(
        "area", "hour_of_day", "clicks"
    )
    forecast = (
        history.groupBy("area")
        .agg(weight.alias("presence"), baseline_mean.alias("flat_clicks"))
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(HOURS - 1))))
        .join(volumes, "hour_of_day", "left")
        .join(actual, ["area", "hour_of_day"], "left")
        .select(
            "area",
            "hour_of_day",
            zeroifnull("clicks").alias("actual_clicks"),
            (
                zeroifnull("volume")
                * safe_divide("presence", history.agg(weight).scalar())
            ).alias("forecast_clicks"),
            "flat_clicks",
        )
    )
    saved_forecast = replace_table(forecast, f"{output}/forecast")
    errors = [
        F.sum(F.abs(col(f"{name}_clicks") - col("actual_clicks"))).alias(
            f"{name}_error"
        )
        for name in ("forecast", "flat")
    ]
    report_quality(saved_forecast.agg(*errors), output)
    return saved_forecast.drop("flat_clicks")
