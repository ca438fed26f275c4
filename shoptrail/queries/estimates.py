"""Approximate queries that use sketches with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import estimates
from shoptrail.plans.exports import update_visitor_sketches
from shoptrail.sources.tables import ParquetTables
from shoptrail.workspace import job_folder


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate distinct users and sessions per day, week and month."""
    return update_visitor_sketches(
        ParquetTables(spark, data_dir), job_folder(spark, "visitor-sketches")
    )


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of session duration per day."""
    return estimates.estimate_duration_quantiles(ParquetTables(spark, data_dir).actions)


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keywords that account for at least 0.2% of all searches, with approximate counts."""
    return estimates.find_frequent_keywords(ParquetTables(spark, data_dir).actions)


def approx_category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience overlap for each pair of categories."""
    return estimates.estimate_category_overlap(ParquetTables(spark, data_dir).actions)
