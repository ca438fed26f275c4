"""Predefined queries: functions of ``(spark, data_dir)`` that each run one job with the default settings.

``data_dir`` contains the input tables as Parquet. Job output is written to a new directory in the shared
workspace. Queries that can be expressed in SQL are followed by an equivalent DuckDB statement for the tests.
"""
