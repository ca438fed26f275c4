"""Erasure of user data from the shop's stored tables, with an audit receipt."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, zeroifnull

from shoptrail.operators.joins import skew_join
from shoptrail.sinks.parquet import read_or_empty, replace_table
from shoptrail.workspace import Folder, run_concurrently

# For each table, a SQL expression that extracts a row's user ID as a string.
OWNERS = {
    "user_info": "string(user_id)",
    "user_visit_action": "string(user_id)",
    "ads_log": "get(split(line, ',', 5), 3)",
    "banned_user": "user_id",
    "stored_user_counter": "substring_index(counter_key, ':', 1)",
}
_RECEIPT = "table_name string, user_id bigint, row_count bigint"


def erase_users(users: DataFrame, folder: str, journal: str) -> DataFrame:
    """Delete the rows of ``users`` (``user_id``) from the tables in ``folder`` and return an audit receipt.

    The receipt has the deleted row count per table and user, plus the remaining row count under a null user. It is
    stored in ``journal``, a directory unique to this request. Rerunning with the same journal resumes an interrupted
    erasure for its original users. Previous table versions are not retained.
    """
    spark = users.sparkSession
    if not Folder(spark, f"{journal}/users").is_finished_write():
        replace_table(
            users.select(col("user_id").cast("long")).dropna().distinct(),
            f"{journal}/users",
        )
    target_users = read_or_empty(spark, f"{journal}/users", "user_id bigint")
    jobs = [
        partial(
            _erase, target_users, name, f"{folder}/{name}.parquet", f"{journal}/{name}"
        )
        for name in OWNERS
    ]
    return reduce(DataFrame.union, run_concurrently(spark, *jobs))


def _erase(users: DataFrame, name: str, path: str, journal: str) -> DataFrame:
    """Erase users from one table: stage the retained rows, write the receipt, and only then overwrite the table."""
    spark = users.sparkSession
    if not Folder(spark, f"{journal}/receipt").is_finished_write():
        df = (
            spark.read.option("mergeSchema", True)
            .parquet(path)
            .withColumn("row_owner", expr(OWNERS[name]))
        )
        user_keys = users.withColumn("row_owner", col("user_id").cast("string"))
        retained = skew_join(
            df, user_keys.select("row_owner"), "row_owner", "left_anti"
        ).drop("row_owner")
        retained_count = replace_table(retained, f"{journal}/kept").agg(
            lit(name), lit(None), count("*")
        )
        user_counts = user_keys.join(
            df.groupBy("row_owner").count(), "row_owner", "left"
        )
        deleted_counts = user_counts.select(
            lit(name).alias("table_name"),
            "user_id",
            zeroifnull("count").alias("row_count"),
        )
        replace_table(deleted_counts.union(retained_count), f"{journal}/receipt")
    if "done" not in Folder(spark, journal).names():
        replace_table(spark.read.parquet(f"{journal}/kept"), path)
        Folder(spark, journal).touch("done")
    # Clear the staged copy so it does not retain data for users erased by a later request.
    replace_table(spark.range(0), f"{journal}/kept")
    return read_or_empty(spark, f"{journal}/receipt", _RECEIPT)
