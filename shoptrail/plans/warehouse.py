"""Jobs that load the shop's tables into a catalog database and register views for SQL users."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from shoptrail.analytics import areas
from shoptrail.sources.tables import (
    CatalogTables,
    ParquetTables,
    Tables,
    quote_identifier,
)
from shoptrail.workspace import run_concurrently

WAREHOUSE_TABLES = ("user_visit_action", "user_info", "product_info", "city_info")


def load_warehouse(
    source: ParquetTables,
    database: str,
    location: str | None = None,
    table_names: Sequence[str] = WAREHOUSE_TABLES,
) -> CatalogTables:
    """Overwrite ``table_names`` in ``database`` with the unmodified rows from ``source``.

    All source files are validated before any table is written. If ``location`` is set, table data is stored
    there instead of in the catalog's default directory. The log is not partitioned here because partition
    values cannot distinguish an empty string from null; `plans.log_upkeep` writes the partitioned copies.
    """
    spark = source.spark
    source.check(*table_names)
    location_clause = "LOCATION :location" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} {location_clause}",
        {"location": location},
    )

    def overwrite_table(name: str) -> None:
        writer = source.table(name).write.format("parquet").mode("overwrite")
        (
            writer.option("path", f"{location}/{name}") if location else writer
        ).saveAsTable(quote_identifier(database, name))

    run_concurrently(spark, *[partial(overwrite_table, name) for name in table_names])
    return CatalogTables(spark, database)


def register_area_views(tables: Tables) -> None:
    """Offer ``located_clicks``, ``area_product_clicks`` and ``area_product_ranks`` to SQL in this session."""
    clicks = areas.join_clicks_to_cities(tables.actions, tables.cities)
    counts = areas.count_product_clicks(clicks, ["area", "product_id"])
    clicks.createOrReplaceTempView("located_clicks")
    counts.createOrReplaceTempView("area_product_clicks")
    areas.rank_products(counts, tables.products).createOrReplaceTempView(
        "area_product_ranks"
    )
