"""Small literal DataFrames built from job parameters."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed ``rows`` in the plan as one literal, so no Python worker starts and the optimizer knows it is small."""
    struct_type = StructType.fromDDL(schema)
    rows_literal = literal_value(
        [dict(zip(struct_type.names, row)) for row in rows], ArrayType(struct_type)
    )
    return spark.range(1, numPartitions=1).select(inline(rows_literal))


def literal_value(value: list | dict, data_type: ArrayType | str) -> Column:
    """Return a nested value as a single literal. ``lit`` would build an expression for every element."""
    return from_json(lit(json.dumps(value)), data_type)
