"""Declared schemas of the input tables. Stored tables are validated against them and never padded with nulls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    substring_index,
    timestamp_diff,
    timestamp_micros,
    unix_seconds,
)
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shoptrail.functions.times import EPOCH, format_timestamp

ACTION_LOG = "user_visit_action"
TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    ACTION_LOG: _schema(
        action_date=TEXT,
        user_id=BIGINT,
        session_id=TEXT,
        page_id=BIGINT,
        action_time=TEXT,
        search_keyword=TEXT,
        click_category_id=BIGINT,
        click_product_id=BIGINT,
        order_category_ids=TEXT,
        order_product_ids=TEXT,
        pay_category_ids=TEXT,
        pay_product_ids=TEXT,
        city_id=BIGINT,
    ),
    "user_info": _schema(
        user_id=BIGINT,
        username=TEXT,
        name=TEXT,
        age=INT,
        professional=TEXT,
        gender=TEXT,
    ),
    "product_info": _schema(product_id=BIGINT, product_name=TEXT, extend_info=TEXT),
    "city_info": _schema(city_id=BIGINT, city_name=TEXT, area=TEXT),
    "task_condition": _schema(task_id=TEXT, params=TEXT),
    "ads_log": _schema(
        msg_id=BIGINT, batch_no=INT, received_at=TimestampType(), line=TEXT
    ),
    "banned_user": _schema(user_id=TEXT),
    "stored_user_counter": _schema(counter_key=TEXT, counter_value=BIGINT),
    "stored_city_counter": _schema(counter_key=TEXT, counter_value=BIGINT),
}
# Alternative column names accepted in stored tables.
ALIASES = {"action_date": "date"}


class SchemaMismatch(ValueError):
    """Raised when a table is missing, lacks a declared column or has a column of the wrong type."""


def bind_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Validate and select the declared columns of ``table_name`` in order, by name or alias. Drop extra columns.

    The action log's date and time may be stored as date and timestamp types. Both are returned as strings, in UTC.
    """
    if df.schema == SCHEMAS[table_name]:
        return df
    actual_types = dict(df.dtypes)
    columns = []
    errors = []
    for field in SCHEMAS[table_name]:
        name = field.name if field.name in actual_types else ALIASES.get(field.name)
        if name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif (
            column := _cast_to_declared_type(col(name), actual_types[name], field)
        ) is None:
            errors.append(
                f"{name} is {actual_types[name]}, not {field.dataType.simpleString()}"
            )
        else:
            columns.append(column.alias(field.name))
    if errors:
        raise SchemaMismatch(f"{table_name}: {'; '.join(errors)}")
    return df.select(*columns)


def _cast_to_declared_type(
    column: Column, actual_type: str, field: StructField
) -> Column | None:
    match field.name, actual_type:
        case "action_date", "date":
            return column.cast("string")
        case "action_time", "timestamp":
            return format_timestamp(unix_seconds(column))
        case "action_time", "timestamp_ntz":
            return substring_index(column.cast("string"), ".", 1)
        case "received_at", "timestamp_ntz":
            return timestamp_micros(timestamp_diff("MICROSECOND", expr(EPOCH), column))
    return column if actual_type == field.dataType.simpleString() else None
