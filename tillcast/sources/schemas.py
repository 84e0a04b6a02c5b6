"""Schema definitions and validation for the input tables."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillcast.functions.time_text import parse_timestamp

_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()

_EVENT_COLUMNS = {"shop_id": _LONG, "user_id": _LONG, "timestamp": _TIME}
_ATTRIBUTE_COLUMNS = {
    "city_name": _TEXT,
    "location_id": _LONG,
    "per_pay": DoubleType(),
    "score": _LONG,
    "comment_cnt": _LONG,
    "shop_level": _LONG,
    "category1": _TEXT,
    "category2": _TEXT,
    "category3": _TEXT,
}
_TABLE_COLUMNS = {
    "user_pay": _EVENT_COLUMNS,
    "user_view": _EVENT_COLUMNS,
    "shop_info": {"shop_id": _LONG, **_ATTRIBUTE_COLUMNS},
    "event_feed": {
        "feed_id": _LONG,
        "received_at": _TIME,
        "log_name": _TEXT,
        **_EVENT_COLUMNS,
    },
    "pay_export": {**_EVENT_COLUMNS, "timestamp": _TEXT},
    "shop_revisions": {
        "revision_id": _LONG,
        "shop_id": _LONG,
        "revised_at": _TIME,
        "is_deleted": BooleanType(),
        **_ATTRIBUTE_COLUMNS,
    },
    "history_probes": {
        "probe_id": _LONG,
        "log_name": _TEXT,
        "shop_id": _LONG,
        "probe_date": DateType(),
    },
    "events": {"user_id": _LONG, "event_type": _TEXT, "ts": _TIME},
}

SHOP_ATTRIBUTES = tuple(_ATTRIBUTE_COLUMNS)
SCHEMAS = {
    table: StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )
    for table, columns in _TABLE_COLUMNS.items()
}

# Source types that can be safely cast to each declared type.
_CASTABLE_TYPES = {
    LongType: (IntegralType,),
    DoubleType: (NumericType,),
    TimestampNTZType: (TimestampType, DateType, StringType),
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def conform(
    df: DataFrame,
    table: str,
    without: Collection[str] = (),
    as_stored: Collection[str] = (),
) -> DataFrame:
    """Conform ``df`` to the declared schema of ``table``, or raise a ``SchemaError`` listing every mismatch.

    Time-zone-aware timestamps are converted to session-local time, and malformed timestamp strings become null.
    Columns in ``without`` are excluded, and those in ``as_stored`` keep their source type.
    """
    if df.schema.fields == _expected_fields(df.schema, table, without, as_stored):
        return df
    return df.select(conforming_columns(df.schema, table, without, as_stored))


def conforming_columns(
    schema: StructType,
    table: str,
    without: Collection[str] = (),
    as_stored: Collection[str] = (),
) -> list[Column]:
    """Validate ``schema`` and return the column expressions that ``conform`` selects."""
    source_types = _column_types(schema)
    expected_fields = _expected_fields(schema, table, without, as_stored)
    errors = [
        f"{table}.{field.name} {mismatch}"
        for field in expected_fields
        if (mismatch := _describe_mismatch(field, source_types))
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return [
        _cast_column(field, source_types[field.name]).alias(field.name)
        for field in expected_fields
    ]


def normalise_shop_id_types(tables: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Widen integer shop IDs to ``bigint`` in each table, leaving other types, such as strings, unchanged.

    Raise ``SchemaError`` if the types still differ, because implicit casting in a join would match "07" to 7.
    """
    id_types = {name: df.schema["shop_id"].dataType for name, df in tables.items()}
    distinct_types = {
        _LONG if isinstance(data_type, IntegralType) else data_type
        for data_type in id_types.values()
    } - {NullType()}
    if len(distinct_types) > 1:
        raise SchemaError(
            "; ".join(
                f"{name}.shop_id is {data_type.simpleString()}"
                for name, data_type in id_types.items()
            )
        )
    common_type = distinct_types.pop() if distinct_types else _LONG
    return [
        (
            df
            if id_types[name] == common_type
            else df.withColumn("shop_id", F.col("shop_id").cast(common_type))
        )
        for name, df in tables.items()
    ]


def _column_types(schema: StructType) -> dict[str, DataType]:
    return {field.name.lower(): field.dataType for field in schema}


def _expected_fields(
    schema: StructType, table: str, without: Collection[str], as_stored: Collection[str]
) -> list[StructField]:
    source_types = _column_types(schema)
    return [
        (
            StructField(field.name, source_types.get(field.name, field.dataType))
            if field.name in as_stored
            else field
        )
        for field in SCHEMAS[table]
        if field.name not in without
    ]


def _describe_mismatch(
    field: StructField, source_types: Mapping[str, DataType]
) -> str | None:
    if field.name not in source_types:
        return "is missing"
    expected_type = type(field.dataType)
    if isinstance(
        source_types[field.name],
        (expected_type, NullType, *_CASTABLE_TYPES.get(expected_type, ())),
    ):
        return None
    return f"is {source_types[field.name].simpleString()}, not {field.dataType.simpleString()}"


def _cast_column(field: StructField, source_type: DataType) -> Column:
    if field.dataType == _TIME and source_type == _TEXT:
        return parse_timestamp(F.col(field.name))
    return F.col(field.name).cast(field.dataType)
