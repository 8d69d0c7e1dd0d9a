"""Conform DataFrames to the store's column names and data types."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
)

from sealbook.functions.integers import UINT64
from sealbook.functions.names import normalize_name, quote_identifier

# Key columns have a fixed type, regardless of their input type.
KEY_TYPES = {"block_number": "bigint", "hash": "string", "valblspubkey": "string"}

# Types that are stored natively. All other types are stored as strings.
STORAGE_TYPES = {
    "timestamp": "timestamp",
    "timestamp_ntz": "timestamp",
    "bigint": "bigint",
    "double": "double",
    "boolean": "boolean",
    UINT64: UINT64,
}


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names. Raise ValueError if the normalized names collide."""
    names = [normalize_name(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"column names collide: {duplicates}")
    return df if names == df.columns else df.toDF(*names)


def storage_type(field: StructField) -> str:
    """Return the storage type for a new column."""
    return KEY_TYPES.get(field.name) or STORAGE_TYPES.get(
        field.dataType.simpleString(), "string"
    )


def conform_types(df: DataFrame, stored_schema: StructType | None = None) -> DataFrame:
    """Cast each column to its type in `stored_schema`, or to its storage type if it is new."""
    stored_types = {
        field.name: field.dataType.simpleString() for field in stored_schema or []
    }
    return df.selectExpr(
        *(
            f"{_cast_sql(field, stored_types.get(field.name) or storage_type(field))} "
            f"AS {quote_identifier(field.name)}"
            for field in df.schema
        )
    )


def _cast_sql(field: StructField, target_type: str) -> str:
    expr = quote_identifier(field.name)
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        expr = f"to_json({expr})"
    elif isinstance(field.dataType, BinaryType):
        expr = f"concat('0x', lower(hex({expr})))"
    elif isinstance(field.dataType, TimestampNTZType):
        expr = f"concat(string({expr}), 'Z')"
    return f"CAST({expr} AS {target_type})"


def merge_schemas(
    stored_schema: StructType | None, new_schema: StructType
) -> StructType:
    """Append new columns to the stored schema, preserving existing columns and their types."""
    types = {field.name: field.dataType for field in stored_schema or []}
    for field in new_schema:
        types.setdefault(field.name, field.dataType)
    return StructType([StructField(name, dtype) for name, dtype in types.items()])
