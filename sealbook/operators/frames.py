"""Helpers to union DataFrames, create small ones, and collect results with a row limit."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def from_records(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python records, without requiring Python on executors."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema)


def empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return from_records(spark, [], schema)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns in `schema`, filling missing columns with null."""
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in df.columns else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {field.name}"
            for field in StructType.fromDDL(schema)
        )
    )


def collect_small(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a metadata DataFrame to the driver. Raise ValueError if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return rows
