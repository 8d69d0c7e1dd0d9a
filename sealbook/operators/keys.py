"""Top-N selection, deduplication by key, and duplicate key detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def top_per_key(rows: DataFrame, key: Sequence[str], order: Order, n: int) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `_place`. Null keys compare equal.

    Spark applies the window group limit in each task before the shuffle, so a skewed key
    shuffles at most `n` rows per task. Unlike an aggregate over whole rows, this also allows
    unused columns to be pruned from the scan.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("_place", row_number).filter(f"_place <= {n}")


def first_per_key(rows: DataFrame, key: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by `key`, keeping the first row in `order`. Nulls sort first."""
    return top_per_key(rows, key, order, 1).drop("_place")


def last_per_key(rows: DataFrame, key: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by `key`, keeping the last row in `order`. Nulls sort first."""
    return first_per_key(rows, key, [F.desc(column) for column in order])


def repeated_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their `row_count`.

    As in a unique index, keys that contain a null are never considered duplicates.
    """
    counts = (
        rows.dropna(subset=list(key)).groupBy(*key).agg(F.count("*").alias("row_count"))
    )
    return counts.filter("row_count > 1")
