"""Helpers for table and column names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: str) -> str:
    """Trim spaces and lowercase a name. `blockNumber` remains distinct from `block_number`."""
    return name.strip(" ").lower()


def normalize_name_column(name: Column | str) -> Column:
    """Normalize a column of names in the same way as `normalize_name`."""
    return F.lower(F.trim(name))


def quote_identifier(name: str) -> str:
    """Quote a column name so Spark treats it literally, including dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def avoid_name_collision(reserved_names: Iterable[str], name: str) -> str:
    """Append `_` if `name` collides with a reserved name. Distinct names remain distinct."""
    return name + "_" if name.rstrip("_") in reserved_names else name
