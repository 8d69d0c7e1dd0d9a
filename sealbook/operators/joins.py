"""Equi-joins that let Spark split skewed keys across tasks."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealbook.functions.filters import any_of, text_literal
from sealbook.functions.names import quote_identifier

# Maximum number of values to collect and push down as a filter.
MOST_PUSHED_VALUES = 500
# Parquet skips pages per value for IN lists up to this size, but only by min/max for longer ones.
_VALUES_PER_LIST = 10


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Perform an inner, left, semi or anti join on `key`, where the left side may be skewed.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly
    from a shuffle and no downstream operator relies on the join's partitioning. That rules out
    the most common case, where one side was just grouped by the join key. Also joining on a hash
    of the key forces dedicated shuffles, so the join can always be split. This 64-bit hash also
    sorts faster than long hash strings. A side that Spark measures as small is still broadcast.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a {how} join cannot be split")
    for name in key:
        if left.schema[name].dataType != right.schema[name].dataType:
            raise TypeError(f"join key {name} has different types on the two sides")

    left_keys = [quote_identifier(name) for name in key]
    right_keys = [f"_right_key_{i}" for i in range(len(key))]
    key_hash = f"xxhash64({', '.join(left_keys)})"
    equality_op = "<=>" if nulls_match else "="
    key_condition = " AND ".join(
        f"{a} {equality_op} {b}" for a, b in zip(left_keys, right_keys)
    )

    left = left.selectExpr("*", f"{key_hash} AS _digest")
    right = right.selectExpr(
        f"{key_hash} AS _right_digest",
        *(f"{a} AS {b}" for a, b in zip(left_keys, right_keys)),
        *(quote_identifier(name) for name in right.columns if name not in key),
    )
    joined = left.join(
        right, F.expr(f"_digest = _right_digest AND {key_condition}"), how
    )
    return joined.drop("_digest", "_right_digest", *right_keys)


def semi_join(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in `keys_df`, using null-safe equality."""
    return skew_join(df, keys_df.select(*key).distinct(), key, "semi", nulls_match=True)


def filter_by_values(df: DataFrame, values_df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose string `column` matches a value in `values_df`. Nulls never match.

    A small set of values is pushed down to the scan, which skips most of a table sorted by the
    column. Larger sets use a semi join. `values_df` should be materialized first.
    """
    values_df = values_df.select(column).dropna()
    literals = [
        text_literal(value)
        for (value,) in values_df.limit(MOST_PUSHED_VALUES + 1).collect()
    ]
    if len(literals) > MOST_PUSHED_VALUES:
        return semi_join(df, values_df, [column])
    batches = batched(sorted(set(literals)), _VALUES_PER_LIST)
    return df.filter(
        any_of(
            [f"{quote_identifier(column)} IN ({', '.join(batch)})" for batch in batches]
        )
    )


def anti_join(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in `keys_df`, using null-safe equality."""
    return skew_join(df, keys_df.select(*key).distinct(), key, "anti", nulls_match=True)
