"""Exact percentiles and ranks, computed from value frequencies."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealbook.functions.integers import WIDE
from sealbook.operators.joins import skew_join
from sealbook.operators.ordered import OrderedGroups


def exact_percentiles(
    df: DataFrame,
    group: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the `count`, `mean` and named percentiles of each group's non-null integers.

    Uses the nearest-rank method: percentile p of n values is at rank ceil(p * n / 100) in
    ascending order. Unlike Spark's exact percentile, this never collects a group's values in one
    task. Each entry in `counts` adds a count of the values that satisfy its condition.
    """
    key = ["_all", *group]
    histogram = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(F.lit(0).alias("_all"), *group, value_col)
        .agg(F.count("*").alias("_times"))
    )
    ordered = OrderedGroups.of(histogram, key, [value_col])
    totals = ordered.rows.groupBy(*key).agg(
        F.sum("_times").alias("count"),
        F.expr(
            f"double(sum(CAST({value_col} AS {WIDE}) * _times)) / sum(_times)"
        ).alias("mean"),
        *(
            F.sum(F.when(condition, F.col("_times")).otherwise(0)).alias(name)
            for name, condition in (counts or {}).items()
        ),
    )
    cumulative_counts = ordered.with_earlier(sums={"_below": F.col("_times")}).rows
    percentile_exprs = (
        F.expr(f"max(IF(100 * _below < {percent} * count, {value_col}, NULL))").alias(
            name
        )
        for name, percent in percents.items()
    )
    joined = skew_join(cumulative_counts, totals, key, nulls_match=True)
    return joined.groupBy(*totals.columns).agg(*percentile_exprs).drop("_all")


def with_rank_and_share(df: DataFrame, count_col: str) -> DataFrame:
    """Rank rows by `count_col` in descending order and compute their share of the total.

    Adds `rank` (1 plus the number of rows with a higher count, so ties share a rank), `share`,
    and `cumulative_share` (the combined share of all rows with an equal or higher count).
    """
    histogram = df.groupBy(count_col).agg(F.count("*").alias("_peers"))
    ordered = OrderedGroups.of(
        histogram.withColumn("_descending", -F.col(count_col)), [], ["_descending"]
    )
    subtotal = F.col(count_col) * F.col("_peers")
    total = ordered.rows.agg(F.sum(subtotal)).first()[0]
    ranks = ordered.with_earlier(
        sums={"_larger": F.col("_peers"), "_mass": subtotal}
    ).rows.select(
        count_col,
        (F.col("_larger") + 1).alias("rank"),
        F.try_divide(count_col, F.lit(total)).alias("share"),
        F.try_divide(F.col("_mass") + subtotal, F.lit(total)).alias("cumulative_share"),
    )
    return skew_join(df, ranks, [count_col])
