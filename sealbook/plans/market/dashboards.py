"""Time series and aggregates for dashboards."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sealbook.functions.integers import exact_sum, floor_div
from sealbook.functions.times import HOUR_MS, utc_day
from sealbook.jobs import job
from sealbook.operators.frames import union_by_name
from sealbook.plans.commitments.lifecycle import read_preconfs
from sealbook.scratch import materialize

DIMENSIONS = ["day", "committer", "isslash"]
MEASURES = ["preconfs", "transactions", "bidders", "bid_wei"]
OHLC_COLUMNS = ["open_bid", "high_bid", "low_bid", "close_bid"]

# Fill long gaps in chunks of this many hours to bound the size of each array.
HOURS_PER_CHUNK = 10_000


@job
def preconf_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact `preconf_txs` totals for every combination of day, committer and outcome.

    `rolled_up` is a bitmask of the rolled-up dimensions: 4 for day, 2 for committer, 1 for outcome.
    A single cube with two distinct counts would expand every row 24 times, so each measure is
    pre-aggregated separately and only then expanded to the eight grouping sets.
    """
    preconfs = read_preconfs(spark, data_dir).withColumn("day", utc_day("date"))
    facts = materialize(preconfs.select(*DIMENSIONS, "hash", "bidder", "bid"))

    def build_cube(df: DataFrame, *measures: Column) -> DataFrame:
        return df.cube(*DIMENSIONS).agg(
            F.grouping_id().cast("int").alias("rolled_up"), *measures
        )

    def count_distinct(column: str, alias: str) -> DataFrame:
        deduplicated = facts.select(*DIMENSIONS, column).distinct()
        return build_cube(deduplicated, F.count_distinct(column).alias(alias))

    pre_aggregated = facts.groupBy(*DIMENSIONS).agg(
        F.count("*").alias("rows"), exact_sum("bid").alias("wei")
    )
    totals = build_cube(
        pre_aggregated, F.sum("rows").alias("preconfs"), F.sum("wei").alias("bid_wei")
    )
    return (
        union_by_name(
            [
                totals,
                count_distinct("hash", "transactions"),
                count_distinct("bidder", "bidders"),
            ]
        )
        .groupBy("rolled_up", *DIMENSIONS)
        .agg(*(F.max(name).alias(name) for name in MEASURES))
    )


@job
def hourly_bid_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly OHLC bid candles per committer, forward-filling gaps with the last close."""
    sort_key = F.struct("date", "commitmentindex", "hash")
    candles = (
        read_preconfs(spark, data_dir)
        .dropna(subset=["committer", "date", "bid"])
        .groupBy(floor_div(F.unix_millis("date"), HOUR_MS).alias("hour"), "committer")
        .agg(
            F.count("*").alias("preconfs"),
            F.min_by("bid", sort_key).alias("open_bid"),
            F.max("bid").alias("high_bid"),
            F.min("bid").alias("low_bid"),
            F.max_by("bid", sort_key).alias("close_bid"),
        )
    )
    # Each candle also generates rows for the gap after it. Window partitions hold one row per hour.
    next_hour = F.lead("hour").over(Window.partitionBy("committer").orderBy("hour"))
    chunk_end = f"least(stretch + {HOURS_PER_CHUNK - 1}, until)"
    return (
        candles.withColumn("until", F.coalesce(next_hour - 1, "hour"))
        .selectExpr(
            "*", f"explode(sequence(hour, until, {HOURS_PER_CHUNK})) AS stretch"
        )
        .repartition(spark.sparkContext.defaultParallelism, "committer", "stretch")
        .selectExpr("*", f"explode(sequence(stretch, {chunk_end})) AS shown")
        .selectExpr(
            "committer",
            f"timestamp_millis(shown * {HOUR_MS}) AS hour_start",
            "IF(shown = hour, preconfs, 0) AS preconfs",
            *(
                f"IF(shown = hour, {price_col}, close_bid) AS {price_col}"
                for price_col in OHLC_COLUMNS
            ),
        )
    )
