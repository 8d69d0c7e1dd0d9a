"""Bidder spend, cohort retention and bid outlier detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sealbook.functions.integers import exact_sum, sum_or_zero
from sealbook.functions.times import utc_day
from sealbook.jobs import job
from sealbook.operators.ordered import OrderedGroups
from sealbook.plans.commitments.lifecycle import (
    OPENING_KEY,
    read_opened_commitments,
    read_preconfs,
)

# A bid is an outlier if it exceeds 10 times the median of the bidder's previous 5 to 100 bids.
OUTLIER_FACTOR = 10
MIN_HISTORY_BIDS = 5
MAX_HISTORY_BIDS = 100

BIDS_PER_CHUNK = 1_000


def _read_preconfs_with_day(spark: SparkSession, data_dir: str) -> DataFrame:
    preconfs = read_preconfs(spark, data_dir).filter(
        "bidder IS NOT NULL AND date IS NOT NULL"
    )
    return preconfs.withColumn("day", utc_day("date"))


@job
def bidder_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily, rolling seven-day and cumulative bid totals for each bidder."""
    daily = (
        _read_preconfs_with_day(spark, data_dir)
        .groupBy("bidder", "day")
        .agg(
            F.count("*").alias("preconfs"),
            exact_sum("bid").alias("bid_wei"),
            sum_or_zero("decayed_bid_eth").alias("decayed_bid_eth"),
        )
    )
    # Window partitions stay small: even the most active bidder has only one row per day.
    bidder_window = Window.partitionBy("bidder").orderBy(F.unix_date("day"))
    return daily.withColumns(
        {
            "week_wei": F.sum("bid_wei").over(bidder_window.rangeBetween(-6, 0)),
            "total_wei": F.sum("bid_wei").over(bidder_window),
        }
    )


@job
def bidder_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of bidders grouped by their first active week."""
    weeks = _read_preconfs_with_day(spark, data_dir).select(
        "bidder", F.trunc("day", "week").alias("week")
    )
    # In both windows, each partition has at most one row per week.
    cohort_week = F.min("week").over(Window.partitionBy("bidder"))
    cohort_size = F.max("active_bidders").over(Window.partitionBy("cohort_week"))
    return (
        weeks.distinct()
        .withColumn("cohort_week", cohort_week)
        .groupBy(
            "cohort_week",
            F.expr("int(datediff(week, cohort_week) div 7) AS weeks_since"),
        )
        .agg(F.count("*").alias("active_bidders"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_bidders") / F.col("cohort_size"))
    )


def _chunk_bids_with_history(bids: DataFrame) -> DataFrame:
    """Split each bidder's ordered bids into arrays of 1,000, prefixed with the previous 100."""
    ordered = OrderedGroups.of(bids, ["bidder"], ["dispatchtimestamp", *OPENING_KEY])
    chunk_ids = f"sequence(place div {BIDS_PER_CHUNK}, (place + {MAX_HISTORY_BIDS}) div {BIDS_PER_CHUNK})"
    return (
        ordered.with_place("place")
        .rows.withColumn("chunk", F.explode(F.expr(chunk_ids)))
        .groupBy("bidder", "chunk")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "bid", *OPENING_KEY))).alias(
                "bids"
            )
        )
    )


@job
def bid_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bids far above the bidder's trailing median, such as mistyped amounts."""
    bids = read_opened_commitments(spark, data_dir).select(
        *OPENING_KEY, "bidder", "bid", "dispatchtimestamp"
    )
    chunks = _chunk_bids_with_history(bids.dropna().filter("bid > 0"))

    history_rows = f"least(i, {MAX_HISTORY_BIDS})"

    def trailing_median_sql(values: str) -> str:
        history = f"slice({values}, i - {history_rows} + 1, {history_rows})"
        return f"sort_array({history})[int(({history_rows} - 1) div 2)]"

    # Doubles sort much faster than wide decimals, so prefilter on doubles with a rounding
    # tolerance and run the exact check only on the candidates.
    candidate_indices = f"""filter(sequence(0, size(bids) - 1), i -> IF(
        i < {MIN_HISTORY_BIDS} OR bids[i].place div {BIDS_PER_CHUNK} != chunk, false,
        levels[i] > {OUTLIER_FACTOR * (1 - 1e-9)}D * {trailing_median_sql("levels")}))"""
    return (
        chunks.selectExpr("*", "CAST(bids.bid AS array<double>) AS levels")
        .selectExpr("bidder", "bids", f"explode({candidate_indices}) AS i")
        .selectExpr(
            "bids[i].commitmentindex AS commitmentindex",
            "bids[i].txnhash AS txnhash",
            "bidder",
            "bids[i].bid AS bid",
            f"{trailing_median_sql('bids.bid')} AS usual_bid",
            f"{history_rows} AS history_rows",
        )
        .filter(f"bid > {OUTLIER_FACTOR} * usual_bid")
    )
