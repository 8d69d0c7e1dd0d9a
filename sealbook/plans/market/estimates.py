"""Estimates from mergeable sketches. Each task shuffles one sketch per group instead of rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.functions.bids import wei_to_eth
from sealbook.functions.times import YEAR_1970_MS, epoch_to_timestamp, utc_day
from sealbook.jobs import job
from sealbook.operators.joins import skew_join
from sealbook.operators.ordered import OrderedGroups
from sealbook.plans.commitments.lifecycle import (
    COMMITMENT_KEY,
    all_openings,
    read_opened_commitments,
)
from sealbook.schemas import LOGS, OPENED_V1, OPENED_V2, SEALED, TRANSACTIONS
from sealbook.scratch import materialize
from sealbook.sources.tables import read_table, read_tables

# 2^15 entries give a standard error of about 0.5% for both HyperLogLog and Theta sketches.
SKETCH_BITS = 15

# The rank error of a quantile is at most 1 / 5,000 of the row count.
QUANTILE_ACCURACY = 5_000
PERCENTILES = [10, 50, 90, 99]

# Tracking 10,000 values bounds the count error at 0.03% of the rows. A 0.45% threshold therefore
# keeps every value with a share of 0.5% or more and none below 0.4%. At most 250 values can pass.
MAX_TRACKED_VALUES = 10_000
HEAVY_HITTER_THRESHOLD = 0.0045
MAX_HEAVY_HITTERS = 250


def _with_day(df: DataFrame, epoch_ms_col: str) -> DataFrame:
    day = utc_day(epoch_to_timestamp(F.col(epoch_ms_col), since_ms=YEAR_1970_MS))
    return df.withColumn("day", day).filter("day IS NOT NULL")


@job
def approx_active_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each chain's daily transactions and its daily and rolling 7-day distinct senders."""
    daily = (
        _with_day(read_table(spark, data_dir, TRANSACTIONS), "timestamp")
        .groupBy("chain", "day")
        .agg(
            F.hll_sketch_agg(F.xxhash64("hash"), SKETCH_BITS).alias("hashes"),
            F.hll_sketch_agg(F.xxhash64("from_addr"), SKETCH_BITS).alias("addresses"),
        )
    )
    # Merge each daily sketch into the 7-day windows ending on that day and the next six days.
    return (
        daily.selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy("chain", F.expr("date_add(day, age) AS day"))
        .agg(
            F.expr(
                "max(IF(age = 0, hll_sketch_estimate(hashes), NULL)) AS transactions"
            ),
            F.expr("max(IF(age = 0, hll_sketch_estimate(addresses), NULL)) AS senders"),
            F.expr("hll_sketch_estimate(hll_union_agg(addresses)) AS senders_7d"),
        )
        .filter("senders IS NOT NULL")
    )


@job
def approx_bid_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily bid quantiles as price guidance for bidders."""
    bids = _with_day(
        read_opened_commitments(spark, data_dir).filter("bid IS NOT NULL"),
        "dispatchtimestamp",
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = F.percentile_approx(
        wei_to_eth(F.col("bid")), probabilities, QUANTILE_ACCURACY
    )
    daily = bids.groupBy("day").agg(
        F.count("*").alias("bids"), quantiles.alias("quantiles")
    )
    by_percentile = F.explode(F.map_from_arrays(F.lit(PERCENTILES), "quantiles")).alias(
        "pct", "bid_eth"
    )
    return daily.select("*", by_percentile).select("day", "pct", "bids", "bid_eth")


@job
def heavy_hitter_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the `topic1` values, mostly accounts, that appear in at least 0.5% of a chain's logs."""
    top_k = F.expr(
        f"approx_top_k(topic1, {MAX_HEAVY_HITTERS}, {MAX_TRACKED_VALUES}) AS frequent"
    )
    return (
        read_table(spark, data_dir, LOGS)
        .filter("topic1 IS NOT NULL")
        .groupBy("chain")
        .agg(top_k, F.count("*").alias("total_rows"))
        .selectExpr("chain", "inline(frequent) AS (topic1, est_rows)", "total_rows")
        .filter(f"est_rows >= {HEAVY_HITTER_THRESHOLD} * total_rows")
    )


@job
def provider_tx_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many committed transactions each pair of committers has in common.

    Transactions are aggregated into one sketch per committer. Only the sketches are joined, once
    per output row, so a transaction shared by all committers causes no extra join fan-out.
    """
    sealed, *opened = read_tables(spark, data_dir, SEALED, OPENED_V1, OPENED_V2)
    committed_txs = all_openings(*opened).filter("txnhash IS NOT NULL")
    committed_txs = committed_txs.selectExpr(
        *COMMITMENT_KEY, "xxhash64(txnhash) AS transaction"
    )
    committers = sealed.select(*COMMITMENT_KEY, "committer").dropna().distinct()
    sketches = materialize(
        skew_join(committed_txs, committers, COMMITMENT_KEY)
        .groupBy("committer")
        .agg(F.theta_sketch_agg("transaction", SKETCH_BITS).alias("sketch"))
    )
    indexed_sketches = (
        OrderedGroups.of(sketches, [], ["committer"]).with_place("place").rows
    )
    left = indexed_sketches.selectExpr(
        "place", "committer AS committer_a", "sketch AS a"
    )
    right = indexed_sketches.filter("place > 0").selectExpr(
        "explode(sequence(0L, place - 1)) AS place",
        "committer AS committer_b",
        "sketch AS b",
    )
    return (
        left.join(right, "place")
        .selectExpr(
            "committer_a",
            "committer_b",
            f"theta_sketch_estimate(theta_union(a, b, {SKETCH_BITS})) AS union_txs",
            "theta_sketch_estimate(theta_intersection(a, b)) AS shared_txs",
        )
        .withColumn("shared_txs", F.least("shared_txs", "union_txs"))
    )
