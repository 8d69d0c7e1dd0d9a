"""Committer performance: volume, latency, reliability and bid acceptance timing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.functions.integers import WIDE, sum_or_zero
from sealbook.jobs import job
from sealbook.operators.frames import union_by_name
from sealbook.operators.joins import skew_join
from sealbook.operators.ordered import OrderedGroups
from sealbook.operators.ranks import exact_percentiles, with_rank_and_share
from sealbook.plans.commitments.lifecycle import (
    COMMITMENT_KEY,
    DECAY_TIMES,
    Lifecycle,
    all_openings,
    get_first_sealings,
    join_lifecycle_stages,
    read_preconfs,
)
from sealbook.schemas import OPENED_V1, OPENED_V2, SEALED, SETTLED
from sealbook.scratch import materialize
from sealbook.sources.tables import read_tables


@job
def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the committers by volume, with their slash rate, earnings and market share."""
    earnings = F.when(~F.col("isslash"), F.col("decayed_bid_eth"))
    totals = (
        read_preconfs(spark, data_dir)
        .groupBy("committer")
        .agg(
            F.count("*").alias("preconfs"),
            F.count_distinct("bidder").alias("bidders"),
            F.count_if("isslash").alias("slashed"),
            F.expr("avg(int(isslash)) AS slash_rate"),
            sum_or_zero("bid_eth").alias("bid_eth"),
            sum_or_zero(earnings).alias("unslashed_decayed_eth"),
        )
    )
    ranked = with_rank_and_share(materialize(totals), "preconfs")
    return ranked.selectExpr(*totals.columns, "share", "rank AS volume_rank")


@job
def inclusion_vs_slash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report slash counts by committer and inclusion timing relative to the target block."""
    tables = Lifecycle.read(spark, data_dir)
    timing = """CASE WHEN delay = 0 THEN 'on_target' WHEN delay > 0 THEN 'late'
                     WHEN delay < 0 THEN 'early' ELSE 'unknown' END AS timing"""
    return (
        join_lifecycle_stages(tables.sealed, tables.opened(), tables.settled, tables.l1)
        .withColumn(
            "delay", (F.col("landed_block") - F.col("inc_block_number")).cast(WIDE)
        )
        .groupBy("committer", F.expr(timing))
        .agg(
            F.count("*").alias("preconfs"),
            F.count_if("isslash").alias("slashed"),
            F.expr("count_if(NOT isslash) AS unslashed"),
            F.min("delay").alias("min_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


@job
def decay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each committer's accepted bids and their value per tenth of the decay window."""
    start, end, dispatch = (F.col(name) for name in DECAY_TIMES)
    bucket = F.call_function("div", (dispatch - start) * 10, end - start)
    phase = (
        F.when(start.isNull() | end.isNull() | dispatch.isNull(), "unknown")
        .when(end <= start, "bad_window")
        .when(dispatch < start, "early")
        .when(dispatch >= end, "expired")
        .otherwise(F.concat(F.lit("tenth_"), bucket))
    )
    return (
        read_preconfs(spark, data_dir)
        .groupBy("committer", phase.alias("phase"))
        .agg(
            F.count("*").alias("preconfs"),
            F.count_if("isslash").alias("slashed"),
            F.avg("decay_multiplier").alias("mean_multiplier"),
            sum_or_zero("bid_eth").alias("bid_eth"),
            sum_or_zero("decayed_bid_eth").alias("decayed_bid_eth"),
        )
    )


@job
def settlement_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact seal-to-open and open-to-settle latency percentiles in blocks per committer."""
    sealed, settled, *opened = read_tables(
        spark, data_dir, SEALED, SETTLED, OPENED_V1, OPENED_V2
    )
    later_stages = union_by_name(
        [
            all_openings(*opened).selectExpr(
                *COMMITMENT_KEY, "block_number AS opened_block"
            ),
            settled.selectExpr(*COMMITMENT_KEY, "block_number AS settled_block"),
        ]
    )
    earliest_blocks = later_stages.groupBy(*COMMITMENT_KEY).agg(
        F.min("opened_block").alias("opened_block"),
        F.min("settled_block").alias("settled_block"),
    )
    durations = (
        get_first_sealings(sealed)
        .join(earliest_blocks, COMMITMENT_KEY)
        .selectExpr(
            "committer",
            """stack(2, 'seal_to_open', opened_block - sealed_block,
                        'open_to_settle', settled_block - opened_block) AS (stage, blocks)""",
        )
    )
    percentiles = {"p50": 50, "p90": 90, "p99": 99}
    return exact_percentiles(
        durations, ["committer", "stage"], "blocks", percentiles
    ).selectExpr(
        "committer",
        "stage",
        "count AS commitments",
        *percentiles,
        "mean AS mean_blocks"
    )


@job
def slash_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each committer's streaks of two or more consecutive slashes, a sign of an outage."""
    sealed, settled = read_tables(spark, data_dir, SEALED, SETTLED)
    committers = (
        get_first_sealings(sealed).filter("committer IS NOT NULL").drop("sealed_block")
    )
    outcomes = skew_join(
        settled.filter("isslash IS NOT NULL"), committers, COMMITMENT_KEY
    )
    # Gaps and islands: rows with the same count of preceding unslashed settlements form a streak,
    # plus the settlement that ends it.
    streaks = (
        OrderedGroups.of(
            outcomes.drop(*COMMITMENT_KEY), ["committer"], ["block_number", "hash"]
        )
        .with_earlier(sums={"run": F.expr("int(NOT isslash)")})
        .rows.groupBy("committer", "run")
        .agg(
            F.expr("min(struct(block_number, hash)) AS first"),
            F.expr("max(IF(isslash, block_number, NULL)) AS last_block"),
            F.count_if("isslash").alias("slashes"),
            F.bool_and("isslash").alias("ongoing"),
        )
    )
    return streaks.filter("slashes >= 2").selectExpr(
        "first.block_number AS first_block",
        "first.hash AS first_hash",
        "committer",
        "last_block",
        "slashes",
        "ongoing",
    )
