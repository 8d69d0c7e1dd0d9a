"""Validator ownership history, stake concentration and staker address clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.decoding.logs import read_events
from sealbook.functions.integers import UINT64, exact_sum
from sealbook.jobs import job
from sealbook.operators.frames import union_by_name
from sealbook.operators.graphs import connected_components
from sealbook.operators.joins import skew_join
from sealbook.operators.keys import last_per_key
from sealbook.operators.ordered import OrderedGroups
from sealbook.operators.ranks import with_rank_and_share
from sealbook.plans.staking.correction import VALIDATOR_KEY, compute_corrected_stakes
from sealbook.schemas import STAKED, STAKED_OLD, UNSTAKED
from sealbook.scratch import materialize
from sealbook.sources.tables import read_tables


def union_stake_registries(staked: DataFrame, staked_old: DataFrame) -> DataFrame:
    """Union the legacy (`registry` 1) and corrected current (2) stakes that have a `staker`."""
    columns = [*VALIDATOR_KEY, "block_number"]
    legacy = staked_old.selectExpr(*columns, "1 AS registry", "txoriginator AS staker")
    current = compute_corrected_stakes(staked, staked_old)
    records = union_by_name(
        [legacy, current.selectExpr(*columns, "2 AS registry", "msgsender AS staker")]
    )
    return records.filter("staker IS NOT NULL")


@job
def validator_staker_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each validator's staker history, one row per contiguous ownership period."""
    records = union_stake_registries(*read_tables(spark, data_dir, STAKED, STAKED_OLD))
    is_period_start = (~F.col("staker").eqNullSafe(F.col("previous_staker"))).cast(
        "int"
    )
    numbered = (
        OrderedGroups.of(records, VALIDATOR_KEY, ["block_number", "registry"])
        .with_earlier(latest={"previous_staker": F.col("staker")})
        .with_earlier(sums={"earlier_periods": is_period_start})
        .rows.withColumn(
            "period_no", (F.col("earlier_periods") + is_period_start).cast("int")
        )
    )
    periods = materialize(
        numbered.groupBy(*VALIDATOR_KEY, "period_no", "staker").agg(
            F.min("block_number").alias("from_block"), F.count("*").alias("records")
        )
    )
    period_ends = periods.filter("period_no > 1").selectExpr(
        *VALIDATOR_KEY, "period_no - 1 AS period_no", "from_block AS to_block"
    )
    return periods.join(period_ends, [*VALIDATOR_KEY, "period_no"], "left").select(
        *VALIDATOR_KEY, "period_no", "staker", "from_block", "to_block", "records"
    )


@job
def active_stake_by_staker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the currently staked validators by staker to measure stake concentration."""
    columns = {"valblspubkey": "string", "msgsender": "string", "amount": UINT64}
    # Precedence within a block, highest first: unstake event, corrected stored row, raw stake.
    events = read_events(spark, data_dir, [STAKED, UNSTAKED], columns).selectExpr(
        *columns,
        "block_number",
        "log_index",
        f"IF(table_name = '{UNSTAKED}', 3, 1) AS precedence",
    )
    stored_stakes = compute_corrected_stakes(
        *read_tables(spark, data_dir, STAKED, STAKED_OLD)
    )
    records = union_by_name(
        [events, stored_stakes.selectExpr(*columns, "block_number", "2 AS precedence")]
    )
    latest = last_per_key(
        records, VALIDATOR_KEY, ["block_number", "precedence", "log_index"]
    )
    stakers = (
        latest.filter("precedence < 3")
        .groupBy(F.col("msgsender").alias("staker"))
        .agg(F.count("*").alias("validators"), exact_sum("amount").alias("stake_wei"))
    )
    return with_rank_and_share(materialize(stakers), "validators").drop("rank")


@job
def staker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster staker addresses linked by shared validators to estimate the real operators."""
    records = union_stake_registries(*read_tables(spark, data_dir, STAKED, STAKED_OLD))
    validator_stakers = materialize(
        records.selectExpr(*VALIDATOR_KEY, "staker AS address").distinct()
    )
    # Link each staker to the validator's minimum address to avoid generating all pairwise edges.
    min_addresses = validator_stakers.groupBy(*VALIDATOR_KEY).agg(
        F.min("address").alias("lead")
    )
    edges = materialize(
        skew_join(validator_stakers, min_addresses, VALIDATOR_KEY)
        .groupBy("address", "lead")
        .agg(F.expr("count_if(address = lead) AS validators_led"))
    )
    components = connected_components(edges.select("address", "lead"))
    addresses = edges.groupBy("address").agg(
        F.sum("validators_led").alias("validators_led")
    )
    members = addresses.join(
        components.toDF("address", "least"), "address", "left"
    ).withColumn("cluster_id", F.coalesce("least", "address"))
    clusters = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_addresses"),
        F.sum("validators_led").alias("cluster_validators"),
    )
    return skew_join(members.select("address", "cluster_id"), clusters, ["cluster_id"])
