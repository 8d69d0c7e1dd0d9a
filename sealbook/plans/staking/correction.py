"""Restore the original staker of migrated validators.

The current registry records the sender of the staking transaction. For migrated validators
that is the migration contract, and only the legacy registry records the originator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.functions.integers import sum_or_zero
from sealbook.jobs import job
from sealbook.operators.frames import empty, union_by_name
from sealbook.operators.joins import filter_by_values, skew_join
from sealbook.operators.keys import top_per_key
from sealbook.schemas import SCHEMAS, STAKED, STAKED_OLD
from sealbook.scratch import staged
from sealbook.sources.tables import has_tables, read_table, read_tables
from sealbook.store import Store
from sealbook.store.versions import get_table_versions, get_processed_versions

VALIDATOR_KEY = ["valblspubkey"]
CORRECTED_STAKES = "staked"


def compute_corrected_stakes(staked: DataFrame, staked_old: DataFrame) -> DataFrame:
    """Replace each sender with the latest differing originator, if any, and flag `corrected`.

    That is the validator's latest originator, or the second latest if the latest is the sender.
    Keeping only those two per validator avoids a many-to-many join with the legacy stakes.
    """
    latest_stakes = (
        staked_old.filter("txoriginator IS NOT NULL")
        .groupBy(*VALIDATOR_KEY, "txoriginator")
        .agg(F.max("block_number").alias("block_number"))
    )
    originators = (
        top_per_key(latest_stakes, VALIDATOR_KEY, [F.desc("block_number")], 2)
        .groupBy(*VALIDATOR_KEY)
        .agg(
            F.max_by("txoriginator", "block_number").alias("latest"),
            F.min_by("txoriginator", "block_number").alias("runner_up"),
        )
    )
    originator = """CASE WHEN latest != msgsender THEN latest
                         WHEN runner_up != msgsender THEN runner_up END"""
    return skew_join(staked, originators, VALIDATOR_KEY, "left").selectExpr(
        "block_number",
        "valblspubkey",
        f"coalesce({originator}, msgsender) AS msgsender",
        "amount",
        "hash",
        f"{originator} IS NOT NULL AS corrected",
    )


def count_mismatches(staked: DataFrame, staked_old: DataFrame) -> DataFrame:
    """Return one row counting the pairs of current and legacy stakes whose stakers differ.

    Pairs are counted as products of group sizes, which avoids joining the two tables.
    """
    stakes = union_by_name(
        [
            staked.selectExpr(*VALIDATOR_KEY, "msgsender AS staker", "1 AS current"),
            staked_old.selectExpr(
                *VALIDATOR_KEY, "txoriginator AS staker", "1 AS former"
            ),
        ]
    )
    per_staker = (
        stakes.filter("staker IS NOT NULL")
        .groupBy(*VALIDATOR_KEY, "staker")
        .agg(F.count("current").alias("current"), F.count("former").alias("former"))
    )
    # A stake has no mismatch only if its sender is the validator's sole legacy staker.
    new_staker_rows_sql = "sum(IF(former = 0, current, 0))"
    per_validator = per_staker.groupBy(*VALIDATOR_KEY).agg(
        F.expr("sum(current) * sum(former) - sum(current * former) AS pairs"),
        F.expr(
            f"IF(count_if(former > 0) > 1, sum(current), {new_staker_rows_sql}) AS rows"
        ),
    )
    return per_validator.filter("pairs > 0").agg(
        sum_or_zero("pairs").alias("mismatched_pairs"),
        sum_or_zero("rows").alias("rows_to_update"),
        F.count("*").alias("validators"),
    )


def publish_corrected_stakes(
    store: Store, staked: DataFrame, staked_old: DataFrame, **metadata: object
) -> DataFrame:
    """Publish the corrected stakes as a derived table, and report the mismatches.

    The source table is never modified, since correcting twice could revert a staker.
    """
    mismatches = count_mismatches(staked, staked_old).first()
    store.report("staker_corrections", [mismatches.asDict()])
    if not mismatches.mismatched_pairs:
        return store.derived(CORRECTED_STAKES).replace(
            _mark_uncorrected(staked), **metadata
        )
    return store.derived(CORRECTED_STAKES).replace(
        compute_corrected_stakes(staked, staked_old), **metadata
    )


def update_corrected_stakes(store: Store) -> None:
    """Incrementally update the store's corrected stakes from both registries.

    After the initial run, only validators with a new stake are corrected and reported.
    """
    target = store.derived(CORRECTED_STAKES)
    registries = [store.table(STAKED), store.table(STAKED_OLD)]
    processed_versions = get_processed_versions([target], registries)
    versions = get_table_versions(registries)
    if processed_versions == versions or not all(versions.values()):
        return
    if not processed_versions:
        publish_corrected_stakes(store, *map(store.rows, versions), versions=versions)
        return
    changed_keys = union_by_name(
        store.rows(name, since=processed_versions[name]).select(*VALIDATOR_KEY)
        for name in versions
    )
    with staged(changed_keys.distinct()) as staged_keys:
        stakes = [
            filter_by_values(store.rows(name), staged_keys, *VALIDATOR_KEY)
            for name in versions
        ]
        store.report("staker_corrections", [count_mismatches(*stakes).first().asDict()])
        target.upsert(
            compute_corrected_stakes(*stakes), VALIDATOR_KEY, versions=versions
        )


def _mark_uncorrected(staked: DataFrame) -> DataFrame:
    return staked.withColumn("corrected", F.lit(False))


@job
def merge_staked_senders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the stakes with each validator's staker corrected from the legacy registry.

    If either table is missing, nothing is merged or published.
    """
    if not has_tables(spark, data_dir, STAKED):
        return _mark_uncorrected(empty(spark, SCHEMAS[STAKED]))
    staked = read_table(spark, data_dir, STAKED)
    if not has_tables(spark, data_dir, STAKED_OLD):
        return _mark_uncorrected(staked)
    staked_old = read_table(spark, data_dir, STAKED_OLD)
    return publish_corrected_stakes(Store(spark, store_dir), staked, staked_old)


@job
def staked_mismatch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the staker correction by counting mismatched pairs and rows that would change."""
    return count_mismatches(*read_tables(spark, data_dir, STAKED, STAKED_OLD))
