"""Diagnose commitments that are missing from `preconf_txs` or have unexpected values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.functions.integers import sum_or_zero
from sealbook.jobs import job
from sealbook.operators.frames import union_by_name
from sealbook.operators.joins import skew_join
from sealbook.plans.commitments.lifecycle import (
    OPENING_KEY,
    OPENING_TERMS,
    Lifecycle,
    all_openings,
    opening_sort_order,
    read_opened_commitments,
    with_promised_hash,
)
from sealbook.plans.ingest.l1 import filter_l1_transactions
from sealbook.schemas import L1_TRANSACTIONS, OPENED_V1, OPENED_V2, TRANSACTIONS
from sealbook.sources.tables import read_tables

# Count columns in lifecycle order, each mapped to the status reported if it is the first zero.
STAGES = {
    "sealed_rows": "not_sealed",
    "opened_rows": "not_opened",
    "processed_rows": "not_processed",
    "l1_matches": "no_l1_tx",
}


@job
def commitment_lifecycle_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each commitment's lifecycle status, showing why it is or is not in `preconf_txs`."""
    tables = Lifecycle.read(spark, data_dir)
    l1_counts = tables.l1.groupBy("hash").agg(F.count("*").alias("l1_matches"))
    opened = skew_join(with_promised_hash(tables.opened()), l1_counts, ["hash"], "left")
    stage_events = union_by_name(
        [
            tables.sealed.selectExpr("commitmentindex", "1 AS sealed_rows"),
            opened.selectExpr("commitmentindex", "1 AS opened_rows", "l1_matches"),
            tables.settled.selectExpr("commitmentindex", "1 AS processed_rows"),
        ]
    )
    status_exprs = (
        F.when(F.col(count_col) == 0, status) for count_col, status in STAGES.items()
    )
    return (
        stage_events.filter("commitmentindex IS NOT NULL")
        .groupBy("commitmentindex")
        .agg(*(sum_or_zero(count_col).alias(count_col) for count_col in STAGES))
        .withColumn("status", F.coalesce(*status_exprs, F.lit("complete")))
    )


@job
def version_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commitments whose v1 and v2 events conflict, and report which takes precedence."""
    openings = all_openings(*read_tables(spark, data_dir, OPENED_V1, OPENED_V2))
    terms = F.struct(*OPENING_TERMS)
    sort_key = F.struct(*opening_sort_order())
    terms_by_version = (
        openings.dropna(subset=OPENING_KEY)
        .groupBy(*OPENING_KEY)
        .agg(
            F.max_by(terms, F.when(F.col("version") == 1, sort_key)).alias("v1"),
            F.max_by(terms, F.when(F.col("version") == 2, sort_key)).alias("v2"),
            F.max_by("version", sort_key).alias("winner"),
        )
    )
    diff_sql = ", ".join(
        f"IF(v1.{term} <=> v2.{term}, NULL, '{term}')" for term in OPENING_TERMS
    )
    return terms_by_version.filter("v1 != v2").selectExpr(
        *OPENING_KEY,
        f"concat_ws(',', {diff_sql}) AS differing",
        "v1.bid AS v1_bid",
        "v2.bid AS v2_bid",
        "winner",
    )


@job
def reorged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find L1 transactions seen in multiple blocks, and count the affected rows and commitments."""
    transactions, l1 = read_tables(spark, data_dir, TRANSACTIONS, L1_TRANSACTIONS)
    reorged = (
        filter_l1_transactions(transactions)
        .groupBy("hash")
        .agg(
            F.count_distinct("block_number").alias("blocks"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
        )
        .filter("blocks > 1")
    )
    stored_counts = (
        skew_join(l1.select("hash", "block_number"), reorged, ["hash"])
        .groupBy("hash")
        .agg(
            F.count("*").alias("stored_rows"),
            F.expr("count_if(block_number < last_block) AS stale_rows"),
        )
    )
    commitments = with_promised_hash(read_opened_commitments(spark, data_dir)).groupBy(
        "hash"
    )
    commitments = commitments.agg(F.count("*").alias("commitments"))
    return (
        reorged.join(stored_counts, "hash", "left")
        .join(commitments, "hash", "left")
        .fillna(0)
    )
