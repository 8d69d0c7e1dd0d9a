"""Trace funding paths and rank addresses in the L1 payment graph."""

from pyspark.sql import DataFrame, SparkSession

from sealbook.functions.integers import exact_sum
from sealbook.jobs import job
from sealbook.operators.graphs import find_nearest_sources, page_rank
from sealbook.plans.commitments.lifecycle import all_openings
from sealbook.plans.ingest.enrich import deduplicate_transactions
from sealbook.plans.ingest.l1 import filter_l1_transactions
from sealbook.schemas import OPENED_V1, OPENED_V2, SEALED, TRANSACTIONS
from sealbook.sources.tables import read_table, read_tables

RANK_ITERATIONS = 20
RANK_DAMPING = 0.85


def filter_l1_payments(transactions: DataFrame) -> DataFrame:
    """Return the L1 transactions that transfer value to an address, without deduplicating."""
    return filter_l1_transactions(transactions).filter(
        "value_wei > 0 AND to_addr IS NOT NULL"
    )


def find_funded_addresses(transactions: DataFrame, sealed: DataFrame) -> DataFrame:
    """Return the nearest committer for each address (`bidder`) reachable from one by payments."""
    edges = filter_l1_payments(transactions).select("from_addr", "to_addr")
    reachable = find_nearest_sources(edges, sealed.select("committer").dropna())
    return reachable.selectExpr("node AS bidder", "hops", "source AS nearest_committer")


@job
def provider_funding_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace payments from committers to bidders, to find bidders that a committer may fund."""
    transactions, sealed, *opened = read_tables(
        spark, data_dir, TRANSACTIONS, SEALED, OPENED_V1, OPENED_V2
    )
    bidders = all_openings(*opened).select("bidder").dropna().distinct()
    return bidders.join(find_funded_addresses(transactions, sealed), "bidder", "left")


@job
def address_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score L1 addresses with PageRank on the value-weighted payment graph."""
    payments = filter_l1_payments(read_table(spark, data_dir, TRANSACTIONS)).filter(
        "to_addr != from_addr"
    )
    edges = (
        deduplicate_transactions(payments, "from_addr", "to_addr", "value_wei")
        .groupBy("from_addr", "to_addr")
        .agg(exact_sum("value_wei"))
    )
    return page_rank(edges, RANK_ITERATIONS, RANK_DAMPING).toDF(
        "address", "score", "payers"
    )
