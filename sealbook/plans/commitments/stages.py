"""Queries on intermediate lifecycle stages; `preconf_txs` holds only fully matched commitments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.functions.bids import decay_multiplier, decayed_bid_eth, wei_to_eth
from sealbook.functions.hexadecimal import clean_hash, prepend_hex_prefix
from sealbook.functions.times import epoch_to_timestamp
from sealbook.jobs import job
from sealbook.operators.joins import anti_join
from sealbook.plans.commitments.lifecycle import (
    COMMITMENT_KEY,
    DECAY_TIMES,
    OPENED_COLUMNS,
    Lifecycle,
    all_openings,
    build_preconfs,
    with_sealing,
)
from sealbook.schemas import OPENED_V1, OPENED_V2
from sealbook.sources.tables import read_tables


@job
def union_event_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the openings of both event versions into one schema, including superseded rows."""
    openings = all_openings(*read_tables(spark, data_dir, OPENED_V1, OPENED_V2))
    return openings.select("version", "block_number", "hash", *OPENED_COLUMNS)


@job
def unsettled_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the commitments that are sealed and opened but not settled, with their bid values."""
    tables = Lifecycle.read(spark, data_dir)
    decay_cols = [F.col(name) for name in DECAY_TIMES]
    unsettled = anti_join(tables.opened(), tables.settled, COMMITMENT_KEY)
    return with_sealing(unsettled, tables.sealed).select(
        "commitmentindex",
        "committer",
        "txnhash",
        "bidder",
        epoch_to_timestamp(F.col("dispatchtimestamp")).alias("dispatched_at"),
        wei_to_eth(F.col("bid")).alias("bid_eth"),
        decay_multiplier(*decay_cols).alias("decay_multiplier"),
        decayed_bid_eth(F.col("bid"), *decay_cols).alias("decayed_bid_eth"),
    )


@job
def misspelled_preconfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rows missing from `preconf_txs` only due to a prefixed, padded or uppercase hash."""
    tables = Lifecycle.read(spark, data_dir)
    txnhash = F.col("txnhash")
    noncanonical = tables.opened().filter(
        clean_hash(txnhash) != prepend_hex_prefix(txnhash)
    )
    return build_preconfs(
        tables.sealed, noncanonical, tables.settled, tables.l1, clean_hash
    )
