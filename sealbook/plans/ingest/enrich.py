"""Enrich logs with transaction and block fields."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.decoding.configs import MAX_CONFIGS
from sealbook.jobs import job
from sealbook.operators.frames import collect_small
from sealbook.operators.joins import skew_join
from sealbook.schemas import LOGS, LOG_KEY, TRANSACTIONS, TRANSACTION_KEY
from sealbook.sources.tables import read_tables

# Maximum log count at which the list of their blocks is still small enough to broadcast.
BROADCAST_LOGS = 500_000


def deduplicate_transactions(transactions: DataFrame, *fields: str) -> DataFrame:
    """Return distinct transactions with their key and the given fields (all by default)."""
    fields = fields or [
        name for name in transactions.columns if name not in TRANSACTION_KEY
    ]
    return transactions.selectExpr(*TRANSACTION_KEY, *fields).distinct()


def with_transaction(
    logs: DataFrame, transactions: DataFrame, *fields: str
) -> DataFrame:
    """Left join transaction fields onto logs, without dropping or duplicating any log."""
    return skew_join(
        logs, deduplicate_transactions(transactions, *fields), TRANSACTION_KEY, "left"
    )


def prune_transactions(transactions: DataFrame, logs: DataFrame) -> DataFrame:
    """Filter transactions to the blocks covered by a batch of configured logs.

    This avoids shuffling the chain's full history on every cycle. The block range filter is
    pushed down to the scan. A single late log can make that range wide, so small batches also
    use a broadcast semi join on their exact blocks.
    """
    block_ranges = logs.groupBy("chain").agg(
        F.min("block_number"), F.max("block_number"), F.count("*")
    )
    block_ranges = collect_small(block_ranges, MAX_CONFIGS, "chains")
    range_filters = (
        (F.col("chain") == chain) & F.col("block_number").between(min_block, max_block)
        for chain, min_block, max_block, _ in block_ranges
    )
    pruned_transactions = transactions.filter(reduce(or_, range_filters, F.lit(False)))
    if sum(count for *_, count in block_ranges) > BROADCAST_LOGS:
        return pruned_transactions
    blocks = logs.select("chain", "block_number")
    return pruned_transactions.join(F.broadcast(blocks), blocks.columns, "semi")


@job
def enrich_logs_tx_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every raw log, configured or not, with its transaction and block fields."""
    logs, transactions = read_tables(spark, data_dir, LOGS, TRANSACTIONS)
    fields = ["from_addr", "to_addr", "value_wei", "timestamp", "extra_data"]
    enriched = with_transaction(
        logs.select(*LOG_KEY, "hash").distinct(), transactions, "true AS found", *fields
    )
    return enriched.selectExpr(
        "chain",
        "block_number",
        "log_index",
        "hash",
        "found IS NOT NULL AS tx_found",
        *fields,
    )
