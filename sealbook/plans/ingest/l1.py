"""Look up and load the L1 transactions referenced by commitments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.functions.hexadecimal import (
    clean_hash,
    ensure_hex_prefix,
    prepend_hex_prefix,
)
from sealbook.jobs import job
from sealbook.operators.frames import from_records
from sealbook.operators.joins import skew_join
from sealbook.operators.packing import apply_with_packed_hex
from sealbook.plans.commitments.lifecycle import (
    all_openings,
    consolidate,
    read_opened_commitments,
)
from sealbook.plans.ingest.enrich import deduplicate_transactions
from sealbook.plans.ingest.stored import import_tables, get_table_watermarks
from sealbook.schemas import (
    L1_CHAIN,
    L1_TRANSACTIONS,
    OPENED_V1,
    OPENED_V2,
    TRANSACTIONS,
)
from sealbook.scratch import materialize, staged
from sealbook.sources.tables import has_tables, read_table, read_tables
from sealbook.store import Store
from sealbook.store.blocks import COMPRESSION


def filter_l1_transactions(transactions: DataFrame) -> DataFrame:
    """Filter raw transactions to the L1 chain. Duplicates are not removed."""
    return transactions.filter(F.col("chain") == L1_CHAIN)


def get_lookup_hashes(openings: DataFrame) -> DataFrame:
    """Return distinct non-null `txnhash` values as `hash`, adding the hex prefix if missing."""
    return (
        openings.select(ensure_hex_prefix(F.col("txnhash")).alias("hash"))
        .dropna()
        .distinct()
    )


def find_transactions(transactions: DataFrame, hashes: DataFrame) -> DataFrame:
    """Return the L1 transactions that exactly match `hashes`, one row per hash and block.

    The join runs first, so only matching rows are shuffled for deduplication. Callers should
    stage `hashes` so that Spark has size statistics and can broadcast a small set.
    """
    matches = skew_join(
        filter_l1_transactions(transactions), hashes.select("hash"), ["hash"], "semi"
    )
    return deduplicate_transactions(matches).drop("chain")


def store_transactions(store: Store, matches: DataFrame) -> int:
    """Append the transactions whose key is not stored yet, and return the inserted row count.

    New rows get a `lookup_no` greater than that of any earlier lookup.
    """
    table = store.table(L1_TRANSACTIONS)
    return table.append(
        matches.selectExpr("*", f"{table.version()}L AS lookup_no"), unique=True
    )


def read_stored_lookups(store: Store) -> DataFrame:
    """Read the L1 table with `lookup_no`, which is null for rows from the initial import."""
    return store.rows(L1_TRANSACTIONS, also="lookup_no bigint")


def read_stored_transactions(store: Store) -> DataFrame:
    """Read the L1 table. `is_new` flags rows added by lookups rather than the initial import."""
    return read_stored_lookups(store).selectExpr(
        "block_number",
        "hash",
        "timestamp",
        "extra_data",
        "lookup_no IS NOT NULL AS is_new",
    )


def get_openings_above_watermark(
    opened_v1: DataFrame, opened_v2: DataFrame, watermark: int
) -> DataFrame:
    """Return the consolidated openings whose target block is above the L1 table's watermark.

    Openings at or below the watermark never take precedence over those above it, so they are
    filtered out at the scan. Openings with a null block take precedence over all others, so
    they must be included in the consolidation.
    """
    candidate_filter = f"blocknumber > {watermark} OR blocknumber IS NULL"
    opened = consolidate(
        opened_v1.filter(candidate_filter), opened_v2.filter(candidate_filter)
    )
    return opened.filter(f"blocknumber > {watermark}")


def l1_mark(spark: SparkSession, data_dir: str) -> int:
    """Return the watermark of the L1 table in a data directory or store."""
    return get_table_watermarks(Store(spark, data_dir), [L1_TRANSACTIONS], data_dir)[
        L1_TRANSACTIONS
    ]


def fetch_transactions_by_hash(
    store: Store, hashes: DataFrame, transactions: DataFrame
) -> int:
    """Look up and store transactions by hash, and return the inserted row count.

    If `hashes` is empty, the transactions are not scanned.
    """
    with staged(hashes, compression=COMPRESSION) as staged_hashes:
        if staged_hashes.isEmpty():
            return 0
        matches = apply_with_packed_hex(
            find_transactions, transactions, staged_hashes, keep=["chain"]
        )
        with staged(matches, compression=COMPRESSION) as staged_matches:
            return store_transactions(store, staged_matches)


def fetch_promised_transactions(
    store: Store, opened_v1: DataFrame, opened_v2: DataFrame, transactions: DataFrame
) -> int:
    """Load the transactions of openings above the watermark, and return the inserted row count."""
    watermark = store.table(L1_TRANSACTIONS).mark()
    pending_hashes = get_lookup_hashes(
        get_openings_above_watermark(opened_v1, opened_v2, watermark)
    )
    inserted = fetch_transactions_by_hash(store, pending_hashes, transactions)
    store.report("l1_lookups", [{"mark": watermark, "inserted": inserted}])
    return inserted


@job
def l1_fetch_cycle(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the transactions referenced by newer commitments, and return the full L1 table.

    The lookup is skipped until tables exist for both versions of the opening event.
    """
    store = Store(spark, store_dir)
    import_tables(store, data_dir, [L1_TRANSACTIONS])
    if has_tables(spark, data_dir, OPENED_V1, OPENED_V2):
        fetch_promised_transactions(
            store, *read_tables(spark, data_dir, OPENED_V1, OPENED_V2, TRANSACTIONS)
        )
    return read_stored_transactions(store)


@job
def tx_lookup_by_hash(
    spark: SparkSession, data_dir: str, hashes: str | None = None
) -> DataFrame:
    """Look up L1 transactions by comma-separated hashes, defaulting to those of all openings."""
    if hashes is None:
        requested = all_openings(*read_tables(spark, data_dir, OPENED_V1, OPENED_V2))
    else:
        records = ({"txnhash": tx_hash} for tx_hash in hashes.split(",") if tx_hash)
        requested = from_records(spark, records, "txnhash string")
    return find_transactions(
        read_table(spark, data_dir, TRANSACTIONS), get_lookup_hashes(requested)
    )


@job
def pending_tx_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the commitments' transaction hashes that the next lookup will request."""
    watermark = l1_mark(spark, data_dir)
    return get_openings_above_watermark(
        *read_tables(spark, data_dir, OPENED_V1, OPENED_V2), watermark
    ).select(
        "commitmentindex",
        "txnhash",
        "blocknumber",
        ensure_hex_prefix(F.col("txnhash")).alias("lookup_hash"),
        F.lit(watermark).cast("long").alias("l1_mark"),
    )


def diagnose_unmatched_hashes(
    opened: DataFrame, l1: DataFrame, transactions: DataFrame, watermark: int
) -> DataFrame:
    """Return each commitment `txnhash` that matches no stored L1 row, with the reason."""
    txnhash = F.col("txnhash")
    referenced_hashes = (
        opened.filter(txnhash.isNotNull())
        .groupBy("txnhash")
        .agg(
            F.count("*").alias("commitments"),
            F.max("blocknumber").alias("latest_block"),
        )
    )
    stored_hashes = l1.select("hash").distinct()
    gaps = referenced_hashes.join(
        stored_hashes, prepend_hex_prefix(txnhash) == F.col("hash"), "anti"
    )
    block_count = F.count_distinct("block_number").alias("blocks")
    source_hashes = (
        filter_l1_transactions(transactions).groupBy("hash").agg(block_count)
    )
    reason = (
        F.when(txnhash.contains(","), "bundle")
        .when(F.isnull("blocks"), "not_on_l1")
        .when(F.col("hash") != prepend_hex_prefix(txnhash), "spelling")
        .when(F.col("latest_block") > watermark, "pending")
        .otherwise("missed")
    )
    return gaps.join(
        source_hashes, clean_hash(txnhash) == F.col("hash"), "left"
    ).select(
        "txnhash",
        "commitments",
        F.coalesce("blocks", F.lit(0)).alias("source_rows"),
        reason.alias("reason"),
    )


@job
def l1_gap_backfill(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Diagnose commitment transactions with no L1 row, and backfill those that were missed.

    The incremental lookup never revisits blocks at or below its watermark, so without this job
    a failed lookup would permanently exclude its commitments from `preconf_txs`.
    """
    store = Store(spark, store_dir)
    import_tables(store, data_dir, [L1_TRANSACTIONS])
    l1, transactions = read_tables(spark, data_dir, L1_TRANSACTIONS, TRANSACTIONS)
    watermark = l1_mark(spark, data_dir)
    gaps = materialize(
        diagnose_unmatched_hashes(
            read_opened_commitments(spark, data_dir), l1, transactions, watermark
        )
    )
    missed_hashes = get_lookup_hashes(gaps.filter("reason = 'missed'"))
    store.report(
        "l1_backfills",
        [{"inserted": fetch_transactions_by_hash(store, missed_hashes, transactions)}],
    )
    return gaps
