"""Streaming join of opened commitments and L1 transactions, which may arrive in either order.

No watermark is used. Requested hashes and received transactions are kept in separate state
tables, both sorted by hash, and each micro-batch looks up only the hashes it has new rows for.
"""

from collections.abc import Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sealbook.functions.hexadecimal import ensure_hex_prefix
from sealbook.jobs import job
from sealbook.operators.frames import empty, union_by_name
from sealbook.operators.joins import filter_by_values, skew_join, anti_join
from sealbook.plans.ingest.l1 import (
    filter_l1_transactions,
    store_transactions,
    read_stored_lookups,
    read_stored_transactions,
)
from sealbook.plans.ingest.stored import import_tables
from sealbook.schemas import L1_TRANSACTIONS, TRANSACTIONS
from sealbook.scratch import staged
from sealbook.sources.tables import stream_table
from sealbook.store import Store
from sealbook.store.blocks import BlockTable
from sealbook.store.derived import DerivedTable
from sealbook.store.versions import get_table_versions, get_processed_versions
from sealbook.streaming.cycles import (
    merged,
    await_termination,
    separated,
    start_micro_batch_query,
    stream_openings,
)

HASH = ["hash"]

_REQUESTS_SCHEMA = "hash string, openings bigint, asked_block bigint"


def lookup_status_table(store: Store) -> DerivedTable:
    """Return the table of `status` per requested `hash`. Found hashes stay, as they may arrive again."""
    return store.index("l1_waitlist", "hash")


def received_transactions_table(store: Store) -> DerivedTable:
    """Return the table of received L1 transactions and the L1 table's seed (`founding`) row keys."""
    return store.index("l1_landed", "hash")


def receive_transactions(store: Store, arrived: DataFrame) -> None:
    """Save incoming L1 transactions so that commitments opened later can be matched to them."""
    received_table = received_transactions_table(store)
    received_df = arrived.drop("chain").distinct().withColumn("founding", F.lit(False))
    if not received_table.exists():
        seed_df = read_stored_lookups(store).filter("lookup_no IS NULL")
        seed_df = seed_df.selectExpr("block_number", "hash", "true AS founding")
        received_table.replace(union_by_name([received_df, seed_df]))
    elif not arrived.isEmpty():
        received_table.upsert(received_df, ["hash", "block_number", "founding"])


def match_promised_transactions(
    store: Store, opened_tables: Sequence[BlockTable], arrived: DataFrame
) -> None:
    """Match new opened commitments and the L1 transactions in `arrived` against all rows so far.

    `arrived` must already have been passed to `receive_transactions`. Hashes that the L1 table
    was seeded with are skipped. The status table is written last, along with the versions of
    `opened_tables` it covers, so an interrupted micro-batch is reprocessed in full.
    """
    status_table = lookup_status_table(store)
    received_df = received_transactions_table(store).read()
    processed_versions = get_processed_versions([status_table], opened_tables)
    versions = get_table_versions(opened_tables)
    requests_df = _read_requests_since(store.spark, opened_tables, processed_versions)
    with ExitStack() as stack:

        def stage(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(df))

        if processed_versions:
            affected_hashes_df = stage(
                union_by_name([requests_df, arrived]).select(*HASH).distinct()
            )
            requests_df = union_by_name(
                [
                    requests_df,
                    filter_by_values(status_table.read(), affected_hashes_df, "hash"),
                ]
            )
        agg_exprs = F.sum("openings").alias("openings"), F.min("asked_block").alias(
            "asked_block"
        )
        requests_df = stage(requests_df.groupBy(*HASH).agg(*agg_exprs))
        candidates_df = stage(filter_by_values(received_df, requests_df, "hash"))
        seed_df = candidates_df.filter("founding")
        matched_df = anti_join(candidates_df, seed_df, HASH).drop("founding")
        store.report(
            "l1_lookups", [{"inserted": store_transactions(store, matched_df)}]
        )

        status_df = _with_status(anti_join(requests_df, seed_df, HASH), matched_df)
        if processed_versions:
            status_table.upsert(status_df, HASH, versions=versions)
        else:
            status_table.replace(status_df, versions=versions)


def _read_requests_since(
    spark: SparkSession,
    opened_tables: Sequence[BlockTable],
    processed_versions: Mapping[str, int] | None,
) -> DataFrame:
    def read_requests(table: BlockTable) -> DataFrame:
        df = (
            table.added_since(processed_versions[table.folder.name])
            if processed_versions
            else table.read()
        )
        return df.filter("txnhash IS NOT NULL").select(
            ensure_hex_prefix(F.col("txnhash")).alias("hash"),
            F.lit(1).alias("openings"),
            F.col("block_number").alias("asked_block"),
        )

    return union_by_name(
        [
            empty(spark, _REQUESTS_SCHEMA),
            *(read_requests(table) for table in opened_tables if table.exists()),
        ]
    )


def _with_status(requests_df: DataFrame, l1_df: DataFrame) -> DataFrame:
    l1_stats_df = l1_df.groupBy(*HASH).agg(
        F.count("*").alias("n"), F.max("block_number").alias("l1_block")
    )
    requests_df = requests_df.select(*HASH, "openings", "asked_block")
    return skew_join(requests_df, l1_stats_df, HASH, "left").selectExpr(
        *requests_df.columns,
        "coalesce(n, 0) AS l1_rows",
        "l1_block",
        "IF(n IS NULL, 'awaited', 'found') AS status",
    )


def start_l1_loader(
    store: Store,
    opened_df: DataFrame,
    transactions_df: DataFrame,
    continuous: bool = False,
) -> StreamingQuery:
    """Start the query that stores an L1 transaction once it and its opened commitment both arrive."""
    requests_table = store.keyed_table(
        "archive/promises", ["block_number", "hash", "version"], []
    )
    streams = {
        "promises": opened_df.select(*requests_table.key, "txnhash"),
        "l1": filter_l1_transactions(transactions_df),
    }

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with separated(batch_df, streams) as source_dfs:
            requests_table.append(source_dfs["promises"])
            receive_transactions(store, source_dfs["l1"])
            match_promised_transactions(store, [requests_table], source_dfs["l1"])

    return start_micro_batch_query(
        store, "l1_waitlist", merged(streams), process_batch, continuous
    )


def _run_loader(
    store: Store, data_dir: str, continuous: bool, files_per_cycle: int | None
) -> None:
    import_tables(store, data_dir, [L1_TRANSACTIONS])
    opened_df = stream_openings(store.spark, data_dir, files_per_cycle)
    transactions_df = stream_table(store.spark, data_dir, TRANSACTIONS, files_per_cycle)
    await_termination(start_l1_loader(store, opened_df, transactions_df, continuous))


@job
def stream_l1_enrichment(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    continuous: bool = False,
    files_per_cycle: int | None = None,
) -> DataFrame:
    """Stream opened commitments, look up the transactions they reference, and return the L1 table."""
    store = Store(spark, store_dir)
    _run_loader(store, data_dir, continuous, files_per_cycle)
    return read_stored_transactions(store)


@job
def stream_l1_waitlist(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    continuous: bool = False,
    files_per_cycle: int | None = None,
) -> DataFrame:
    """Run the streaming L1 loader, and return each requested hash as `awaited` or `found`."""
    store = Store(spark, store_dir)
    _run_loader(store, data_dir, continuous, files_per_cycle)
    requests_df = lookup_status_table(store).read(else_empty=_REQUESTS_SCHEMA)
    return _with_status(requests_df, store.rows(L1_TRANSACTIONS)).withColumnRenamed(
        "hash", "lookup_hash"
    )
