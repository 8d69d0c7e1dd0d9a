"""Repair a store: backfill rows skipped by watermarks and remove rows orphaned by reorgs."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.decoding.configs import EventConfig, read_configs
from sealbook.decoding.logs import event_filter_sql
from sealbook.functions.filters import any_of
from sealbook.jobs import job
from sealbook.operators.frames import union_by_name
from sealbook.operators.joins import skew_join, semi_join
from sealbook.operators.keys import last_per_key
from sealbook.operators.parallel import run_concurrently
from sealbook.plans.commitments.lifecycle import all_openings
from sealbook.plans.commitments.views import publish_views
from sealbook.plans.ingest.events import (
    load_events,
    raise_if_failed,
    read_stored_events,
)
from sealbook.plans.ingest.l1 import (
    get_lookup_hashes,
    filter_l1_transactions,
    store_transactions,
)
from sealbook.plans.ingest.stored import import_tables
from sealbook.schemas import (
    L1_TRANSACTIONS,
    LOGS,
    OPENED_V1,
    OPENED_V2,
    STORED_EVENTS,
    STORED_TABLES,
    TRANSACTIONS,
)
from sealbook.scratch import materialize, staged
from sealbook.sources.tables import read_tables
from sealbook.store import Store

REORG_QUARANTINE = "reorganised_l1_transactions"

_MIN_BLOCK_NUMBER = -(2**63)


def backfill_events(
    store: Store,
    logs: DataFrame,
    transactions: DataFrame,
    configs: Sequence[EventConfig],
) -> None:
    """Load missing logs up to each table's highest block, leaving the rest to incremental loads."""

    def build_backfill_filter(config: EventConfig) -> str:
        max_block = store.rows(config.table_name).agg(F.max("block_number")).first()[0]
        return (
            "false"
            if max_block is None
            else f"{event_filter_sql(config)} AND block_number <= {max_block}"
        )

    backfill_logs = logs.filter(
        any_of(run_concurrently(store.spark, build_backfill_filter, configs))
    )
    configs = [replace(config, start_block=_MIN_BLOCK_NUMBER) for config in configs]
    raise_if_failed(
        load_events(store, backfill_logs, transactions, configs, reject_null_keys=False)
    )


def _with_stored_block(df: DataFrame, stored_l1: DataFrame) -> DataFrame:
    """Add `stored_block`, the highest block number in the L1 table for each row's hash."""
    latest_blocks = stored_l1.groupBy("hash").agg(
        F.max("block_number").alias("stored_block")
    )
    return skew_join(df, latest_blocks, ["hash"], "left")


def backfill_transactions(store: Store, transactions: DataFrame) -> None:
    """Backfill the latest row of each transaction that is stored or referenced by an opening."""
    stored_l1 = store.rows(L1_TRANSACTIONS)
    lookup_hashes = get_lookup_hashes(
        all_openings(store.rows(OPENED_V1), store.rows(OPENED_V2))
    )
    candidates = semi_join(
        filter_l1_transactions(transactions),
        union_by_name([stored_l1.select("hash"), lookup_hashes]),
        ["hash"],
    )
    latest = _with_stored_block(
        last_per_key(candidates, ["hash"], ["block_number"]), stored_l1
    )
    missing = latest.filter("stored_block IS NULL OR stored_block < block_number")
    with staged(missing.drop("chain", "stored_block")) as new_transactions:
        store_transactions(store, new_transactions)


def drop_reorganised_transactions(store: Store) -> DataFrame:
    """Quarantine, delete and return the L1 rows whose hash is also stored in a higher block."""
    table = store.table(L1_TRANSACTIONS)
    if not table.exists():
        return store.rows(L1_TRANSACTIONS)
    superseded = _with_stored_block(table.read(), table.read()).filter(
        "block_number < stored_block"
    )
    superseded = materialize(
        superseded.withColumnRenamed("stored_block", "moved_to_block")
    )
    if not superseded.isEmpty():
        # Quarantine before deleting, because a retry cannot find rows that are already deleted.
        store.quarantine(REORG_QUARANTINE).upsert(superseded, table.key)
        table.remove(superseded)
    return superseded


@job
def store_repair(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill events and L1 rows skipped by watermarks, drop reorganised rows, and republish.

    Returns the rows that this run added or removed. Each step derives its pending work from
    the store, so the job is idempotent and a rerun completes an interrupted repair.
    """
    store = Store(spark, store_dir)
    configs = read_configs(spark, data_dir, only=STORED_EVENTS)
    logs, transactions = read_tables(spark, data_dir, LOGS, TRANSACTIONS)
    import_tables(store, data_dir, STORED_TABLES)
    start_versions = {name: store.table(name).version() for name in STORED_TABLES}

    backfill_events(store, logs, transactions, configs)
    backfill_transactions(store, transactions)
    dropped = drop_reorganised_transactions(store)
    publish_views(store)

    l1_columns = ["*", f"'{L1_TRANSACTIONS}' AS table_name", "hash AS row_key"]
    added = store.rows(L1_TRANSACTIONS, since=start_versions[L1_TRANSACTIONS])
    changes = {
        "add_event": read_stored_events(store, configs, since=start_versions),
        "add_tx": added.selectExpr(*l1_columns),
        "drop_tx": dropped.selectExpr(*l1_columns),
    }
    change_log = union_by_name(
        df.withColumn("action", F.lit(action)) for action, df in changes.items()
    )
    return change_log.select(
        "table_name", "block_number", "row_key", "action", "timestamp", "params"
    )
