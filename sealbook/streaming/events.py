"""Streaming ingestion of raw logs into event tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sealbook.decoding.configs import EventConfig, read_configs
from sealbook.decoding.logs import join_event_configs
from sealbook.jobs import job
from sealbook.operators.frames import empty
from sealbook.plans.ingest.events import (
    event_batch,
    get_event_watermarks,
    read_stored_events,
)
from sealbook.plans.ingest.stored import import_tables
from sealbook.schemas import LOGS, LOG_COLUMNS, SCHEMAS, STORED_EVENTS, TRANSACTIONS
from sealbook.sources.tables import read_table, stream_table
from sealbook.store import Store
from sealbook.streaming.cycles import (
    MicroBatchHandler,
    await_termination,
    start_micro_batch_query,
)

RETRY_TABLE = "logs_to_retry"


def resume_event_loader(
    store: Store,
    read_transactions: Callable[[], DataFrame],
    configs: Sequence[EventConfig],
    skip_late: bool = False,
) -> MicroBatchHandler:
    """Retry logs that earlier runs failed to write, and return the micro-batch handler.

    `read_transactions` is called for every micro-batch to pick up new files. Logs with a missing
    key are quarantined individually, so the output does not depend on batch boundaries. If the
    write for one event fails, the others continue, and its logs are saved and retried in each
    later micro-batch. With `skip_late`, logs at or below their table's watermark are skipped, as
    in batch ingestion.
    """
    retry_table = store.derived(RETRY_TABLE)

    def process_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        pending_events = retry_table.note("events")
        logs_df = (
            batch_df.unionByName(retry_table.read()) if pending_events else batch_df
        )
        watermarks = get_event_watermarks(store, configs) if skip_late else None
        with event_batch(logs_df, read_transactions(), configs, watermarks) as batch:
            results = batch.write(store)
        failed_configs = [
            config
            for config, result in zip(configs, results)
            if result.status == "failed"
        ]
        if failed_configs or pending_events:
            retry_df = join_event_configs(logs_df, failed_configs).selectExpr(
                *LOG_COLUMNS
            )
            retry_table.replace(
                retry_df, events=[config.table_name for config in failed_configs]
            )
        store.report(
            "event_loads",
            ({"cycle_no": batch_id, **result._asdict()} for result in results),
        )

    if retry_table.note("events"):
        process_batch(empty(store.spark, SCHEMAS[LOGS]), None)
    return process_batch


def start_event_loader(
    store: Store,
    logs_df: DataFrame,
    read_transactions: Callable[[], DataFrame],
    configs: Sequence[EventConfig],
    continuous: bool = False,
    skip_late: bool = False,
) -> StreamingQuery:
    """Start the streaming query that maintains one table per event."""
    process_batch = resume_event_loader(store, read_transactions, configs, skip_late)
    return start_micro_batch_query(
        store, "event_loader", logs_df, process_batch, continuous
    )


def raise_if_retries_pending(store: Store) -> None:
    """Raise RuntimeError if any logs are pending retry, since the event tables are incomplete."""
    if pending_events := store.derived(RETRY_TABLE).note("events"):
        raise RuntimeError(
            f"could not write {', '.join(pending_events)}; run the job again"
        )


@job
def stream_event_ingest(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    continuous: bool = False,
    files_per_cycle: int | None = None,
    skip_late: bool = False,
) -> DataFrame:
    """Stream raw logs into one table per event, and return the stored events.

    With `skip_late`, logs at or below their table's watermark are skipped.
    """
    store = Store(spark, store_dir)
    configs = read_configs(spark, data_dir)
    logs_df = stream_table(spark, data_dir, LOGS, files_per_cycle)
    read_transactions = partial(read_table, spark, data_dir, TRANSACTIONS)
    await_termination(
        start_event_loader(
            store, logs_df, read_transactions, configs, continuous, skip_late
        )
    )
    raise_if_retries_pending(store)
    return read_stored_events(store, configs)


@job
def stream_replay_and_late_data(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream logs above each table's watermark into the stored tables, and return the added rows.

    The raw logs overlap the stored block range. Both replayed and late logs are skipped.
    """
    store = Store(spark, store_dir)
    configs = read_configs(spark, data_dir)
    import_tables(store, data_dir, STORED_EVENTS)
    initial_versions = {
        config.table_name: store.table(config.table_name).version()
        for config in configs
    }
    stream_event_ingest(spark, data_dir, store.folder.path, skip_late=True)
    return read_stored_events(store, configs, since=initial_versions)
