"""End-to-end pipeline from raw logs to `preconf_txs`, run as a single streaming query."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sealbook.decoding.configs import EventConfig, read_configs
from sealbook.jobs import job
from sealbook.operators.frames import empty
from sealbook.operators.parallel import run_concurrently
from sealbook.plans.commitments.upkeep import read_current_preconfs, update_views
from sealbook.plans.ingest.l1 import filter_l1_transactions
from sealbook.schemas import LOGS, OPENED_V1, OPENED_V2, SCHEMAS, TRANSACTIONS
from sealbook.sources.tables import read_table
from sealbook.store import Store
from sealbook.store.versions import get_table_versions
from sealbook.streaming.cycles import (
    merged,
    await_termination,
    separated,
    start_micro_batch_query,
    stream_tables,
)
from sealbook.streaming.events import raise_if_retries_pending, resume_event_loader
from sealbook.streaming.l1 import (
    match_promised_transactions,
    receive_transactions,
    lookup_status_table,
)


def start_service(
    store: Store,
    streams: Mapping[str, DataFrame],
    read_transactions: Callable[[], DataFrame],
    configs: Sequence[EventConfig],
    continuous: bool = False,
) -> StreamingQuery:
    """Start one query that runs the event loader, L1 loader and view refresh in each micro-batch.

    `streams` holds the log and transaction streams keyed by table name, and new data in either
    triggers a micro-batch. Stopping the query stops all three steps, and they resume from a
    shared checkpoint. Rows written by other jobs in the meantime are processed at startup.
    """
    streams = {
        LOGS: streams[LOGS],
        TRANSACTIONS: filter_l1_transactions(streams[TRANSACTIONS]),
    }
    opened_tables = [store.table(OPENED_V1), store.table(OPENED_V2)]
    load_logs = resume_event_loader(store, read_transactions, configs)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with separated(batch_df, streams) as source_dfs:
            load_tasks = [
                partial(receive_transactions, store, source_dfs[TRANSACTIONS])
            ]
            if not source_dfs[LOGS].isEmpty():
                load_tasks.append(partial(load_logs, source_dfs[LOGS], batch_id))
            run_concurrently(store.spark, call, load_tasks)
            match_promised_transactions(store, opened_tables, source_dfs[TRANSACTIONS])
        update_views(store)

    if lookup_status_table(store).note("versions") not in (
        None,
        get_table_versions(opened_tables),
    ):
        match_promised_transactions(
            store, opened_tables, empty(store.spark, SCHEMAS[TRANSACTIONS])
        )
    update_views(store)
    return start_micro_batch_query(
        store, "whole_service", merged(streams), process_batch, continuous
    )


@job
def stream_logs_to_preconf_txs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    continuous: bool = False,
    files_per_cycle: int | None = None,
) -> DataFrame:
    """Stream raw logs into event tables, run L1 lookups, and return the current `preconf_txs`."""
    store = Store(spark, store_dir)
    configs = read_configs(spark, data_dir)
    streams = stream_tables(spark, data_dir, [LOGS, TRANSACTIONS], files_per_cycle)
    read_transactions = partial(read_table, spark, data_dir, TRANSACTIONS)
    await_termination(
        start_service(store, streams, read_transactions, configs, continuous)
    )
    raise_if_retries_pending(store)
    return read_current_preconfs(store)
