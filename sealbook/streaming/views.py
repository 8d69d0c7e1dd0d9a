"""Streaming queries that refresh the derived tables as source rows arrive."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sealbook.jobs import job
from sealbook.operators.parallel import run_concurrently
from sealbook.plans.commitments.lifecycle import LIFECYCLE_TABLES
from sealbook.plans.commitments.upkeep import (
    counted_openings,
    read_current_preconfs,
    update_opened,
    update_views,
)
from sealbook.schemas import OPENED_V1, OPENED_V2
from sealbook.store import Store
from sealbook.streaming.cycles import (
    merged,
    await_termination,
    separated,
    start_micro_batch_query,
    stream_tables,
)


def _append_all(store: Store, source_dfs: Mapping[str, DataFrame]) -> None:
    run_concurrently(
        store.spark, lambda name: store.table(name).append(source_dfs[name]), source_dfs
    )


def start_opened_upsert(
    store: Store, streams: Mapping[str, DataFrame], continuous: bool = False
) -> StreamingQuery:
    """Upsert consolidated opened commitments from one stream per version, keyed by table name."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with separated(batch_df, streams) as source_dfs:
            _append_all(store, source_dfs)
        update_opened(store)

    return start_micro_batch_query(
        store, "opened_upsert", merged(streams), process_batch, continuous
    )


def start_view_refresh(
    store: Store, streams: Mapping[str, DataFrame], continuous: bool = False
) -> StreamingQuery:
    """Refresh both derived tables from one stream per lifecycle table, keyed by table name."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with separated(batch_df, streams) as source_dfs:
            _append_all(store, source_dfs)
        update_views(store)

    update_views(store)
    return start_micro_batch_query(
        store, "view_refresh", merged(streams), process_batch, continuous
    )


@job
def stream_opened_upsert(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    continuous: bool = False,
    files_per_cycle: int | None = None,
) -> DataFrame:
    """Stream v1 and v2 opened events, upserting one current row per commitment and hash."""
    store = Store(spark, store_dir)
    streams = stream_tables(spark, data_dir, [OPENED_V1, OPENED_V2], files_per_cycle)
    await_termination(start_opened_upsert(store, streams, continuous))
    return counted_openings(store)


@job
def stream_view_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    continuous: bool = False,
    files_per_cycle: int | None = None,
) -> DataFrame:
    """Stream the five lifecycle tables into `preconf_txs`, handling out-of-order rows."""
    store = Store(spark, store_dir)
    streams = stream_tables(spark, data_dir, LIFECYCLE_TABLES, files_per_cycle)
    await_termination(start_view_refresh(store, streams, continuous))
    return read_current_preconfs(store)
