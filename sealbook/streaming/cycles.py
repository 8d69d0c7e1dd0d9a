"""Helpers for running micro-batch streaming queries."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sealbook.functions.times import CYCLE_SECONDS
from sealbook.operators.frames import union_by_name
from sealbook.plans.commitments.lifecycle import all_openings
from sealbook.schemas import OPENED_V1, OPENED_V2
from sealbook.scratch import staged
from sealbook.sources.tables import stream_table
from sealbook.store import Store
from sealbook.store.derived import DerivedTable

MicroBatchHandler = Callable[[DataFrame, int], None]


def start_micro_batch_query(
    store: Store,
    name: str,
    stream: DataFrame,
    batch_handler: MicroBatchHandler,
    continuous: bool,
) -> StreamingQuery:
    """Start a query that calls `batch_handler(batch_df, batch_id)` for each micro-batch.

    The query resumes from the checkpoint saved under `name`. With `continuous`, it triggers every
    30 seconds until stopped. Otherwise it processes the input available at startup and ends.
    """
    interval = f"{CYCLE_SECONDS} seconds"
    trigger = {"processingTime": interval} if continuous else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", (store.folder / f"progress/{name}").path)
        .trigger(**trigger)
        .foreachBatch(batch_handler)
        .start()
    )


def await_termination(query: StreamingQuery) -> None:
    """Wait for a streaming query to terminate, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def stream_tables(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str],
    files_per_cycle: int | None,
) -> dict[str, DataFrame]:
    """Read tables from a data directory as streaming DataFrames, keyed by table name."""
    return {
        name: stream_table(spark, data_dir, name, files_per_cycle) for name in names
    }


def stream_openings(
    spark: SparkSession, data_dir: str, files_per_cycle: int | None
) -> DataFrame:
    """Read both versions of the opening event as a single stream."""
    streams = stream_tables(spark, data_dir, [OPENED_V1, OPENED_V2], files_per_cycle)
    return all_openings(*streams.values())


def merged(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union streams, tagged by source, so that they share micro-batches and one checkpoint."""
    return union_by_name(
        df.withColumn("source", F.lit(name)) for name, df in streams.items()
    )


@contextmanager
def separated(
    rows: DataFrame, streams: Mapping[str, DataFrame]
) -> Iterator[dict[str, DataFrame]]:
    """Stage a micro-batch of `merged(streams)` once and yield one DataFrame per source."""
    # Each file comes from one source, so the filter skips the others using Parquet statistics.
    with staged(rows) as staged_df:
        yield {
            name: staged_df.filter(f"source = '{name}'").selectExpr(*stream.columns)
            for name, stream in streams.items()
        }


def is_applied(table: DerivedTable, batch_id: int) -> bool:
    """Return whether an aggregate table already includes a micro-batch, to avoid double counting.

    The batch ID must be committed with the aggregates under the metadata key `cycle_no`.
    """
    last_batch_id = table.note("cycle_no")
    if last_batch_id is not None and last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.folder.path} is ahead of the stream's saved progress"
        )
    return last_batch_id == batch_id
