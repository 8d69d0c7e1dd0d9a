"""An archive that stores every landed log exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sealbook.jobs import job
from sealbook.operators.frames import empty
from sealbook.schemas import LOGS, LOG_KEY, SCHEMAS
from sealbook.sources.tables import stream_table
from sealbook.store import Store
from sealbook.store.blocks import BlockTable
from sealbook.streaming.cycles import await_termination, start_micro_batch_query


def archive_table(store: Store) -> BlockTable:
    """Return the table of full log records, partitioned by chain and block range."""
    return store.keyed_table("archive/logs", LOG_KEY, ["chain"])


def start_log_archive(
    store: Store, logs: DataFrame, continuous: bool = False
) -> StreamingQuery:
    """Start a query that archives each log once, even if it arrives late or is replayed.

    Watermark-based deduplication would evict old keys, so logs are deduplicated against the
    archive itself. Each micro-batch reads only the keys in its own block range.
    """
    archive = archive_table(store)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.report(
            "log_archive",
            [{"cycle_no": batch_id, "inserted": archive.append(batch_df)}],
        )

    return start_micro_batch_query(
        store, "log_archive", logs, process_batch, continuous
    )


@job
def stream_replay_dedup(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    continuous: bool = False,
    files_per_cycle: int | None = None,
) -> DataFrame:
    """Stream all landed logs, configured or not, into the archive and return the archived logs."""
    store = Store(spark, store_dir)
    logs = stream_table(spark, data_dir, LOGS, files_per_cycle)
    await_termination(start_log_archive(store, logs, continuous))
    archive = archive_table(store)
    logs = archive.read() if archive.exists() else empty(spark, SCHEMAS[LOGS])
    return logs.select(
        "chain", "block_number", "log_index", "hash", "topic0", "seen_at"
    )
