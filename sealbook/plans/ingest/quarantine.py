"""Quarantine logs that cannot be decoded or have a null key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.decoding.configs import read_configs
from sealbook.decoding.logs import decode_logs
from sealbook.jobs import job
from sealbook.schemas import LOGS, LOG_COLUMNS, LOG_KEY
from sealbook.scratch import materialize
from sealbook.sources.tables import read_table
from sealbook.store import Store
from sealbook.store.blocks import BlockTable

QUARANTINE_COLUMNS = [*LOG_COLUMNS, "event_name", "reason"]


def bad_log_table(store: Store) -> BlockTable:
    """Return the quarantine table, which holds each full log with `event_name` and `reason`."""
    return store.keyed_table("quarantine/logs", [*LOG_KEY, "event_name"], ["chain"])


def quarantine_logs(store: Store, bad_logs: DataFrame) -> DataFrame:
    """Idempotently quarantine decoded logs that have a `reason`, and return them deduplicated."""
    bad_logs = materialize(bad_logs.selectExpr(*QUARANTINE_COLUMNS).distinct())
    bad_log_table(store).append(bad_logs, unique=True)
    return bad_logs


@job
def quarantine_bad_logs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the configured logs that are malformed or have a null hash."""
    decoded = decode_logs(
        read_table(spark, data_dir, LOGS), read_configs(spark, data_dir)
    )
    reason = F.expr("coalesce(fault, IF(hash IS NULL, 'null_hash', NULL))")
    bad_logs = decoded.withColumn("reason", reason).filter("reason IS NOT NULL")
    return quarantine_logs(Store(spark, store_dir), bad_logs).select(
        "chain", "block_number", "log_index", "event_name", "hash", "reason"
    )
