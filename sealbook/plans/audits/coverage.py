"""Coverage audits: find raw logs missing from the store, and stored rows with no source log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.decoding.configs import read_configs
from sealbook.decoding.logs import decode_logs, build_layouts_df, row_key
from sealbook.jobs import job
from sealbook.operators.frames import union_by_name
from sealbook.schemas import LOGS, LOG_KEY, STORED_EVENTS, row_key_column
from sealbook.scratch import materialize
from sealbook.sources.tables import read_table

ROW_KEY = ["table_name", "block_number", "row_key"]


def read_keyed_logs(
    spark: SparkSession, data_dir: str, events: Sequence[str] | None = None
) -> DataFrame:
    """Read valid logs with a non-null row key for `events` (default: all), keeping duplicates."""
    configs = read_configs(spark, data_dir, events)
    valid_logs = decode_logs(read_table(spark, data_dir, LOGS), configs).filter(
        "fault IS NULL"
    )
    return valid_logs.withColumn("row_key", F.expr(row_key(configs))).filter(
        "row_key IS NOT NULL"
    )


@job
def collapsed_events_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events lost to deduplication because the store's key excludes the log index."""
    # Hash the payload before the shuffle, since it can be tens of kilobytes long.
    payload_hash = (
        "unhex(sha2(to_json(array(topic1, topic2, topic3, data)), 256)) AS payload"
    )
    logs = (
        read_keyed_logs(spark, data_dir)
        .selectExpr(*ROW_KEY, "log_index", payload_hash)
        .distinct()
    )
    return (
        logs.groupBy(*ROW_KEY)
        .agg(
            F.count("*").alias("events"),
            F.min("log_index").alias("kept_log_index"),
            F.count_distinct("payload").alias("distinct_payloads"),
        )
        .filter("events > 1")
    )


@job
def store_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List keys found only in the store or only in the logs, within their shared block range."""
    log_keys = materialize(
        read_keyed_logs(spark, data_dir, STORED_EVENTS).select(*ROW_KEY)
    )
    store_keys = union_by_name(
        read_table(spark, data_dir, name).selectExpr(
            f"'{name}' AS table_name",
            "block_number",
            f"{row_key_column(name)} AS row_key",
        )
        for name in STORED_EVENTS
    )
    keys = log_keys.selectExpr("*", "true AS logged").union(
        store_keys.selectExpr("*", "false")
    )
    block_ranges = keys.groupBy("table_name").agg(
        F.expr("min(IF(logged, block_number, NULL)) AS first_block"),
        F.expr("max(IF(logged, NULL, block_number)) AS last_block"),
    )
    return (
        keys.join(
            F.broadcast(block_ranges), "table_name"
        )  # Only six rows, one per table.
        .filter("block_number BETWEEN first_block AND last_block")
        .groupBy(*ROW_KEY)
        .agg(
            F.bool_or("logged").alias("in_logs"),
            F.expr("bool_or(NOT logged) AS in_store"),
        )
        .filter("in_logs != in_store")
        .selectExpr(*ROW_KEY, "IF(in_logs, 'only_in_logs', 'only_in_store') AS side")
    )


def filter_unconfigured_logs(logs: DataFrame, selectors: DataFrame) -> DataFrame:
    """Return logs whose (`chain`, `topic0`) matches no selector, keeping duplicates."""
    return logs.join(selectors.select("chain", "topic0"), ["chain", "topic0"], "anti")


@job
def unconfigured_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize events in the raw logs that have no config, to prioritize which to add."""
    configs = read_configs(spark, data_dir)
    event_key = ["chain", "topic0"]
    logs = filter_unconfigured_logs(
        read_table(spark, data_dir, LOGS), build_layouts_df(spark, configs)
    )
    logs = logs.select(*LOG_KEY, "topic0", "address", "hash").distinct()
    address_stats = logs.groupBy(*event_key, "address").agg(
        F.count("*").alias("logs"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
    )
    event_stats = logs.groupBy(*event_key).agg(
        F.count_distinct("hash").alias("transactions")
    )
    is_known_topic = F.col("topic0").isin([config.topic0 for config in configs])
    return (
        union_by_name([address_stats, event_stats])
        .groupBy(*event_key)
        .agg(
            F.sum("logs").alias("logs"),
            F.count("address").alias("contracts"),
            F.max("transactions").alias("transactions"),
            F.min("first_block").alias("first_block"),
            F.max("last_block").alias("last_block"),
            F.expr(
                "min_by(address, IF(logs > 0, struct(-logs, address), NULL)) AS top_address"
            ),
        )
        .withColumn("configured_elsewhere", is_known_topic.eqNullSafe(True))
    )
