"""Read events from raw logs without writing them to event tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.decoding.configs import EventConfig, read_configs
from sealbook.decoding.logs import decode_logs, build_layouts_df, decode_typed_events
from sealbook.decoding.words import decode_parameter_sql
from sealbook.functions.integers import UINT64
from sealbook.jobs import job
from sealbook.plans.commitments.lifecycle import DECAY_TIMES, OPENED_COLUMNS
from sealbook.plans.ingest.events import get_resume_blocks
from sealbook.plans.ingest.quarantine import QUARANTINE_COLUMNS, bad_log_table
from sealbook.plans.ingest.stored import get_table_watermarks
from sealbook.schemas import LOGS, LOG_KEY, OPENED_V1, OPENED_V2
from sealbook.scratch import materialize
from sealbook.sources.tables import read_table
from sealbook.store import Store


def get_resume_points(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    configs: Sequence[EventConfig],
) -> dict[str, int]:
    """Return, per table, the block after which the store's next ingest cycle would resume."""
    table_names = [config.table_name for config in configs]
    return get_resume_blocks(
        configs,
        get_table_watermarks(
            Store(spark, store_dir or data_dir), table_names, data_dir
        ),
    )


@job
def decode_event_logs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Decode every configured log into one row per parameter, and quarantine malformed ones."""
    configs = read_configs(spark, data_dir)
    decoded = decode_logs(read_table(spark, data_dir, LOGS), configs)
    # For valid logs, shuffle and materialize only the bytes; layouts are joined back in later.
    bad_log = (
        f"IF(reason IS NULL, NULL, struct({', '.join(QUARANTINE_COLUMNS)})) AS bad_log"
    )
    validated = decoded.withColumnRenamed("fault", "reason")
    validated = materialize(
        validated.selectExpr(*LOG_KEY, "event_no", "words", bad_log).distinct()
    )
    malformed = validated.filter("bad_log IS NOT NULL").select("bad_log.*")
    bad_log_table(Store(spark, store_dir)).append(malformed, unique=True)

    well_formed = validated.filter("bad_log IS NULL")
    layouts = build_layouts_df(spark, configs).select(
        "event_no", "event_name", "parameters"
    )
    return (
        well_formed.join(layouts, "event_no")
        .select("*", F.posexplode("parameters").alias("param_no", "parameter"))
        .selectExpr(
            "chain",
            "block_number",
            "log_index",
            "param_no",
            "event_name",
            "parameter.name AS param_name",
            "parameter.declared_type AS param_type",
            f"{decode_parameter_sql('parameter')} AS param_value",
        )
    )


@job
def incremental_event_scan(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    event: str | None = None,
) -> DataFrame:
    """Preview the next cycle: the well-formed logs above the watermark, for one or all events."""
    configs = read_configs(spark, data_dir, only=[event] if event else None)
    resume_blocks = get_resume_points(spark, data_dir, store_dir, configs)
    values_sql = f"transform(parameters, one -> {decode_parameter_sql('one')})"
    extra_columns = ["hash", f"array_join({values_sql}, '|') AS params"]
    logs = decode_typed_events(
        read_table(spark, data_dir, LOGS), configs, {}, resume_blocks, extra_columns
    )
    return logs.select("table_name", "block_number", "log_index", "hash", "params")


@job
def incremental_opened_scan(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Read v1 and v2 openings above their tables' watermarks into a common typed schema."""
    configs = read_configs(spark, data_dir, only=[OPENED_V1, OPENED_V2])
    column_types = dict.fromkeys(
        ["commitmentindex", "txnhash", "bidder", "note"], "string"
    )
    column_types |= dict.fromkeys(
        ["blocknumber", "bid", "bidamt", *DECAY_TIMES], UINT64
    )
    resume_blocks = get_resume_points(spark, data_dir, store_dir, configs)
    openings = decode_typed_events(
        read_table(spark, data_dir, LOGS),
        configs,
        column_types,
        resume_blocks,
        ["hash"],
    )
    return openings.withColumn("bid", F.coalesce("bidamt", "bid")).selectExpr(
        f"IF(table_name = '{OPENED_V1}', 1, 2) AS version",
        "block_number",
        "log_index",
        "hash",
        *OPENED_COLUMNS,
        "note",
    )
