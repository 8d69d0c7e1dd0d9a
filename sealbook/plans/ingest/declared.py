"""Load events directly from their contract ABI declarations."""

from pyspark.sql import DataFrame, SparkSession

from sealbook.decoding.configs import parse_configs
from sealbook.decoding.logs import build_layouts_df
from sealbook.jobs import job
from sealbook.operators.frames import empty
from sealbook.operators.joins import skew_join
from sealbook.plans.ingest.events import (
    get_event_watermarks,
    load_events,
    raise_if_failed,
    read_stored_events,
)
from sealbook.plans.ingest.quarantine import bad_log_table
from sealbook.schemas import APP_EVENTS, APP_LOGS, LOG_KEY, SCHEMAS, TRANSACTIONS
from sealbook.sources.tables import read_tables
from sealbook.store import Store

_STATUS_SQL = """
    CASE WHEN unreadable IS NOT NULL THEN 'unreadable'
         WHEN quarantined THEN 'malformed'
         WHEN stored_index = log_index THEN 'stored'
         WHEN stored_index IS NOT NULL THEN 'collapsed'
         ELSE 'late' END AS status
"""


@job
def abi_to_event_tables(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    ignore_marks: bool = False,
) -> DataFrame:
    """Load every event declared in `app_events`, and return the load status of each log.

    An event whose declaration cannot be parsed is reported as `unreadable`; the others still
    load. A log is `malformed` (quarantined), `collapsed` (deduplicated against another log of
    the same transaction) or `stored`. On subsequent runs it may also be `late` (behind its
    table's watermark); set `ignore_marks` to load late logs.
    """
    store = Store(spark, store_dir)
    events, logs, transactions = read_tables(
        spark, data_dir, APP_EVENTS, APP_LOGS, TRANSACTIONS
    )
    configs = parse_configs(events)
    watermarks = None if ignore_marks else get_event_watermarks(store, configs)
    results = load_events(store, logs, transactions, configs, watermarks)
    progress = zip(get_event_watermarks(store, configs).items(), configs)
    store.report(
        "declared_events",
        (
            {"table_name": t, "new_mark": m, "unreadable": c.unreadable}
            for (t, m), c in progress
        ),
    )
    raise_if_failed(results)

    declared_logs = (
        logs.filter("block_number > 0")
        .join(build_layouts_df(spark, configs), ["chain", "topic0"])
        .selectExpr(*LOG_KEY, "hash AS row_key", "table_name", "unreadable")
        .distinct()
    )
    stored = read_stored_events(store, configs).withColumnRenamed(
        "log_index", "stored_index"
    )
    bad_logs = bad_log_table(store)
    bad_logs = bad_logs.read() if bad_logs.exists() else empty(spark, SCHEMAS[APP_LOGS])
    rows = skew_join(
        declared_logs, stored, ["table_name", "block_number", "row_key"], "left"
    )
    rows = skew_join(
        rows, bad_logs.selectExpr(*LOG_KEY, "true AS quarantined"), LOG_KEY, "left"
    )
    return rows.selectExpr("*", _STATUS_SQL).selectExpr(
        "chain",
        "block_number",
        "log_index",
        "table_name",
        "status",
        *(
            f"IF(status = 'stored', {name}, NULL) AS {name}"
            for name in ("params", "from_addr")
        ),
    )
