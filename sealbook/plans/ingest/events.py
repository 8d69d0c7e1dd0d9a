"""Load raw logs into one typed, keyed table per configured event.

Logs are scanned, validated, deduplicated by key and joined with their transactions once for all
events. The result is staged with one partition per event. The event tables are then appended to
concurrently, with each write decoding only its own partition.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.decoding.configs import EventConfig, Parameter, read_configs
from sealbook.decoding.logs import join_event_configs, decode_logs, row_key
from sealbook.functions.names import avoid_name_collision, quote_identifier
from sealbook.jobs import job
from sealbook.operators.frames import collect_small, empty, from_records, union_by_name
from sealbook.operators.packing import apply_with_packed_hex
from sealbook.operators.parallel import run_concurrently
from sealbook.plans.ingest.enrich import prune_transactions, with_transaction
from sealbook.plans.ingest.quarantine import QUARANTINE_COLUMNS, bad_log_table
from sealbook.plans.ingest.stored import (
    import_tables,
    read_stored_blocks,
    get_table_watermarks,
)
from sealbook.schemas import (
    LOGS,
    LOG_KEY,
    STORED_EVENTS,
    TRANSACTIONS,
    TRANSACTION_COLUMNS,
    TRANSACTION_KEY,
    row_key_column,
)
from sealbook.scratch import staged
from sealbook.sources.tables import read_tables
from sealbook.store import Store
from sealbook.store.blocks import BUCKET, COMPRESSION, RESERVED_COLUMNS

log = logging.getLogger(__name__)

NULL_KEY = "null_key"

# Value of the `shelf` staging partition column for bad logs. Valid logs use their `event_no`.
_BAD_LOGS = -1

_RESERVED_NAMES = (*RESERVED_COLUMNS, "log_index", *TRANSACTION_COLUMNS)


class EventLoadResult(NamedTuple):
    """Status and row counts from loading one event.

    `status` is `written`, `empty`, `rejected`, `failed` or `unreadable` (unparseable config).
    """

    table_name: str
    chain: str
    malformed: int
    fetched: int
    null_keys: int
    status: str
    inserted: int


class EventBatch:
    """Validated and enriched logs for multiple events, ready to be written."""

    def __init__(
        self,
        rows: DataFrame,
        configs: Sequence[EventConfig],
        fields: Sequence[str],
        reject_null_keys: bool,
    ):
        self.configs = configs
        self._staged = rows
        self._transaction_fields = fields
        self._reject_null_keys = reject_null_keys

    def rows(self, config: EventConfig) -> DataFrame:
        """Return one event's valid logs in its table's schema, one row per key."""
        return self._staged.filter(f"shelf = {self.configs.index(config)}").selectExpr(
            "block_number",
            "hash",
            "log_index",
            *(
                f"{param.typed} AS {stored_column_name(param)}"
                for param in config.parameters
            ),
            *self._transaction_fields,
        )

    def write(self, store: Store) -> list[EventLoadResult]:
        """Quarantine bad logs and append each event. A failed event does not block the others."""
        # Quarantine first: once the watermark passes a bad log, no later cycle reads it again.
        bad_logs = self._staged.filter(f"shelf = {_BAD_LOGS}").select("bad_log.*")
        bad_log_table(store).append(bad_logs, unique=True)
        counts = self._counts()

        def write_event(event_no: int) -> EventLoadResult:
            config = self.configs[event_no]
            malformed, fetched, null_keys = counts.get(event_no, (0, 0, 0))
            if config.unreadable:
                write_result = "unreadable", 0
            elif null_keys and self._reject_null_keys:
                log.warning(
                    "%s is rejected: %d logs lack a key", config.table_name, null_keys
                )
                write_result = "rejected", 0
            else:
                write_result = (
                    self._append(store, config) if fetched > null_keys else ("empty", 0)
                )
            return EventLoadResult(
                config.table_name,
                config.chain,
                malformed,
                fetched,
                null_keys,
                *write_result,
            )

        return run_concurrently(store.spark, write_event, range(len(self.configs)))

    def _append(self, store: Store, config: EventConfig) -> tuple[str, int]:
        try:
            table = store.table(config.table_name)
            return "written", table.append(self.rows(config), unique=True)
        except Exception:
            log.exception("writing %s failed", config.table_name)
            return "failed", 0

    def _counts(self) -> dict[int, tuple[int, int, int]]:
        """Count each event's distinct malformed logs, well-formed logs and null-key logs."""
        is_malformed = f"bad_log.reason != '{NULL_KEY}'"
        counts = self._staged.groupBy("event_no").agg(
            F.expr(f"count_if({is_malformed})"),
            F.expr(f"sum(IF({is_malformed}, 0, logs))"),
            F.expr(f"count_if(bad_log.reason = '{NULL_KEY}')"),
        )
        return {
            row[0]: row[1:]
            for row in collect_small(counts, len(self.configs), "events")
        }


def stored_column_name(parameter: Parameter) -> str:
    """Return a parameter's quoted column name, with `_` added if the name is reserved."""
    return quote_identifier(avoid_name_collision(_RESERVED_NAMES, parameter.name))


def _with_row_key(decoded: DataFrame, configs: Sequence[EventConfig]) -> DataFrame:
    """Add `row_key` to each log. Bad logs get a null key and are kept in full in `bad_log`."""
    # Topics and data are passed downstream as bytes; only bad logs also keep them as strings.
    bad_log = (
        f"IF(row_key IS NULL, struct({', '.join(QUARANTINE_COLUMNS)}), NULL) AS bad_log"
    )
    return (
        decoded.selectExpr(
            "*", f"IF(fault IS NULL, {row_key(configs)}, NULL) AS row_key"
        )
        .selectExpr("*", f"coalesce(fault, '{NULL_KEY}') AS reason")
        .selectExpr(*LOG_KEY, "event_no", "row_key", "hash", "words", bad_log)
    )


def _deduplicate_logs(keyed_logs: DataFrame) -> DataFrame:
    """Keep each distinct bad log and the first valid log per key, with its count in `logs`."""
    first_log = F.min_by(
        F.struct("chain", "log_index", "hash", "words", "bad_log"), "log_index"
    )
    return (
        keyed_logs.groupBy("block_number", "event_no", "row_key", "bad_log.log_index")
        # Duplicates do not grow the set, so its size is bounded by the log count of one block.
        .agg(
            first_log.alias("first"), F.size(F.collect_set("log_index")).alias("logs")
        ).selectExpr(
            "block_number",
            "event_no",
            "logs",
            "first.*",
            f"IF(row_key IS NULL, {_BAD_LOGS}, event_no) AS shelf",
        )
    )


def _get_configs_without_null_keys(
    logs: DataFrame, configs: Sequence[EventConfig], resume_blocks: Mapping[str, int]
) -> list[EventConfig]:
    """Return the configs not rejected for a null hash. Only the few null-hash logs are decoded."""
    null_hash_logs = decode_logs(
        logs.filter("hash IS NULL"), configs, resume_blocks
    ).filter("fault IS NULL")
    null_key_logs = null_hash_logs.filter(f"{row_key(configs)} IS NULL")
    rejected = null_key_logs.agg(F.collect_set("event_no")).first()[0]
    return [
        config for event_no, config in enumerate(configs) if event_no not in rejected
    ]


def get_resume_blocks(
    configs: Sequence[EventConfig], marks: Mapping[str, int]
) -> dict[str, int]:
    """Return the block each table resumes after: the greater of its watermark and start block."""
    start_blocks = {config.table_name: config.start_block for config in configs}
    return {
        name: max(start, marks.get(name, start)) for name, start in start_blocks.items()
    }


@contextmanager
def event_batch(
    logs: DataFrame,
    transactions: DataFrame,
    configs: Sequence[EventConfig],
    marks: Mapping[str, int] | None = None,
    reject_null_keys: bool = False,
) -> Iterator[EventBatch]:
    """Stage the logs above each config's start block and, if `marks` is given, its watermark.

    With `reject_null_keys`, a single null-key log rejects its entire event, so the table's
    watermark does not advance past it. The event's logs then build up as a backlog, and their
    transactions are not read.
    """
    resume_blocks = get_resume_blocks(configs, marks or {})
    accepted = (
        _get_configs_without_null_keys(logs, configs, resume_blocks)
        if reject_null_keys
        else configs
    )
    pruned_transactions = prune_transactions(
        transactions, join_event_configs(logs, accepted, resume_blocks)
    )
    keyed_logs = _with_row_key(decode_logs(logs, configs, resume_blocks), configs)

    def enrich(packed_logs: DataFrame, packed_transactions: DataFrame) -> DataFrame:
        return with_transaction(_deduplicate_logs(packed_logs), packed_transactions)

    fields = [name for name in transactions.columns if name not in TRANSACTION_KEY]
    with staged(
        apply_with_packed_hex(enrich, keyed_logs, pruned_transactions),
        "shelf",
        compression=COMPRESSION,
    ) as rows:
        yield EventBatch(rows, configs, fields, reject_null_keys)


def load_events(
    store: Store,
    logs: DataFrame,
    transactions: DataFrame,
    configs: Sequence[EventConfig],
    marks: Mapping[str, int] | None = None,
    reject_null_keys: bool = True,
) -> list[EventLoadResult]:
    """Load logs into the store and report the result for each event. The load is idempotent."""
    with event_batch(logs, transactions, configs, marks, reject_null_keys) as batch:
        results = batch.write(store)
    store.report("event_loads", (result._asdict() for result in results))
    return results


def get_event_watermarks(
    store: Store, configs: Sequence[EventConfig]
) -> dict[str, int]:
    """Return the watermark of each event's table."""
    return get_table_watermarks(store, [config.table_name for config in configs])


def raise_if_failed(results: Sequence[EventLoadResult]) -> None:
    """Raise if any write failed, to avoid an incomplete result. Successful writes are kept."""
    failed_tables = [
        result.table_name for result in results if result.status == "failed"
    ]
    if failed_tables:
        raise RuntimeError(
            f"could not write {', '.join(failed_tables)}; run the job again"
        )


def read_stored_events(
    store: Store, configs: Sequence[EventConfig], since: Mapping[str, int] | None = None
) -> DataFrame:
    """Union the stored rows of the given events, with each row's parameters joined by `|`.

    If `since` maps each table to a version, return only the rows added after that version.
    """

    def read_event_table(config: EventConfig) -> DataFrame | None:
        table = store.table(config.table_name)
        if table.version() == (since[config.table_name] if since else 0):
            return None
        rows = table.added_since(since[config.table_name]) if since else table.read()
        param_exprs = (
            f", string({stored_column_name(param)})" for param in config.parameters
        )
        return rows.selectExpr(
            "block_number",
            f"{row_key_column(config.table_name)} AS row_key",
            "log_index",
            "from_addr",
            "timestamp",
            BUCKET,
            f"concat_ws('|'{''.join(param_exprs)}) AS params",
        ).withColumn("table_name", F.lit(config.table_name))

    empty_df = empty(
        store.spark,
        "table_name string, block_number bigint, row_key string, log_index bigint, "
        "from_addr string, timestamp decimal(20,0), block_bucket bigint, params string",
    )
    event_dfs = run_concurrently(store.spark, read_event_table, configs)
    return union_by_name([empty_df, *(df for df in event_dfs if df is not None)])


@job
def event_backfill(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    skip_null_keys: bool = False,
) -> DataFrame:
    """Backfill each configured event on all chains from its start block, and return stored rows.

    An event with a null-key log is rejected, both here and in every later cycle. After reviewing
    the quarantined logs, set `skip_null_keys` to load the event without them.
    """
    store = Store(spark, store_dir)
    configs = read_configs(spark, data_dir)
    logs, transactions = read_tables(spark, data_dir, LOGS, TRANSACTIONS)
    results = load_events(
        store, logs, transactions, configs, reject_null_keys=not skip_null_keys
    )
    raise_if_failed(results)
    return read_stored_events(store, configs)


@job
def event_ingest_cycle(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally load each event above its table's watermark, and return a summary per event.

    Stored tables that exist in the data directory but not in the store are imported first.
    """
    store = Store(spark, store_dir)
    configs = read_configs(spark, data_dir)
    import_tables(store, data_dir, STORED_EVENTS)
    watermarks = get_event_watermarks(store, configs)
    logs, transactions = read_tables(spark, data_dir, LOGS, TRANSACTIONS)
    results = load_events(store, logs, transactions, configs, watermarks)

    stats = read_stored_blocks(store, list(watermarks)).groupBy("table_name")
    stats = stats.agg(
        F.count("*").alias("stored_rows"), F.max("block_number").alias("new_mark")
    )
    stats_by_table = {
        row.table_name: row.asDict()
        for row in collect_small(stats, len(configs), "tables")
    }
    return from_records(
        spark,
        (
            result._asdict()
            | {"old_mark": watermarks[result.table_name]}
            | stats_by_table.get(result.table_name, {"stored_rows": 0, "new_mark": 0})
            for result in results
        ),
        "table_name string, chain string, old_mark bigint, malformed bigint, fetched bigint, "
        "status string, inserted bigint, stored_rows bigint, new_mark bigint",
    )
