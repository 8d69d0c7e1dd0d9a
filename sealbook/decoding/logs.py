"""Join raw logs to their event configs and decode them in one pass, without a shuffle."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.decoding.configs import EventConfig, read_configs
from sealbook.decoding.words import with_layout_checks, with_words_and_fault
from sealbook.functions.filters import any_of, text_literal
from sealbook.operators.frames import from_records
from sealbook.schemas import LOGS, LOG_KEY, row_key_column
from sealbook.sources.tables import read_table

_LAYOUT_SCHEMA = (
    "chain string, topic0 string, event_name string, table_name string, event_no int, "
    "above bigint, unreadable string, parameters array<struct<name: string, "
    "declared_type: string, kind: string, offset: int, size: int, peers: array<int>>>"
)


def build_layouts_df(
    spark: SparkSession,
    configs: Sequence[EventConfig],
    watermarks: Mapping[str, int] | None = None,
) -> DataFrame:
    """Build a broadcast DataFrame of event layouts. `event_no` is the index into `configs`."""
    records = (
        asdict(config)
        | {
            "table_name": config.table_name,
            "event_no": event_no,
            "above": None if watermarks is None else watermarks[config.table_name],
        }
        for event_no, config in enumerate(configs)
    )
    return F.broadcast(with_layout_checks(from_records(spark, records, _LAYOUT_SCHEMA)))


def event_filter_sql(config: EventConfig) -> str:
    """Build a SQL predicate that matches this event's logs."""
    return f"topic0 = {text_literal(config.topic0)} AND chain = {text_literal(config.chain)}"


def join_event_configs(
    logs_df: DataFrame,
    configs: Sequence[EventConfig],
    watermarks: Mapping[str, int] | None = None,
) -> DataFrame:
    """Inner join logs to valid configs, adding `event_name`, `table_name` and `parameters`.

    `watermarks` maps each table name to the highest block to skip. Duplicates are preserved.
    """

    def build_predicate(config: EventConfig) -> str:
        is_new = (
            "true"
            if watermarks is None
            else f"block_number > {watermarks[config.table_name]}"
        )
        return f"{event_filter_sql(config)} AND {is_new}"

    # Unlike a join condition, this filter is pushed down to the Parquet scan.
    logs_df = logs_df.filter(
        any_of([build_predicate(config) for config in configs if not config.unreadable])
    )
    joined_df = logs_df.join(
        build_layouts_df(logs_df.sparkSession, configs, watermarks), ["chain", "topic0"]
    )
    should_decode = "unreadable IS NULL AND (above IS NULL OR block_number > above)"
    return joined_df.filter(should_decode).drop("above", "unreadable")


def decode_logs(
    logs_df: DataFrame,
    configs: Sequence[EventConfig],
    watermarks: Mapping[str, int] | None = None,
) -> DataFrame:
    """Apply `join_event_configs`, then add `fault` and the `words` to decode parameters from."""
    return with_words_and_fault(join_event_configs(logs_df, configs, watermarks))


def _dispatch_by_event_sql(expressions: Iterable[str | None]) -> str:
    """Build SQL that selects the expression at each row's `event_no`, or null if there is none."""
    event_nos_by_expr = defaultdict(list)
    for event_no, expression in enumerate(expressions):
        if expression:
            event_nos_by_expr[expression].append(str(event_no))
    cases = [
        f"WHEN event_no IN ({', '.join(event_nos)}) THEN {expr}"
        for expr, event_nos in event_nos_by_expr.items()
    ]
    return f"CASE {' '.join(cases)} END" if cases else "string(NULL)"


def _get_parameter_sql(config: EventConfig, name: str) -> str | None:
    parameter = config.parameter(name)
    return parameter and parameter.text


def row_key(configs: Sequence[EventConfig]) -> str:
    """Build SQL for the key that, with the block number, identifies a well-formed log's row."""
    keys = ((config, row_key_column(config.table_name)) for config in configs)
    return _dispatch_by_event_sql(
        key if key == "hash" else _get_parameter_sql(config, key)
        for config, key in keys
    )


def decode_typed_events(
    logs_df: DataFrame,
    configs: Sequence[EventConfig],
    column_types: Mapping[str, str],
    watermarks: Mapping[str, int] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Decode well-formed logs of multiple events into a common schema and deduplicate them.

    `column_types` maps parameter names to types; parameters missing from an event are null. Each
    row also includes the log key, `table_name`, and the select expressions in `keep`.
    """
    param_exprs = [
        f"CAST({_dispatch_by_event_sql(_get_parameter_sql(config, name) for config in configs)} AS {dtype}) AS {name}"
        for name, dtype in column_types.items()
    ]
    valid_df = decode_logs(logs_df, configs, watermarks).filter("fault IS NULL")
    return valid_df.selectExpr(*LOG_KEY, "table_name", *keep, *param_exprs).distinct()


def read_events(
    spark: SparkSession,
    data_dir: str,
    event_names: Sequence[str],
    column_types: Mapping[str, str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply `decode_typed_events` to the full log history of the given events in `data_dir`."""
    configs = read_configs(spark, data_dir, only=event_names)
    return decode_typed_events(
        read_table(spark, data_dir, LOGS), configs, column_types, keep=keep
    )
