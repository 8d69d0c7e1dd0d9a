"""Streaming settlement monitoring: overdue alerts and slash totals per provider."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sealbook.functions.integers import block_bucket
from sealbook.jobs import job
from sealbook.operators.frames import union_by_name
from sealbook.operators.joins import filter_by_values, semi_join
from sealbook.operators.keys import first_per_key
from sealbook.plans.commitments.lifecycle import COMMITMENT_KEY
from sealbook.schemas import BLOCKS_PER_HOUR, SEALED, SETTLED
from sealbook.scratch import staged
from sealbook.store import Store
from sealbook.streaming.cycles import (
    is_applied,
    merged,
    await_termination,
    start_micro_batch_query,
    stream_tables,
)

ALERTS = "overdue_settlements"
ALERT_SCHEMA = (
    "commitmentindex string, committer string, sealed_block bigint, settled_block bigint, "
    "status string"
)

SLASH_TOTALS = "provider_slashes"
SLASH_KEY = ["committer", "block_bucket"]
SLASH_SCHEMA = (
    "committer string, block_bucket bigint, settled bigint, slashed bigint, slash_rate double, "
    "last_slash_block bigint"
)

_DEADLINE_SQL = f"sealing.block_number + {BLOCKS_PER_HOUR}"
_EVENT_KEY = ["source", "block_number", "hash"]


def _get_earliest_events(df: DataFrame) -> DataFrame:
    """Return each commitment's earliest sealed and settled events. Duplicates have no effect."""
    return df.groupBy(*COMMITMENT_KEY).agg(
        F.min("sealing").alias("sealing"),
        F.min("settled_block").alias("settled_block"),
        F.max("last_block").alias("last_block"),
    )


def _find_overdue(commitments_df: DataFrame, head_block: int) -> DataFrame:
    return commitments_df.filter(
        f"coalesce(settled_block, {head_block}) > {_DEADLINE_SQL}"
    ).selectExpr(
        "commitmentindex",
        "sealing.committer AS committer",
        "sealing.block_number AS sealed_block",
        "settled_block",
        "IF(settled_block IS NULL, 'unsettled', 'settled_late') AS status",
    )


def start_overdue_watch(
    store: Store, streams: Mapping[str, DataFrame], continuous: bool = False
) -> StreamingQuery:
    """Start the query that tracks commitments not settled within an hour's worth of blocks.

    Each micro-batch re-evaluates the commitments it has rows for, plus the pending ones from the
    last hour whose deadline had not yet passed. A late-arriving settlement that met its deadline
    retracts the alert.
    """
    state_table = store.index("watched_commitments", *COMMITMENT_KEY)
    pending_table = store.derived("undecided_commitments")
    alerts_table = store.derived(ALERTS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with staged(_get_earliest_events(batch_df)) as incoming_df:
            max_block = incoming_df.agg(F.max("last_block")).first()[0]
            if max_block is None:
                return
            head_block = (
                max(max_block, alerts_table.note("head"))
                if alerts_table.exists()
                else max_block
            )
            existing_dfs = (
                [filter_by_values(state_table.read(), incoming_df, *COMMITMENT_KEY)]
                if state_table.exists()
                else []
            )
            # Rows with a null commitment key only advance the head block.
            with staged(
                _get_earliest_events(
                    union_by_name([incoming_df, *existing_dfs]).dropna(
                        subset=COMMITMENT_KEY
                    )
                )
            ) as updated_df:
                state_table.upsert(updated_df, COMMITMENT_KEY)
                pending_dfs = [pending_table.read()] if pending_table.exists() else []
                candidates_df = _get_earliest_events(
                    union_by_name([updated_df, *pending_dfs])
                )
                on_time_df = updated_df.filter(
                    f"settled_block <= {_DEADLINE_SQL} AND {_DEADLINE_SQL} < {head_block}"
                )
                alerts_table.upsert(
                    _find_overdue(candidates_df, head_block),
                    COMMITMENT_KEY,
                    remove=on_time_df,
                    head=head_block,
                )
                pending_table.replace(
                    candidates_df.filter(
                        f"settled_block IS NULL AND {_DEADLINE_SQL} >= {head_block}"
                    )
                )

    common_columns = ["commitmentindex", "block_number AS last_block"]
    sealing_expr = "struct(block_number, hash, committer) AS sealing"
    sealed_df = streams[SEALED].selectExpr(*common_columns, sealing_expr)
    settled_df = streams[SETTLED].selectExpr(
        *common_columns, "block_number AS settled_block"
    )
    return start_micro_batch_query(
        store, ALERTS, union_by_name([sealed_df, settled_df]), process_batch, continuous
    )


def _count_new_pairs(events_df: DataFrame, batch_id: int) -> DataFrame:
    """Count the (sealed, settled) event pairs completed by this micro-batch.

    Each side is pre-aggregated per commitment before the join, and the counts are multiplied.
    """
    events_df = events_df.withColumn("is_new", F.col("cycle_no") == batch_id)
    sealed_counts_df = (
        events_df.filter(F.col("source") == SEALED)
        .groupBy(*COMMITMENT_KEY, "committer", F.col("is_new").alias("newly_sealed"))
        .agg(F.count("*").alias("sealings"))
    )
    settled_counts_df = (
        events_df.filter(F.col("source") == SETTLED)
        .groupBy(
            *COMMITMENT_KEY,
            block_bucket(F.col("block_number")).alias("block_bucket"),
            "is_new",
        )
        .agg(
            F.count("*").alias("settled"),
            F.count_if("isslash").alias("slashed"),
            F.expr("max(IF(isslash, block_number, NULL)) AS last_slash_block"),
        )
    )
    return (
        sealed_counts_df.join(settled_counts_df, COMMITMENT_KEY)
        .filter("newly_sealed OR is_new")
        .selectExpr(
            *SLASH_KEY,
            "sealings * settled AS settled",
            "sealings * slashed AS slashed",
            "last_slash_block",
        )
    )


def _aggregate_slash_totals(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy(*SLASH_KEY).agg(
        F.sum("settled").alias("settled"),
        F.sum("slashed").alias("slashed"),
        F.expr("sum(slashed) / sum(settled) AS slash_rate"),
        F.max("last_slash_block").alias("last_slash_block"),
    )


def start_slash_totals(
    store: Store, streams: Mapping[str, DataFrame], continuous: bool = False
) -> StreamingQuery:
    """Start the query that maintains settlement and slash totals per committer and block bucket.

    Each event is stored with the ID of the micro-batch it first appeared in. A (sealed, settled)
    pair is added in the micro-batch that completes it, so it counts exactly once despite replays.
    """
    state_table = store.index("slash_inputs", *COMMITMENT_KEY)
    totals_table = store.derived(SLASH_TOTALS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_applied(totals_table, batch_id):
            return
        with staged(
            batch_df.withColumn("cycle_no", F.lit(batch_id).cast("long"))
        ) as incoming_df:
            existing_dfs = (
                [filter_by_values(state_table.read(), incoming_df, *COMMITMENT_KEY)]
                if state_table.exists()
                else []
            )
            with staged(
                first_per_key(
                    union_by_name([incoming_df, *existing_dfs]),
                    _EVENT_KEY,
                    ["cycle_no"],
                )
            ) as deduped_df:
                state_table.upsert(
                    deduped_df.filter(f"cycle_no = {batch_id}"), _EVENT_KEY
                )
                with staged(
                    _aggregate_slash_totals(_count_new_pairs(deduped_df, batch_id))
                ) as increments_df:
                    previous_totals_df = semi_join(
                        totals_table.read(else_empty=SLASH_SCHEMA),
                        increments_df,
                        SLASH_KEY,
                    )
                    updated_totals_df = _aggregate_slash_totals(
                        union_by_name([previous_totals_df, increments_df])
                    )
                    totals_table.upsert(updated_totals_df, SLASH_KEY, cycle_no=batch_id)

    events_df = (
        merged(streams).filter("commitmentindex IS NOT NULL").drop("commitmentdigest")
    )
    return start_micro_batch_query(
        store, SLASH_TOTALS, events_df, process_batch, continuous
    )


@job
def stream_overdue_settlements(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    continuous: bool = False,
    files_per_cycle: int | None = None,
) -> DataFrame:
    """Stream sealed and settled events, and return the commitments not settled within an hour."""
    store = Store(spark, store_dir)
    streams = stream_tables(spark, data_dir, [SEALED, SETTLED], files_per_cycle)
    await_termination(start_overdue_watch(store, streams, continuous))
    return store.derived(ALERTS).read(else_empty=ALERT_SCHEMA)


@job
def stream_provider_slashes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    continuous: bool = False,
    files_per_cycle: int | None = None,
) -> DataFrame:
    """Stream sealed and settled events, and return slash totals per committer and block bucket."""
    store = Store(spark, store_dir)
    streams = stream_tables(spark, data_dir, [SEALED, SETTLED], files_per_cycle)
    await_termination(start_slash_totals(store, streams, continuous))
    return store.derived(SLASH_TOTALS).read(else_empty=SLASH_SCHEMA)
