"""Publish the two derived tables: the consolidated openings and `preconf_txs`."""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.functions.hexadecimal import prepend_hex_prefix
from sealbook.jobs import job
from sealbook.operators.frames import from_records, union_by_name
from sealbook.operators.keys import repeated_keys
from sealbook.operators.packing import apply_with_packed_hex
from sealbook.operators.parallel import run_concurrently
from sealbook.plans.commitments.lifecycle import (
    OPENED_VIEW,
    PRECONF_VIEW,
    Lifecycle,
    build_preconfs,
    consolidate,
    read_opened_commitments,
)
from sealbook.scratch import written
from sealbook.store import Store

log = logging.getLogger(__name__)

# The key that consumers of each table expect to be unique.
VIEW_KEYS = {
    OPENED_VIEW: ["commitmentindex", "blocknumber"],
    PRECONF_VIEW: ["commitmentindex", "hash"],
}


class RefreshResult(NamedTuple):
    """The outcome of one refresh: `published`, `rejected`, `skipped` or `failed`."""

    view_name: str
    status: str
    clashing_keys: int
    visible_rows: int | None


def publish_view(store: Store, name: str, df: DataFrame, **notes: Any) -> DataFrame:
    """Overwrite a derived table without enforcing uniqueness, and report any duplicate keys."""
    published = store.derived(name).replace(df, **notes)
    report_repeated_keys(store, name, published)
    return published


def publish_views(store: Store, **notes: Any) -> DataFrame:
    """Fully rebuild both derived tables from the store, and return `preconf_txs`."""
    tables = Lifecycle.stored(store)
    opened = apply_with_packed_hex(
        consolidate, tables.opened_v1, tables.opened_v2, keep=["hash"]
    )
    opened = publish_view(store, OPENED_VIEW, opened, **notes)
    # The prefix must be added before packing, while the hash is still a hex string.
    opened = opened.withColumn("txnhash", prepend_hex_prefix(F.col("txnhash")))
    build_fn = partial(build_preconfs, spell=lambda prefixed_hash: prefixed_hash)
    stages = tables.sealed, opened, tables.settled, tables.l1
    preconfs = apply_with_packed_hex(build_fn, *stages, keep=["extra_data"])
    return publish_view(store, PRECONF_VIEW, preconfs, **notes)


def report_repeated_keys(store: Store, name: str, df: DataFrame) -> None:
    """Export any duplicate keys in a derived table's rows, and report their count and path."""
    export_dir = (store.folder / "exports").fresh(f"repeated_keys_of_{name}")
    duplicate_keys = apply_with_packed_hex(
        partial(repeated_keys, key=VIEW_KEYS[name]), df
    )
    duplicate_count = written(duplicate_keys, export_dir).count()
    if duplicate_count:
        log.warning(
            "%s repeats %d keys, listed in %s", name, duplicate_count, export_dir.path
        )
    else:
        export_dir.remove()
    export_path = export_dir.path if duplicate_count else None
    record = {
        "view_name": name,
        "clashing_keys": duplicate_count,
        "listed_in": export_path,
    }
    store.report("repeated_keys", [record])


def refresh_view(
    store: Store,
    name: str,
    build_fn: Callable[..., DataFrame],
    inputs: Sequence[DataFrame | None],
) -> RefreshResult:
    """Publish `build_fn(*inputs)` if all inputs are non-empty and the result's key is unique.

    Otherwise, or on any failure, the previously published table is left in place.
    """
    table = store.derived(name)
    status, duplicate_count = "skipped", 0
    try:
        if not any(
            run_concurrently(store.spark, lambda df: df is None or df.isEmpty(), inputs)
        ):
            draft = table.draft(build_fn(*inputs))
            duplicate_count = repeated_keys(draft.rows, VIEW_KEYS[name]).count()
            if duplicate_count:
                table.discard(draft)
                status = "rejected"
            else:
                table.publish(draft)
                status = "published"
    except Exception:
        log.exception("refreshing %s failed; readers keep the former table", name)
        status = "failed"
    return RefreshResult(
        name, status, duplicate_count, table.read().count() if table.exists() else None
    )


def refresh_views(store: Store, tables: Lifecycle) -> list[RefreshResult]:
    """Refresh the openings, then refresh `preconf_txs` from the currently published openings."""
    opened_result = refresh_view(
        store, OPENED_VIEW, consolidate, [tables.opened_v1, tables.opened_v2]
    )
    opened_table = store.derived(OPENED_VIEW)
    opened = opened_table.read() if opened_table.exists() else None
    inputs = [tables.sealed, opened, tables.settled, tables.l1]
    results = [opened_result, refresh_view(store, PRECONF_VIEW, build_preconfs, inputs)]
    store.report("refreshes", (result._asdict() for result in results))
    return results


@job
def opened_commitments_all(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the latest opening per commitment and transaction, across both event versions."""
    return publish_view(
        Store(spark, store_dir), OPENED_VIEW, read_opened_commitments(spark, data_dir)
    )


@job
def preconf_txs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish each commitment with its settlement, L1 transaction and bid value."""
    store = Store(spark, store_dir)
    tables = Lifecycle.read(spark, data_dir)
    return publish_view(store, PRECONF_VIEW, tables.preconfs())


@job
def view_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, cycles: int = 4
) -> DataFrame:
    """Backfill both derived tables in equal block steps, publishing only if keys are unique.

    On the initial load, this leaves readers with the latest valid snapshot if newer rows
    introduce duplicate keys. Once either table is published, an early step would roll it back,
    so a single cycle runs over the full inputs. Returns one result per cycle and table.
    """
    store = Store(spark, store_dir)
    tables = Lifecycle.read(spark, data_dir)
    if any(store.derived(name).exists() for name in VIEW_KEYS):
        cycles = 1
    min_block, max_block = tables.sealed_blocks()
    results = []
    for cycle in range(1, cycles + 1):
        snapshot = (
            tables
            if cycle == cycles
            else tables.up_to(min_block + cycle * (max_block - min_block) // cycles)
        )
        results += [
            {"cycle_no": cycle, **result._asdict()}
            for result in refresh_views(store, snapshot)
        ]
    return from_records(
        spark,
        results,
        "cycle_no int, view_name string, status string, clashing_keys bigint, visible_rows bigint",
    )


@job
def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys that would cause a refresh of either derived table to be rejected."""
    tables = Lifecycle.read(spark, data_dir)
    return union_by_name(
        repeated_keys(df, VIEW_KEYS[name]).select(
            F.lit(name).alias("view_name"),
            "commitmentindex",
            F.col(VIEW_KEYS[name][1]).cast("string").alias("second_key"),
            "row_count",
        )
        for name, df in (
            (OPENED_VIEW, tables.opened()),
            (PRECONF_VIEW, tables.preconfs()),
        )
    )
