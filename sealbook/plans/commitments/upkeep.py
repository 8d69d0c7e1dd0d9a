"""Incrementally maintain both derived tables, recomputing only commitments affected by new rows.

New rows are those added to the five source tables, by any job, since the versions recorded in
the derived tables' metadata. A commitment's earlier rows are looked up in an index: a copy of
the source tables sorted by commitment and by hash. Update cycles are idempotent.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from operator import call

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealbook.functions.hexadecimal import prepend_hex_prefix
from sealbook.operators.frames import union_by_name
from sealbook.operators.joins import filter_by_values
from sealbook.operators.parallel import run_concurrently
from sealbook.plans.commitments.lifecycle import (
    COMMITMENT_KEY,
    LIFECYCLE_TABLES,
    OPENED_COLUMNS,
    OPENED_VIEW,
    OPENING_KEY,
    OPENING_TERMS,
    PRECONF_VIEW,
    Lifecycle,
    all_openings,
    build_preconfs,
    opening_sort_order,
)
from sealbook.plans.commitments.views import (
    VIEW_KEYS,
    publish_views,
    report_repeated_keys,
)
from sealbook.schemas import OPENED_V1, OPENED_V2
from sealbook.scratch import staged
from sealbook.store import Store
from sealbook.store.blocks import BlockTable
from sealbook.store.versions import get_table_versions, get_processed_versions

# A copy of the consolidated openings with each row's event `version` and `openings` count.
COUNTED_OPENINGS = "counted_openings"

_INDEX_KEY = ["key", "stage", "version", "block_number", "hash"]
_COMMITMENT_STAGE_FILTER = "stage IN ('sealed', 'opened', 'settled')"

# Column name -> (predicate for entries whose `key` holds its value, expression to restore it).
_KEY_DERIVED_COLUMNS = {
    "commitmentindex": ("stage IN ('sealed', 'settled')", "key"),
    "txnhash": ("stage = 'promised'", "substr(key, 3)"),
}


def read_current_preconfs(store: Store) -> DataFrame:
    """Read the maintained `preconf_txs` table. The result is empty before the first update."""
    table = store.derived(PRECONF_VIEW)
    return (
        table.read() if table.exists() else Lifecycle.stored(store).preconfs().limit(0)
    )


def counted_openings(store: Store) -> DataFrame:
    """Read the table maintained by `update_opened`. The result is empty before its first run."""
    table = store.derived(COUNTED_OPENINGS)
    return (
        table.read()
        if table.exists()
        else _consolidate_with_counts(_read_stored_openings(store)).limit(0)
    )


def _get_input_tables(store: Store) -> list[BlockTable]:
    return list(map(store.table, LIFECYCLE_TABLES))


def _read_stored_openings(store: Store) -> DataFrame:
    return all_openings(store.rows(OPENED_V1), store.rows(OPENED_V2))


def _consolidate_with_counts(openings: DataFrame) -> DataFrame:
    """Return the latest opening per key, with its event `version` and an `openings` count."""
    latest = F.max_by(
        F.struct(*OPENING_TERMS, "version"), F.struct(*opening_sort_order())
    )
    aggregated = openings.groupBy(*OPENING_KEY).agg(
        latest.alias("winner"), F.count("*").alias("openings")
    )
    return aggregated.select(*OPENING_KEY, "winner.*", "openings")


def _promised_hash() -> Column:
    return prepend_hex_prefix(F.col("txnhash"))


def _build_index_entries(tables: Lifecycle) -> DataFrame:
    """Build index entries by tagging each row with its `stage` and lookup `key`.

    Openings are also indexed by committed transaction hash, for lookups from an L1 row.
    """
    openings = all_openings(tables.opened_v1, tables.opened_v2)
    commitment_key = F.col(*COMMITMENT_KEY)
    committed_txs = openings.select(
        *OPENING_KEY, "version", "block_number", "hash"
    ).dropna()
    stages = {
        "sealed": (tables.sealed, commitment_key),
        "opened": (openings, F.coalesce(commitment_key, "txnhash", F.lit(""))),
        "settled": (tables.settled, commitment_key),
        "promised": (committed_txs, _promised_hash()),
        "landed": (tables.l1, F.col("hash")),
    }
    return union_by_name(
        df.withColumns({"stage": F.lit(stage), "key": key})
        for stage, (df, key) in stages.items()
    ).filter("key IS NOT NULL")


def _build_compact_index_entries(tables: Lifecycle) -> DataFrame:
    """Build index entries for storage, nulling out values that can be derived from `key`."""
    return _build_index_entries(tables).withColumns(
        {
            name: F.expr(f"IF({predicate}, NULL, {name})")
            for name, (predicate, _) in _KEY_DERIVED_COLUMNS.items()
        }
    )


def _read_current_index(store: Store) -> DataFrame:
    index = store.index("commitment_stages", "key")
    inputs = _get_input_tables(store)
    processed_versions = get_processed_versions([index], inputs)
    versions = get_table_versions(inputs)
    if not processed_versions:
        index.replace(
            _build_compact_index_entries(Lifecycle.stored(store)), versions=versions
        )
    elif processed_versions != versions:
        index.upsert(
            _build_compact_index_entries(Lifecycle.stored(store, processed_versions)),
            _INDEX_KEY,
            versions=versions,
        )
    return index.read().withColumns(
        {
            name: F.expr(f"IF({predicate}, {value}, {name})")
            for name, (predicate, value) in _KEY_DERIVED_COLUMNS.items()
        }
    )


@contextmanager
def _get_affected_stages(index: DataFrame, news: Lifecycle) -> Iterator[DataFrame]:
    """Yield all sealed, opened and settled entries for commitments affected by the new rows."""
    matched_openings = filter_by_values(
        index.filter("stage = 'promised'"), news.l1.selectExpr("hash AS key"), "key"
    )
    keys = (
        _build_index_entries(news)
        .filter(_COMMITMENT_STAGE_FILTER)
        .select("key")
        .union(matched_openings.select(*COMMITMENT_KEY))
    )
    with (
        staged(keys.distinct()) as affected_keys,
        staged(
            filter_by_values(
                index.filter(_COMMITMENT_STAGE_FILTER), affected_keys, "key"
            )
        ) as stages,
    ):
        yield stages


def update_opened(store: Store) -> None:
    """Incrementally update the consolidated openings and their counts from the source tables."""
    counts_table = store.derived(COUNTED_OPENINGS)
    view = store.derived(OPENED_VIEW)
    processed_versions = get_processed_versions(
        [counts_table, view], _get_input_tables(store)
    )
    versions = get_table_versions(_get_input_tables(store))
    if processed_versions == versions:
        return
    index = _read_current_index(store)
    if not processed_versions:
        latest_openings = counts_table.replace(
            _consolidate_with_counts(_read_stored_openings(store)), versions=versions
        )
        view.replace(latest_openings.select(*OPENED_COLUMNS), versions=versions)
        return
    with _get_affected_stages(
        index, Lifecycle.stored(store, processed_versions)
    ) as stages:
        latest_openings = _consolidate_with_counts(stages.filter("stage = 'opened'"))
        counts_table.upsert(latest_openings, OPENING_KEY, versions=versions)
        view.upsert(
            latest_openings.select(*OPENED_COLUMNS), OPENING_KEY, versions=versions
        )


def update_views(store: Store) -> None:
    """Incrementally update the consolidated openings and `preconf_txs` from the source tables.

    Duplicate keys in the recomputed rows are reported but not removed.
    """
    processed_versions = get_processed_versions(
        list(map(store.derived, VIEW_KEYS)), _get_input_tables(store)
    )
    versions = get_table_versions(_get_input_tables(store))
    if processed_versions == versions or not any(versions.values()):
        return
    if not processed_versions:
        full_refresh_tasks = [
            lambda: publish_views(store, versions=versions),
            lambda: _read_current_index(store),
        ]
        run_concurrently(store.spark, call, full_refresh_tasks)
        return

    index = _read_current_index(store)
    with (
        _get_affected_stages(
            index, Lifecycle.stored(store, processed_versions)
        ) as stages,
        staged(
            _consolidate_with_counts(stages.filter("stage = 'opened'")).select(
                *OPENED_COLUMNS
            )
        ) as opened,
    ):
        tx_hashes = opened.select(_promised_hash().alias("key"))
        l1 = filter_by_values(index.filter("stage = 'landed'"), tx_hashes, "key")
        sealed = stages.filter("stage = 'sealed'")
        settled = stages.filter("stage = 'settled'")
        with staged(build_preconfs(sealed, opened, settled, l1)) as preconfs:

            def upsert_view(change: tuple[str, DataFrame, list[str]]) -> None:
                name, df, key = change
                report_repeated_keys(store, name, df)
                store.derived(name).upsert(df, key, versions=versions)

            changes = [
                (OPENED_VIEW, opened, OPENING_KEY),
                (PRECONF_VIEW, preconfs, VIEW_KEYS[PRECONF_VIEW]),
            ]
            run_concurrently(store.spark, upsert_view, changes)
