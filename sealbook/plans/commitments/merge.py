"""Incrementally merge into `preconf_txs`, recomputing only commitments affected by new rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.jobs import job
from sealbook.operators.frames import union_by_name
from sealbook.operators.joins import semi_join
from sealbook.plans.commitments.lifecycle import (
    COMMITMENT_KEY,
    PRECONF_FACTS,
    PRECONF_VIEW,
    Lifecycle,
    all_openings,
    with_promised_hash,
)
from sealbook.plans.commitments.views import VIEW_KEYS
from sealbook.scratch import materialize, staged
from sealbook.store import Store
from sealbook.store.derived import DerivedTable

MERGED_PRECONFS = "merged_preconf_txs"
PRECONF_KEY = VIEW_KEYS[PRECONF_VIEW]


def find_changed_keys(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the keys whose rows or duplicate counts differ between two `preconf_txs` snapshots."""
    combined = union_by_name(
        [
            old.selectExpr(*PRECONF_FACTS, "false AS is_new"),
            new.selectExpr(*PRECONF_FACTS, "true AS is_new"),
        ]
    )
    row_counts = combined.groupBy(*PRECONF_FACTS).agg(
        F.expr("count_if(NOT is_new) AS old"), F.expr("count_if(is_new) AS new")
    )
    key_diffs = row_counts.groupBy(*PRECONF_KEY).agg(
        F.expr("bool_or(old != new) AS differs"),
        F.expr("IF(sum(old) = 0, 'insert', 'update') AS change_type"),
        F.expr("sum(old) AS old_rows"),
        F.expr("sum(new) AS new_rows"),
        F.expr("max(IF(old > 0, bid, NULL)) AS old_bid"),
        F.expr("max(IF(new > 0, bid, NULL)) AS new_bid"),
    )
    return key_diffs.filter("differs").drop("differs")


def find_affected_commitments(
    new_rows: Lifecycle, openings: DataFrame, l1_hashes: DataFrame
) -> DataFrame:
    """Return the keys of commitments with a new event or an opening that matches `l1_hashes`."""
    matched_openings = semi_join(with_promised_hash(openings), l1_hashes, ["hash"])
    events = (
        new_rows.sealed,
        new_rows.opened_v1,
        new_rows.opened_v2,
        new_rows.settled,
        matched_openings,
    )
    return (
        union_by_name(df.select(*COMMITMENT_KEY) for df in events).dropna().distinct()
    )


def merge_new_rows(target: DerivedTable, tables: Lifecycle) -> DataFrame:
    """Upsert the changes caused by source rows above the target's watermarks, and return them."""
    new_rows = tables.after(target.note("marks"))
    openings = all_openings(tables.opened_v1, tables.opened_v2)
    events = (tables.sealed, tables.opened_v1, tables.opened_v2, tables.settled)
    with (
        staged(new_rows.l1.select("hash")) as l1_hashes,
        staged(
            find_affected_commitments(new_rows, openings, l1_hashes)
        ) as affected_keys,
    ):
        affected = Lifecycle(
            *(semi_join(df, affected_keys, COMMITMENT_KEY) for df in events), tables.l1
        )
        recomputed = materialize(affected.preconfs())
        changes = materialize(
            find_changed_keys(
                semi_join(target.read(), affected_keys, COMMITMENT_KEY), recomputed
            )
        )
    target.upsert(
        semi_join(recomputed, changes, PRECONF_KEY), PRECONF_KEY, marks=tables.marks()
    )
    return changes


@job
def preconf_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of_block: int | None = None,
) -> DataFrame:
    """Incrementally update an older `preconf_txs` snapshot, and return the changes.

    The target table stores a watermark for each input. If it does not exist, it is first
    initialized as of `as_of_block`, which defaults to the midpoint of the sealed block range.
    """
    tables = Lifecycle.read(spark, data_dir)
    target = Store(spark, store_dir).derived(MERGED_PRECONFS)
    if not target.exists():
        if as_of_block is None:
            as_of_block = sum(tables.sealed_blocks()) // 2
        snapshot = tables.up_to(as_of_block)
        target.replace(snapshot.preconfs(), marks=snapshot.marks())
    return merge_new_rows(target, tables)
