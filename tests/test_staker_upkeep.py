"""Tests for incremental staker correction. All validators and stakers are synthetic."""

from sealbook.operators.frames import from_records
from sealbook.plans.staking.correction import (
    CORRECTED_STAKES,
    compute_corrected_stakes,
    update_corrected_stakes,
)
from sealbook.schemas import SCHEMAS, STAKED, STAKED_OLD
from sealbook.store import Store
from tests.comparing import collect_rows


def stake(store, table_name, block, staker, validators):
    common_fields = {
        "block_number": block,
        "hash": "0x1",
        "msgsender": staker,
        "txoriginator": staker,
    }
    records = (common_fields | {"valblspubkey": validator} for validator in validators)
    store.table(table_name).append(
        from_records(store.spark, records, SCHEMAS[table_name])
    )


def test_update_recomputes_only_validators_with_new_stakes(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    stake(store, STAKED_OLD, 1, "owner", "abcdef")
    stake(store, STAKED, 5, "migrator", "abcdef")
    update_corrected_stakes(store)
    stake(store, STAKED_OLD, 2, "heir", "a")
    stake(store, STAKED, 6, "migrator", "bz")
    update_corrected_stakes(store)
    update_corrected_stakes(store)

    full_recompute_df = compute_corrected_stakes(
        store.rows(STAKED), store.rows(STAKED_OLD)
    )
    assert collect_rows(store.derived(CORRECTED_STAKES).read()) == collect_rows(
        full_recompute_df
    )
    assert collect_rows(store.reports("staker_corrections"), "validators") == [
        (2,),
        (6,),
    ]
