"""Tests for store repair. All transactions are synthetic."""

import pytest

from sealbook.plans.commitments.lifecycle import OPENED_VIEW, PRECONF_VIEW, Lifecycle
from sealbook.plans.repair import REORG_QUARANTINE, store_repair
from sealbook.schemas import L1_TRANSACTIONS, SETTLED
from tests.building import config, make_data_folder, make_hash, make_log
from tests.comparing import collect_rows

SETTLEMENT = config(
    "CommitmentProcessed", "indexed bytes32 commitmentIndex, bool isSlash"
)


@pytest.fixture
def damaged(tmp_path):
    """Create a commitment with a missed settlement and a transaction reorged to a later block."""
    event = {"block_number": 1, "hash": "h", "commitmentindex": make_hash(7)}
    l1_transaction = {"chain": "l1", "hash": "0xaa"}
    return make_data_folder(
        tmp_path / "data",
        event_configs=[SETTLEMENT | {"start_block": 8}],
        raw_logs=[
            make_log(SETTLEMENT, block, 0, make_hash(7), True, hash="s")
            for block in (3, 10)
        ],
        raw_txs=[
            l1_transaction | {"block_number": block, "timestamp": block}
            for block in (5, 6, 200_000)
        ],
        unopenedcommitmentstored=[event],
        openedcommitmentstored=[event | {"txnhash": "aa"}],
        commitmentprocessed=[{"block_number": 9, "hash": "other"}],
        l1transactions=[
            {"block_number": 5, "hash": "0xaa", "timestamp": 5, "extra_data": "0x01"}
        ],
    )


def assert_repaired(store):
    assert collect_rows(store.rows(SETTLED), "block_number") == [(3,), (9,)]
    assert collect_rows(store.rows(L1_TRANSACTIONS), "block_number") == [(200_000,)]
    quarantined_df = store.quarantine(REORG_QUARANTINE).read()
    assert collect_rows(
        quarantined_df, "block_number", "extra_data", "moved_to_block"
    ) == [(5, "0x01", 200_000)]
    assert collect_rows(store.derived(OPENED_VIEW).read()) == collect_rows(
        Lifecycle.stored(store).opened()
    )
    assert collect_rows(store.derived(PRECONF_VIEW).read(), "isslash", "timestamp") == [
        (True, 200_000)
    ]


def test_repair_reports_changes_and_is_idempotent(spark, damaged, store):
    assert collect_rows(store_repair(spark, damaged, store.folder.path)) == [
        (SETTLED, 3, "s", "add_event", None, f"{make_hash(7)}|true"),
        (L1_TRANSACTIONS, 5, "0xaa", "drop_tx", 5, None),
        (L1_TRANSACTIONS, 200_000, "0xaa", "add_tx", 200_000, None),
    ]
    assert store_repair(spark, damaged, store.folder.path).isEmpty()
    assert_repaired(store)


def test_repair_resumes_after_failure_in_any_stage(spark, damaged, store, failing_save):
    failure_points = [
        (SETTLED, 4),
        (L1_TRANSACTIONS, 2),
        (REORG_QUARANTINE, 1),
        (L1_TRANSACTIONS, 1),
    ]
    for table, nth in [*failure_points, (PRECONF_VIEW, 1)]:
        with failing_save(table, nth), pytest.raises((OSError, RuntimeError)):
            store_repair(spark, damaged, store.folder.path)
    store_repair(spark, damaged, store.folder.path)
    assert_repaired(store)
