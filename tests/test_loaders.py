"""What the batch loaders leave in the store, also when they are repeated or stopped."""

import datetime as dt
import json
from decimal import Decimal

import pytest

from sealbook.plans.commitments.lifecycle import OPENED_VIEW, Lifecycle
from sealbook.plans.ingest import enrich
from sealbook.plans.ingest.batches import (
    idempotent_append,
    validate_event_batches,
    write_batches,
    write_event_batches,
)
from sealbook.plans.ingest.events import event_backfill, event_ingest_cycle
from sealbook.plans.ingest.l1 import (
    l1_fetch_cycle,
    l1_gap_backfill,
    read_stored_transactions,
    tx_lookup_by_hash,
)
from sealbook.plans.ingest.quarantine import bad_log_table, quarantine_bad_logs
from sealbook.plans.ingest.scans import incremental_event_scan
from sealbook.plans.ingest.stored import block_partitioned_write, high_water_mark
from sealbook.plans.interfaces.catalog import abi_event_catalog
from sealbook.plans.interfaces.configs import abi_event_configs
from sealbook.plans.service import logs_to_preconf_txs
from sealbook.schemas import (
    BATCHES,
    CONFIGS,
    L1_TRANSACTIONS,
    LOGS,
    LOG_COLUMNS,
    SETTLED,
    TRANSACTIONS,
)
from sealbook.store import Store
from tests.building import (
    MAX_UINT64,
    MULTI_PARTITION_SETTINGS,
    address,
    config,
    make_data_folder,
    fetched,
    make_dataframe,
    make_hash,
    write_table_file,
    make_log,
)
from tests.comparing import assert_matches_definition, collect_rows

DEPOSIT = config(
    "Deposit", "indexed address from, uint256 amount, uint32 window, bool block_bucket"
)
SETTLEMENT = config(
    "CommitmentProcessed",
    "indexed bytes32 commitmentIndex, bool isSlash",
    start_block=7,
)


def make_l1_transaction(block_number, tx_hash):
    return {
        "chain": "l1",
        "block_number": block_number,
        "hash": tx_hash,
        "from_addr": address(1),
    }


@pytest.fixture
def two_events(tmp_path):
    """Settlements in blocks 5 to 9, of which block 5 is stored, and a single deposit."""
    deposit = make_log(DEPOSIT, 100_001, 0, address(3), MAX_UINT64, 9, True)
    settlements = [
        make_log(SETTLEMENT, block, 0, make_hash(block), False)
        for block in range(5, 10)
    ]
    return make_data_folder(
        tmp_path / "data",
        event_configs=[DEPOSIT, SETTLEMENT, config("NeverEmitted", "")],
        raw_logs=[deposit, *settlements],
        raw_txs=[
            make_l1_transaction(100_001, deposit["hash"])
            | {"chain": "protocol", "gas_used": 21}
        ],
        commitmentprocessed=[{"block_number": 5, "hash": "0x5", "isslash": True}],
    )


def test_a_new_config_becomes_a_typed_table(spark, two_events, store):
    event_backfill(spark, two_events, store.folder.path)
    assert store.table_names() == ["commitmentprocessed", "deposit"]
    columns = ["from", "amount", "window", "block_bucket_", "gas_used", "block_bucket"]
    expected = (address(3), Decimal(MAX_UINT64), 9, True, 21, 1)
    assert collect_rows(store.table("deposit").read(), *columns) == [expected]


def test_a_cycle_resumes_past_mark_and_start_block_and_widens_the_table(
    spark, two_events, store
):
    event_ingest_cycle(spark, two_events, store.folder.path)
    stored = collect_rows(
        store.table("commitmentprocessed").read(),
        "block_number",
        "isslash",
        "log_index",
    )
    assert stored == [(5, True, None), (8, False, 0), (9, False, 0)]
    again = event_ingest_cycle(spark, two_events, store.folder.path)
    assert collect_rows(again, "old_mark", "status") == [
        (0, "empty"),
        (9, "empty"),
        (100_001, "empty"),
    ]


def test_an_event_that_fails_while_writing_stops_no_other_and_is_redone(
    spark, two_events, store, failing_save
):
    with failing_save("tables/commitmentprocessed", nth=4):
        first = event_ingest_cycle(spark, two_events, store.folder.path)
    statuses = dict(collect_rows(first, "table_name", "status"))
    assert (statuses["commitmentprocessed"], statuses["deposit"]) == (
        "failed",
        "written",
    )
    assert statuses["neveremitted"] == "empty"
    second = event_ingest_cycle(spark, two_events, store.folder.path)
    redone = second.filter("table_name = 'commitmentprocessed'")
    assert collect_rows(redone, "old_mark", "fetched", "stored_rows", "new_mark") == [
        (5, 2, 3, 9)
    ]


def test_the_preview_and_the_marks_are_those_of_the_next_cycle(
    spark, two_events, store, failing_save
):
    def preview():
        logs = incremental_event_scan(spark, two_events, store.folder.path)
        return collect_rows(logs, "table_name", "block_number")

    def marks(*folders):
        return {
            name: mark
            for name, mark in high_water_mark(spark, *folders).collect()
            if mark
        }

    assert preview() == [(SETTLED, 8), (SETTLED, 9), ("deposit", 100_001)]
    assert marks(two_events, store.folder.path) == {SETTLED: 5}
    event_ingest_cycle(spark, two_events, store.folder.path)
    assert preview() == []

    write_table_file(
        two_events, LOGS, [make_log(DEPOSIT, 100_002, 0, address(3), 1, 1, True)]
    )
    with failing_save("tables/deposit", nth=2):
        event_ingest_cycle(spark, two_events, store.folder.path)
    assert marks(store.folder.path) == {SETTLED: 9, "deposit": 100_001}
    assert preview() == [("deposit", 100_002)]
    fetches = event_ingest_cycle(spark, two_events, store.folder.path).filter(
        "fetched > 0"
    )
    assert collect_rows(fetches, "table_name", "fetched") == [("deposit", 1)]


def test_an_unreadable_signature_is_reported_while_the_others_load(spark, two_events):
    broken = config("Broken", "fixed8x1 rate")
    write_table_file(two_events, CONFIGS, [broken])
    write_table_file(two_events, LOGS, [make_log(broken, 1, 0, 1)])
    statuses = dict(
        collect_rows(event_ingest_cycle(spark, two_events), "table_name", "status")
    )
    assert (statuses["broken"], statuses["deposit"]) == ("unreadable", "written")


def test_a_rejected_event_widens_no_scan_and_payloads_are_shuffled_twice(
    recording_session, two_events
):
    write_table_file(
        two_events, LOGS, [make_log(DEPOSIT, 1, 0, address(3), 1, 1, True, hash=None)]
    )
    session, plans = recording_session(MULTI_PARTITION_SETTINGS)
    event_backfill(session, two_events)
    assert (
        "GreaterThanOrEqual(block_number,8), LessThanOrEqual(block_number,9)"
        in plans[0]
    )
    log_side = plans[0].partition(f"{LOGS}.parquet")[0]
    assert log_side.count("Exchange hashpartitioning") == 2


def test_the_l1_cycle_shuffles_only_what_is_pending(recording_session, tmp_path, store):
    def opening(txnhash, block):
        return {
            "block_number": 1,
            "hash": txnhash,
            "txnhash": txnhash,
            "blocknumber": block,
        }

    data_dir = make_data_folder(
        tmp_path / "data",
        openedcommitmentstored=[opening("aa", 101), opening("bb", 101)],
        openedcommitmentstoredv2=[opening("aa", 99), opening("bb", None)],
        l1transactions=[{"block_number": 100, "hash": "0x00"}],
        raw_txs=[make_l1_transaction(101, "0xaa"), make_l1_transaction(101, "0xbb")]
        * 2,
    )
    session, plans = recording_session(MULTI_PARTITION_SETTINGS)
    stored = l1_fetch_cycle(session, data_dir, store.folder.path)
    assert collect_rows(stored, "hash") == [("0x00",), ("0xaa",)]
    _, pending, found, _ = plans
    assert pending.count("Or(GreaterThan(blocknumber,100),IsNull(blocknumber))") == 2
    assert "LeftSemi" in found and "Aggregate" not in found.partition("LeftSemi")[2]

    plans.clear()
    l1_fetch_cycle(session, data_dir, store.folder.path)
    assert len(plans) == 1 and TRANSACTIONS not in plans[0]


def test_rejected_events_are_reported_and_bad_logs_kept_whole(spark, tmp_path, store):
    values = [address(3), 1, 1, True]
    # Corrupted logs, made up for the test.
    bad = [
        make_log(DEPOSIT, 1, 1, *values, hash=None),
        make_log(DEPOSIT, 1, 2, *values, data="0xzz"),
    ]
    logs = [make_log(DEPOSIT, 1, 0, *values), *bad, *bad]
    data_dir = make_data_folder(
        tmp_path / "data", event_configs=[DEPOSIT], raw_logs=logs
    )
    assert event_backfill(spark, data_dir, store.folder.path).isEmpty()
    report = store.reports("event_loads").first()
    assert (report.status, report.malformed, report.null_keys) == ("rejected", 1, 1)
    kept = bad_log_table(store).read().orderBy("log_index").toArrow()
    assert kept["reason"].to_pylist() == ["null_key", "bad_hex"]
    assert kept.select(LOG_COLUMNS).to_pylist() == [
        dict.fromkeys(LOG_COLUMNS) | log for log in bad
    ]
    assert (
        event_backfill(spark, data_dir, store.folder.path, skip_null_keys=True).count()
        == 1
    )


def test_a_large_batch_finds_its_transactions_without_a_broadcast(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(enrich, "BROADCAST_LOGS", 0)
    assert_matches_definition(
        event_backfill(spark, awkward_dir), awkward_dir, "event_backfill"
    )


@pytest.mark.parametrize(
    "job",
    [
        event_backfill,
        write_event_batches,
        idempotent_append,
        block_partitioned_write,
        l1_fetch_cycle,
        quarantine_bad_logs,
        logs_to_preconf_txs,
    ],
)
def test_running_again_changes_nothing(spark, in_parallel, awkward_dir, job):
    def stored_files(store):
        tables = [*map(store.table, store.table_names()), bad_log_table(store)]
        return {
            file
            for table in tables
            if table.exists()
            for file in table.read().inputFiles()
        }

    def scenario(job):
        store = Store(spark)
        job(spark, awkward_dir, store.folder.path)
        files = stored_files(store)
        again = job(spark, awkward_dir, store.folder.path)
        assert_matches_definition(again, awkward_dir, job.__name__)
        assert stored_files(store) == files

    in_parallel(scenario)


def test_the_service_resumes_after_a_stop_in_any_stage(
    spark, sample_dir, store, failing_save
):
    stops = [
        ("tables/staked_old", 2),
        ("derived/staked", 1),
        ("tables/openedcommitmentstoredv2", 2),
        ("tables/l1transactions", 2),
        ("derived/opened_commitments_all", 1),
        ("derived/preconf_txs", 1),
    ]
    for table, nth in stops:
        with failing_save(table, nth), pytest.raises((OSError, RuntimeError)):
            logs_to_preconf_txs(spark, sample_dir, store.folder.path)
    result = logs_to_preconf_txs(spark, sample_dir, store.folder.path)
    assert_matches_definition(result, sample_dir, "logs_to_preconf_txs")


def test_a_later_run_of_the_service_merges_into_the_derived_tables(
    spark, tmp_path, awkward_tables, store
):
    logs = sorted(awkward_tables[LOGS], key=lambda log: log["block_number"])
    data_dir = make_data_folder(
        tmp_path / "data", **awkward_tables | {LOGS: logs[:-150]}
    )
    before = logs_to_preconf_txs(spark, data_dir, store.folder.path).count()
    write_table_file(data_dir, LOGS, logs[-150:])
    after = collect_rows(logs_to_preconf_txs(spark, data_dir, store.folder.path))
    assert (
        after == collect_rows(Lifecycle.stored(store).preconfs())
        and len(after) > before
    )
    assert collect_rows(store.derived(OPENED_VIEW).read()) == collect_rows(
        Lifecycle.stored(store).opened()
    )


def test_fetched_values_get_their_storage_types_and_keep_them(spark, store):
    def row(batch_id, *fields):
        key = [("Block_Number", "String", str(batch_id)), ("hash", "UInt64", "1")]
        return make_dataframe(
            spark, BATCHES, [fetched(batch_id, 0, " Paid", *key, *fields)]
        )

    first = row(
        1,
        ("amount", "UInt64", str(MAX_UINT64)),
        ("From", "Boolean", "true"),
        ("window", "UInt32", "07"),
        ("time", "Datetime", "2025-02-24T18:16:36.186Z"),
    )
    second = row(
        2,
        ("amount", "Float64", "1.5"),
        ("window", "UInt64", "8"),
        ("fee", "Float64", "2.5"),
    )
    assert [write_batches(store, rows) for rows in (first, second)] == [{"paid": 1}] * 2
    stored = store.table("paid").read().orderBy("block_number").toArrow().to_pydict()
    assert stored["amount"] == [Decimal(MAX_UINT64), None]
    assert stored["_unreadable"] == [None, '{"amount":"1.5"}']
    assert stored["time"] == [
        dt.datetime(2025, 2, 24, 18, 16, 36, 186_000, dt.UTC),
        None,
    ]
    assert stored["from"] == [True, None]
    assert stored["window"] == ["07", "8"]
    assert stored["fee"] == [None, 2.5]


def test_an_empty_stored_table_still_fixes_the_types(spark, tmp_path):
    fields = [
        ("block_number", "String", "1"),
        ("hash", "String", "h"),
        ("isSlash", "String", "no"),
    ]
    data_dir = make_data_folder(
        tmp_path, event_batches=[fetched(1, 0, "CommitmentProcessed", *fields)]
    )
    assert collect_rows(idempotent_append(spark, data_dir)) == [
        (1, "h", None, None, True)
    ]


def test_rejected_batches_are_quarantined_whole_and_once(spark, awkward_dir, store):
    for _ in range(2):
        statuses = validate_event_batches(spark, awkward_dir, store.folder.path)
    kept = store.quarantine("batches").read()
    batch = ["batch_id", "table_name", "status"]
    rejected = statuses.filter("status != 'ok'")
    assert collect_rows(kept.groupBy(*batch).count()) == collect_rows(
        rejected, *batch, "batch_rows"
    )


def test_invalid_interfaces_are_quarantined_and_configs_published(
    spark, tmp_path, store
):
    inputs = [
        {"name": "a", "type": "int8"},
        {"name": "b", "type": "bool"},
        {"name": "a", "type": "uint8"},
    ]
    texts = [
        json.dumps([{"type": "event", "name": "Paid", "inputs": inputs}]),
        "[{",
        "[{}]",
    ]
    documents = [
        {"abi_id": i, "contract": "C", "abi": text} for i, text in enumerate(texts)
    ]
    abi_event_configs(
        spark,
        make_data_folder(tmp_path / "data", contract_abis=documents),
        store.folder.path,
    )
    assert store.derived("abi_event_configs").read().first().mapping == {
        "a": "uint32",
        "b": "uint64",
    }
    assert collect_rows(store.quarantine("interfaces").read(), "abi", "fault") == [
        ("[{", "not_a_json_array_of_objects"),
        ("[{}]", "entry_without_type"),
    ]


def test_a_mistyped_list_differs_from_a_missing_one(spark, tmp_path, store):
    def event(members):
        return f'[{{"type": "event", "name": "A"{members}}}]'

    valid = [
        event(""),
        event(', "inputs": null'),
        event(', "inputs": [], "outputs": 7'),
    ]
    # Broken documents, made up for the test.
    lists = [
        '["uint8"]',
        "[[]]",
        '"[]"',
        "0",
        '{"type": "bool"}',
        '[{"type": "bool"}, 1]',
    ]
    invalid = [event(f', "inputs": {inputs}') for inputs in lists]
    invalid += [
        event("") + junk
        for junk in (',"x":1', ",[]", "]", '],"x":[1', ',[{"type":"1"}]]')
    ]
    invalid += [event('}, {"type": "function", "name": "f", "outputs": [true]')]
    documents = [
        {"abi_id": i, "contract": "C", "abi": t} for i, t in enumerate(valid + invalid)
    ]
    data_dir = make_data_folder(tmp_path / "data", contract_abis=documents)
    catalog = abi_event_catalog(spark, data_dir, store.folder.path)
    assert collect_rows(catalog, "abi_id", "signature") == [
        (0, "A()"),
        (1, "A()"),
        (2, "A()"),
    ]
    assert collect_rows(store.quarantine("interfaces").read(), "abi") == [
        (t,) for t in sorted(invalid)
    ]


def test_nothing_is_looked_up_while_the_openings_are_missing(spark, tmp_path):
    write_table_file(tmp_path, L1_TRANSACTIONS, [{"block_number": 1, "hash": "0xa"}])
    assert collect_rows(l1_fetch_cycle(spark, str(tmp_path)), "hash", "is_new") == [
        ("0xa", False)
    ]


def test_the_gap_backfill_recovers_what_the_mark_skips(spark, tmp_path, store):
    openings = [
        {
            "block_number": 1,
            "hash": name,
            "commitmentindex": name,
            "txnhash": name,
            "blocknumber": block,
        }
        for name, block in {"aa": 99, "bb": 100, "cc": 101}.items()
    ]
    data_dir = make_data_folder(
        tmp_path / "data",
        openedcommitmentstored=openings,
        l1transactions=[{"block_number": 100, "hash": "0xbb"}],
        raw_txs=[
            make_l1_transaction(row["blocknumber"], "0x" + row["txnhash"])
            for row in openings
        ],
    )
    assert collect_rows(l1_fetch_cycle(spark, data_dir), "hash") == [
        ("0xbb",),
        ("0xcc",),
    ]
    for _ in range(2):
        gaps = l1_gap_backfill(spark, data_dir, store.folder.path)
    assert collect_rows(gaps, "txnhash", "reason") == [
        ("aa", "missed"),
        ("cc", "pending"),
    ]
    assert collect_rows(read_stored_transactions(store), "hash", "is_new") == [
        ("0xaa", True),
        ("0xbb", False),
    ]
    found = tx_lookup_by_hash(spark, data_dir, "aa,0xcc,dd")
    assert collect_rows(found, "hash") == [("0xaa",), ("0xcc",)]
    assert tx_lookup_by_hash(spark, data_dir, "").isEmpty()
