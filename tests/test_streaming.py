"""Streaming jobs must converge to their definitions regardless of batching, order or replays."""

import random
import time
from collections import defaultdict
from pathlib import Path

import pytest

from sealbook.jobs import all_jobs
from sealbook.plans.commitments.lifecycle import (
    LIFECYCLE_TABLES,
    OPENED_VIEW,
    Lifecycle,
    read_preconfs,
)
from sealbook.plans.ingest.stored import import_tables
from sealbook.schemas import LOGS, OPENED_V1, OPENED_V2, SEALED, SETTLED, TRANSACTIONS
from sealbook.sources.tables import stream_table
from sealbook.streaming.archive import archive_table, start_log_archive
from sealbook.streaming.l1 import lookup_status_table
from tests.building import config, make_data_folder, write_table_file, make_log
from tests.comparing import assert_matches_definition, collect_rows

JOBS = all_jobs()
OPENED_EVENT_CONFIGS = [OPENED_V1, OPENED_V2]
PING_EVENT_CONFIG = config("Ping", "uint8 level")

# Each streaming job's input tables, and whether it guarantees deduplication of redelivered rows.
STREAMING_JOB_CASES = {
    "stream_event_ingest": ([LOGS], True),
    "stream_logs_to_preconf_txs": ([LOGS], True),
    "stream_replay_dedup": ([LOGS], True),
    "stream_l1_enrichment": ([*OPENED_EVENT_CONFIGS, TRANSACTIONS], True),
    "stream_l1_waitlist": ([*OPENED_EVENT_CONFIGS, TRANSACTIONS], True),
    "stream_opened_upsert": (OPENED_EVENT_CONFIGS, True),
    "stream_view_refresh": (LIFECYCLE_TABLES, True),
    "stream_overdue_settlements": ([SEALED, SETTLED], True),
    "stream_provider_slashes": ([SEALED, SETTLED], True),
    "stream_bid_windows": (OPENED_EVENT_CONFIGS, False),
    "stream_bidder_sessions": (OPENED_EVENT_CONFIGS, False),
}


def split_into_random_batches(table_name, rows, num_batches):
    """Split a table's rows into random batches, keeping logs of one event and block together."""
    rng = random.Random(table_name)
    batches = [[] for _ in range(num_batches)]
    batch_by_key = defaultdict(lambda: rng.choice(batches))
    for i, row in enumerate(rows):
        batch_by_key[
            (row["topic0"], row["block_number"]) if table_name == LOGS else i
        ].append(row)
    return batches


@pytest.fixture(scope="session")
def new_run(tmp_path_factory, awkward_tables):
    """Return a factory for a job's data folder (all but its streamed tables) and store path."""

    def make_run_dirs(job_name):
        run_dir, (stream_inputs, _) = (
            tmp_path_factory.mktemp(job_name),
            STREAMING_JOB_CASES[job_name],
        )
        static_tables = {
            table: rows
            for table, rows in awkward_tables.items()
            if table not in stream_inputs
        }
        return make_data_folder(run_dir / "landing", **static_tables), str(
            run_dir / "store"
        )

    return make_run_dirs


def simulate_crash_before_checkpoint(store_dir, batch_id):
    """Delete a micro-batch's checkpoint commit, as if it crashed right after writing its output."""
    (commits_dir,) = Path(store_dir).glob("progress/*/commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


def test_stream_resumes_from_store_written_by_batch_job(spark, sample_dir, store):
    batch_row_count = JOBS["logs_to_preconf_txs"](
        spark, sample_dir, store.folder.path
    ).count()
    JOBS["stream_logs_to_preconf_txs"](spark, sample_dir, store.folder.path)
    published_rows = collect_rows(read_preconfs(spark, store.folder.path))
    assert published_rows == collect_rows(Lifecycle.stored(store).preconfs())
    assert len(published_rows) > batch_row_count
    assert collect_rows(store.derived(OPENED_VIEW).read()) == collect_rows(
        Lifecycle.stored(store).opened()
    )


def test_view_refresh_includes_backfilled_rows(spark, tmp_path, store):
    event = {"block_number": 1, "hash": "h", "commitmentindex": "c"}
    landing_dir = make_data_folder(
        tmp_path / "landing",
        unopenedcommitmentstored=[event],
        openedcommitmentstored=[event | {"txnhash": "aa", "blocknumber": 5}],
        commitmentprocessed=[event],
        l1transactions=[{"block_number": 9, "hash": "0xbb"}],
        raw_txs=[{"chain": "l1", "block_number": 5, "hash": "0xaa"}],
    )
    assert JOBS["stream_view_refresh"](spark, landing_dir, store.folder.path).isEmpty()
    JOBS["l1_gap_backfill"](spark, landing_dir, store.folder.path)
    refreshed_df = JOBS["stream_view_refresh"](spark, landing_dir, store.folder.path)
    assert collect_rows(refreshed_df, "commitmentindex", "hash") == [("c", "0xaa")]


def test_stream_accepts_store_as_source(spark, awkward_dir, store):
    import_tables(store, awkward_dir, OPENED_EVENT_CONFIGS)
    windows_df = JOBS["stream_bid_windows"](spark, store.folder.path)
    assert_matches_definition(windows_df, awkward_dir, "stream_bid_windows")


def test_failed_event_write_is_retried_without_blocking_others(
    spark, tmp_path, store, failing_save
):
    pong_config = config("Pong", "")
    logs = [make_log(PING_EVENT_CONFIG, 1, 0, 7), make_log(pong_config, 1, 1)]
    landing_dir = make_data_folder(
        tmp_path / "landing",
        event_configs=[PING_EVENT_CONFIG, pong_config],
        raw_logs=logs,
    )
    with failing_save("tables/ping"), pytest.raises(
        RuntimeError, match="could not write ping"
    ):
        JOBS["stream_event_ingest"](spark, landing_dir, store.folder.path)
    assert store.table_names() == ["pong"]
    result_df = JOBS["stream_event_ingest"](spark, landing_dir, store.folder.path)
    assert collect_rows(result_df, "table_name", "params") == [
        ("ping", "7"),
        ("pong", ""),
    ]
    first_cycle_df = store.reports("event_loads").filter("cycle_no = 0")
    assert collect_rows(first_cycle_df, "status", "inserted") == [
        ("failed", 0),
        ("written", 1),
    ]


@pytest.mark.parametrize(("skip_late", "blocks"), [(False, [4, 5, 6]), (True, [5, 6])])
def test_late_logs_are_ingested_unless_skip_late_is_set(
    spark, tmp_path, store, skip_late, blocks
):
    landing_dir = make_data_folder(
        tmp_path / "landing", event_configs=[PING_EVENT_CONFIG]
    )
    for batch_blocks in ([5], [4, 5, 6]):
        write_table_file(
            landing_dir,
            LOGS,
            [make_log(PING_EVENT_CONFIG, block, 0, 1) for block in batch_blocks],
        )
        JOBS["stream_event_ingest"](
            spark, landing_dir, store.folder.path, skip_late=skip_late
        )
    assert [
        block for (block,) in collect_rows(store.table("ping").read(), "block_number")
    ] == blocks


def test_waitlist_matches_late_transaction_without_new_opening(spark, tmp_path, store):
    def ingest_and_get_waitlist(table, **row):
        write_table_file(landing_dir, table, [row])
        waitlist = collect_rows(
            JOBS["stream_l1_waitlist"](spark, landing_dir, store.folder.path)
        )
        assert waitlist == collect_rows(lookup_status_table(store).read())
        return waitlist

    landing_dir = make_data_folder(tmp_path / "landing")
    l1_tx = {"chain": "l1", "hash": "0xaa"}
    pending_rows = ingest_and_get_waitlist(
        OPENED_V2, block_number=1, hash="h", txnhash="aa"
    )
    assert pending_rows == [("0xaa", 1, 1, 0, None, "awaited")]
    assert ingest_and_get_waitlist(TRANSACTIONS, block_number=9, **l1_tx) == [
        ("0xaa", 1, 1, 1, 9, "found")
    ]
    assert ingest_and_get_waitlist(TRANSACTIONS, block_number=8, **l1_tx) == [
        ("0xaa", 1, 1, 2, 9, "found")
    ]


def test_stream_completes_commitments_when_only_transactions_arrive(
    spark, tmp_path, store, awkward_tables, awkward_dir
):
    job_name = "stream_logs_to_preconf_txs"
    landing_dir = make_data_folder(
        tmp_path / "landing", **awkward_tables | {TRANSACTIONS: []}
    )
    assert JOBS[job_name](spark, landing_dir, store.folder.path).isEmpty()
    write_table_file(landing_dir, TRANSACTIONS, awkward_tables[TRANSACTIONS])
    assert_matches_definition(
        JOBS[job_name](spark, landing_dir, store.folder.path), awkward_dir, job_name
    )


def test_backlog_can_be_processed_one_file_per_micro_batch(spark, tmp_path, store):
    for block in (3, 1, 3):
        write_table_file(tmp_path, LOGS, [make_log(PING_EVENT_CONFIG, block, 0, 1)])
    JOBS["stream_replay_dedup"](
        spark, str(tmp_path), store.folder.path, files_per_cycle=1
    )
    assert collect_rows(store.reports("log_archive"), "inserted") == [(0,), (1,), (1,)]


def test_overdue_alert_fires_as_chain_head_advances_and_clears_on_timely_settlement(
    spark, tmp_path, store
):
    def ingest_and_get_alerts(table, block_number, commitment_index):
        row = {
            "block_number": block_number,
            "hash": "h",
            "commitmentindex": commitment_index,
        }
        write_table_file(tmp_path, table, [row])
        alerts_df = JOBS["stream_overdue_settlements"](
            spark, str(tmp_path), store.folder.path
        )
        return collect_rows(alerts_df, "commitmentindex", "status")

    assert ingest_and_get_alerts(SEALED, 1, None) == []
    assert ingest_and_get_alerts(SEALED, 10, "c") == []
    assert ingest_and_get_alerts(SETTLED, 1_810, None) == []
    assert ingest_and_get_alerts(SETTLED, 1_811, None) == [("c", "unsettled")]
    assert ingest_and_get_alerts(SETTLED, 1_900, "c") == [("c", "settled_late")]
    assert ingest_and_get_alerts(SETTLED, 1_809, "c") == []


def test_late_opening_merges_two_sessions(spark, tmp_path, store):
    def ingest_and_get_session_sizes(*timestamps_ms):
        rows = [
            {"block_number": ms, "hash": "h", "bidder": "b", "dispatchtimestamp": ms}
            for ms in timestamps_ms
        ]
        write_table_file(tmp_path, OPENED_V1, rows)
        sessions_df = JOBS["stream_bidder_sessions"](
            spark, str(tmp_path), store.folder.path
        )
        return collect_rows(sessions_df, "openings")

    assert ingest_and_get_session_sizes(0, 600_000, 900_001) == [(1,), (1,), (1,)]
    assert ingest_and_get_session_sizes(300_000) == [(1,), (3,)]


def test_continuous_stream_runs_until_stopped(spark, tmp_path, store):
    write_table_file(tmp_path, LOGS, [make_log(PING_EVENT_CONFIG, 100_000, 0, 1)])
    query = start_log_archive(
        store, stream_table(spark, str(tmp_path), LOGS), continuous=True
    )
    try:
        deadline = time.monotonic() + 120
        while query.lastProgress is None and time.monotonic() < deadline:
            time.sleep(0.1)
        assert query.isActive
    finally:
        query.stop()
    assert (archive_table(store).folder / "chain=protocol/block_bucket=1").exists()
