import pytest

from sealbook.plans.commitments.lifecycle import (
    PRECONF_VIEW,
    consolidate,
    read_preconfs,
)
from sealbook.plans.commitments.lookups import (
    paginate,
    preconfs_by_bidder,
)
from sealbook.plans.commitments.merge import preconf_incremental_merge
from sealbook.plans.commitments.views import preconf_txs, view_refresh
from sealbook.plans.market import bidders
from sealbook.plans.service import logs_to_preconf_txs
from sealbook.plans.staking.correction import (
    compute_corrected_stakes,
    merge_staked_senders,
)
from sealbook.schemas import (
    L1_TRANSACTIONS,
    OPENED_V1,
    OPENED_V2,
    SETTLED,
    STAKED,
    STAKED_OLD,
)
from tests.building import make_data_folder, make_dataframe, write_table_file
from tests.comparing import assert_matches_definition, get_executed_plan, collect_rows


def event(block_number, commitment_index, **columns):
    return {
        "block_number": block_number,
        "hash": "0x1",
        "commitmentindex": commitment_index,
        **columns,
    }


def stake(block_number, validator, **columns):
    return {"block_number": block_number, "valblspubkey": validator, **columns}


@pytest.fixture
def one_commitment(tmp_path):
    return make_data_folder(
        tmp_path / "data",
        unopenedcommitmentstored=[event(1, "c")],
        openedcommitmentstored=[event(2, "c", txnhash="ab", blocknumber=9)],
        openedcommitmentstoredv2=[event(2, "other", txnhash="0xab")],
        commitmentprocessed=[event(3, "c")],
        l1transactions=[{"block_number": 9, "hash": "0xab"}],
    )


def test_consolidate_keeps_latest_target_block_treating_null_as_latest(spark):
    target_blocks = {
        "later": (10, 11),
        "earlier": (12, 11),
        "tied": (11, 11),
        "null": (None, 11),
    }
    v1_events = [
        event(1, name, blocknumber=pair[0], bid=1)
        for name, pair in target_blocks.items()
    ]
    v2_events = [
        event(1, name, blocknumber=pair[1], bidamt=2)
        for name, pair in target_blocks.items()
    ]
    opened_df = consolidate(
        make_dataframe(spark, OPENED_V1, v1_events),
        make_dataframe(spark, OPENED_V2, v2_events),
    )
    assert dict(collect_rows(opened_df, "commitmentindex", "bid")) == {
        "later": 2,
        "earlier": 1,
        "tied": 2,
        "null": 1,
    }


def test_narrow_projection_prunes_unused_columns(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_executed_plan(
        read_preconfs(spark, sample_dir).select("committer", "bid_eth")
    )
    assert "ReadSchema" in plan
    assert not any(
        column in plan for column in ("decaystart", "commitmentdigest", "extra_data")
    )


def test_error_lists_missing_input_tables(spark, tmp_path):
    write_table_file(tmp_path, OPENED_V1, [])
    with pytest.raises(FileNotFoundError, match="commitmentprocessed, l1transactions"):
        preconf_txs(spark, str(tmp_path))


def test_refresh_keeps_previous_table_on_duplicate_keys_or_write_failure(
    spark, one_commitment, store, failing_save
):
    def refresh():
        outcomes = view_refresh(spark, one_commitment, store.folder.path, cycles=1)
        return [
            row[1:]
            for row in collect_rows(outcomes, "view_name", "status", "visible_rows")
        ]

    assert refresh() == [("published", 2), ("published", 1)]
    with failing_save("opened_commitments_all"):
        assert refresh() == [("failed", 2), ("published", 1)]
    write_table_file(one_commitment, SETTLED, [event(4, "c")])
    assert refresh() == [("published", 2), ("rejected", 1)]


def test_refresh_preserves_published_rows(spark, sample_dir, store):
    published_rows = collect_rows(
        logs_to_preconf_txs(spark, sample_dir, store.folder.path)
    )
    outcomes = view_refresh(spark, store.folder.path, store.folder.path)
    assert collect_rows(read_preconfs(spark, store.folder.path)) == published_rows
    assert collect_rows(outcomes, "cycle_no") == [(1,), (1,)]


def test_lookups_avoid_unnecessary_materialization(recording_session, sample_dir):
    session, write_plans = recording_session({})
    assert "TakeOrderedAndProject" in get_executed_plan(
        preconfs_by_bidder(session, sample_dir)
    )
    assert write_plans == []
    paginate(read_preconfs(session, sample_dir))
    assert len(write_plans) == 1


def test_publish_overwrites_table_and_reports_duplicate_keys(
    spark, one_commitment, store
):
    preconf_txs(spark, one_commitment, store.folder.path)
    write_table_file(one_commitment, SETTLED, [event(4, "c")])
    preconf_txs(spark, one_commitment, store.folder.path)
    assert store.derived(PRECONF_VIEW).read().count() == 2
    clean_report, (duplicate_key_count, duplicates_path) = collect_rows(
        store.reports("repeated_keys"), "clashing_keys", "listed_in"
    )
    assert (clean_report, duplicate_key_count) == ((0, None), 1)
    assert collect_rows(spark.read.parquet(duplicates_path)) == [("c", "0xab", 2)]


def test_incremental_merge_picks_up_new_l1_transaction(spark, one_commitment, store):
    preconf_incremental_merge(spark, one_commitment, store.folder.path)
    write_table_file(
        one_commitment, L1_TRANSACTIONS, [{"block_number": 10, "hash": "0xab"}]
    )
    changes = preconf_incremental_merge(spark, one_commitment, store.folder.path)
    assert collect_rows(changes, "change_type", "old_rows", "new_rows") == [
        ("update", 1, 2)
    ]


def test_bid_history_spans_chunk_boundaries(spark, large_dir, spread_out):
    assert_matches_definition(
        bidders.bid_outliers(spark, large_dir), large_dir, "bid_outliers"
    )


def test_staker_is_corrected_to_latest_differing_originator(spark):
    cases = [
        ("A", ["B"], "B"),
        ("A", ["A"], "A"),
        ("A", [None], "A"),
        (None, ["B"], None),
        ("A", [], "A"),
        ("A", ["B", "C"], "C"),
        ("C", ["A", "B", "C", "C"], "B"),
    ]
    stakes = [
        stake(9, str(i), msgsender=sender) for i, (sender, _, _) in enumerate(cases)
    ]
    legacy_stakes = [
        stake(block, str(i), txoriginator=originator)
        for i, (_, originators, _) in enumerate(cases)
        for block, originator in enumerate(originators)
    ]
    corrected_df = compute_corrected_stakes(
        make_dataframe(spark, STAKED, stakes),
        make_dataframe(spark, STAKED_OLD, legacy_stakes),
    )
    assert collect_rows(corrected_df, "valblspubkey", "msgsender", "corrected") == [
        (str(i), staker, staker != sender)
        for i, (sender, _, staker) in enumerate(cases)
    ]


def test_stake_merge_requires_both_tables_and_keeps_previous_output_on_failure(
    spark, tmp_path, store, failing_save
):
    def merge():
        return collect_rows(
            merge_staked_senders(spark, str(tmp_path), store.folder.path), "msgsender"
        )

    assert merge() == []
    write_table_file(tmp_path, STAKED, [stake(9, "v", msgsender="A")])
    assert merge() == [("A",)] and not store.derived(STAKED).exists()
    write_table_file(
        tmp_path,
        STAKED_OLD,
        [stake(1, "v", txoriginator="A"), stake(2, "v", txoriginator="B")],
    )
    assert merge() == merge() == [("B",)]
    write_table_file(tmp_path, STAKED_OLD, [stake(3, "v", txoriginator="C")])
    with failing_save("derived/staked"), pytest.raises(OSError):
        merge()
    assert collect_rows(store.derived(STAKED).read(), "msgsender") == [("B",)]
