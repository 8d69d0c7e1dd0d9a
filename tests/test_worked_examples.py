"""Test each report on a small synthetic dataset against hand-computed results."""

import datetime as dt
import json
from collections import defaultdict

import pyarrow as pa
import pytest

from sealbook.jobs import all_jobs
from sealbook.schemas import L1_TRANSACTIONS, OPENED_V1, SEALED, SETTLED
from tests.awkward import CONFIGS
from tests.building import (
    EPOCH,
    EPOCH_MS,
    address,
    make_data_folder,
    fetched,
    make_hash,
    make_log,
)
from tests.comparing import assert_same_table

ETH, HOUR, DAY = 10**18, 3_600_000, 86_400_000
EVENT_CONFIGS_BY_NAME = {
    event_config["event_name"]: event_config for event_config in CONFIGS
}
EXAMPLES = {}


def example(name, expected, **tables):
    EXAMPLES[name] = ({"event_configs": CONFIGS} | tables, expected)


def at(offset_ms):
    return EPOCH + dt.timedelta(milliseconds=offset_ms)


def day(offset_days):
    return at(offset_days * DAY).date()


def rows(columns, *records):
    """Build table rows from tuples, defaulting to a unique block number and hash per row."""
    return [
        {"block_number": row_number, "hash": f"h{row_number}"}
        | dict(zip(columns.split(), row))
        for row_number, row in enumerate(records, 1)
    ]


def preconfs(columns, *records):
    """Build lifecycle tables with one complete commitment per tuple, at `time` ms after EPOCH."""
    tables = defaultdict(list)
    for index, row in enumerate(rows(columns, *records)):
        row |= {"commitmentindex": f"c{index}", "txnhash": f"t{index}"}
        l1_fields = {"block_number": 10, "timestamp": EPOCH_MS + row.get("time", 0)}
        tables[L1_TRANSACTIONS].append(row | l1_fields | {"hash": f"0xt{index}"})
        for table_name in (SEALED, OPENED_V1, SETTLED):
            tables[table_name].append(row)
    return tables


def logs(*entries):
    """Build logs from (event name, block, values[, column overrides]) tuples."""
    return [
        make_log(
            EVENT_CONFIGS_BY_NAME[event_name],
            block,
            log_index,
            *values,
            **dict(*overrides),
        )
        for log_index, (event_name, block, values, *overrides) in enumerate(entries)
    ]


def make_l1_payment_rows(*payments):
    return [
        row | {"chain": "l1"} for row in rows("from_addr to_addr value_wei", *payments)
    ]


def interfaces(*abis):
    return [
        {"abi_id": abi_id, "contract": "C", "abi": json.dumps(entries)}
        for abi_id, entries in enumerate(abis, 1)
    ]


def event(name, *types):
    return {
        "type": "event",
        "name": name,
        "inputs": [{"type": abi_type} for abi_type in types],
    }


example(
    "provider_scorecard",
    [
        ("a", 3, 1, 1, 0.5, 3.0, 4.0, 0.6, 1),
        ("b", 1, 1, 0, None, 0.0, 0.0, 0.2, 2),
        (None, 1, 0, 1, 1.0, 1.0, 0.0, 0.2, 2),
    ],
    **preconfs(
        "committer bidder isslash bid decaystarttimestamp decayendtimestamp dispatchtimestamp",
        ("a", "x", True, ETH),
        ("a", "x", False, 2 * ETH, 0, 10, 5),
        ("a", None, None, None),
        ("b", "y", None, None),
        (None, None, True, ETH),
    ),
)
example(
    "bidder_daily_spend",
    [
        ("x", day(0), 2, 3, 0.0, 3, 3),
        ("x", day(6), 1, 10, 0.0, 13, 13),
        ("x", day(7), 1, 0, 0.0, 10, 13),
    ],
    **preconfs(
        "bidder bid time",
        ("x", 1, 0),
        ("x", 2, DAY - 1),
        ("x", 10, 6 * DAY),
        ("x", None, 7 * DAY),
        (None, 5, 0),
    ),
)
example(
    "builder_market_share",
    [(day(0), "ab", 2, 2, 1, 1.0, 0.5), (day(0), "(unknown)", 2, 2, 0, 0.0, 0.5)],
    **preconfs(
        "extra_data isslash bid", ("0x20416200", True, ETH), ("0x6142",), ("0xff",), ()
    ),
)
example(
    "preconf_cube",
    [
        (day_bit + committer_bit + slash_bit, date, committer, *rest)
        for day_bit, date in [(0, day(0)), (4, None)]
        for committer_bit, committer in [(0, "a"), (2, None)]
        for slash_bit, *rest in [
            (0, True, 1, 1, 1, 1),
            (0, None, 1, 1, 1, 2),
            (1, None, 2, 2, 1, 3),
        ]
    ],
    **preconfs(
        "committer bidder isslash bid", ("a", "x", True, 1), ("a", "x", None, 2)
    ),
)
example(
    "hourly_bid_candles",
    [
        ("a", at(0), 3, 5, 9, 2, 2),
        ("a", at(HOUR), 0, 2, 2, 2, 2),
        ("a", at(2 * HOUR), 1, 7, 7, 7, 7),
    ],
    **preconfs(
        "committer bid time", ("a", 2, 9), ("a", 5, 1), ("a", 9, 1), ("a", 7, 2 * HOUR)
    ),
)
example(
    "block_bid_competition",
    [(1, 3, 2, 21, "x", 9, 4), (2, 2, 2, 6, "x", 3, 3), (3, 1, 1, 1, "y", 1, None)],
    **preconfs(
        "blocknumber bidder bid",
        (1, "x", 9),
        (1, "x", 8),
        (1, "y", 4),
        (2, "y", 3),
        (2, "x", 3),
        (3, "y", 1),
        (3, None, 5),
    ),
)
example(
    "inclusion_vs_slash",
    [
        (None, "on_target", 1, 0, 1, 0, 0),
        (None, "late", 2, 1, 0, 1, 3),
        (None, "early", 1, 0, 0, -2, -2),
        (None, "unknown", 1, 0, 0, None, None),
    ],
    **preconfs("blocknumber isslash", (10, False), (9, True), (7,), (12,), ()),
)
example(
    "decay_profile",
    [
        (None, "tenth_7", 1, 0, 4.0, 1.0, 4.0),
        (None, "early", 1, 0, 0.5, 1.0, 0.5),
        (None, "expired", 1, 0, 0.0, 1.0, 0.0),
        (None, "bad_window", 1, 0, 0.0, 0.0, 0.0),
        (None, "unknown", 1, 0, 0.0, 0.0, 0.0),
    ],
    **preconfs(
        "decaystarttimestamp decayendtimestamp dispatchtimestamp bid",
        (100, 200, 175, ETH),
        (100, 200, 0, ETH),
        (100, 200, 200, ETH),
        (100, 100, 0),
        (100, 200),
    ),
)
example(
    "bidder_retention",
    # EPOCH falls on a Saturday, so its cohort week starts five days earlier.
    [(day(-5), 0, 2, 2, 1.0), (day(-5), 2, 1, 2, 0.5), (day(2), 0, 1, 1, 1.0)],
    **preconfs(
        "bidder time", ("x", 0), ("x", 9 * DAY), ("y", 2 * DAY - 1), ("z", 2 * DAY)
    ),
)
example(
    "bid_outliers",
    [("c6", "t6", "x", 31, 3, 6)],
    **preconfs(
        "bidder dispatchtimestamp bid",
        *(
            ("x", timestamp, bid)
            for timestamp, bid in enumerate([1, 2, 3, 4, 500, 30, 31])
        ),
    ),
)
example(
    "slash_streaks",
    [(1, "h1", "a", 3, 2, False), (7, "h7", "a", 8, 2, True)],
    **preconfs(
        "committer isslash",
        *(
            ("a", is_slash)
            for is_slash in [True, None, True, False, True, False, True, True]
        ),
        ("b", True),
    ),
)
example(
    "stream_provider_slashes",
    [("a", 0, 2, 1, 0.5, 1), ("a", 1, 1, 0, 0.0, None)],
    **preconfs(
        "committer isslash block_number",
        ("a", True),
        ("a", None),
        ("a", False, 100_000),
    ),
)
example(
    "settlement_latency",
    [("a", "seal_to_open", 2, -1, 4, 4, 1.5), ("a", "open_to_settle", 1, 6, 6, 6, 6.0)],
    unopenedcommitmentstored=rows(
        "commitmentindex block_number committer",
        ("c", 10, "a"),
        ("c", 11, "b"),
        ("d", 10, "a"),
    ),
    openedcommitmentstored=rows("commitmentindex block_number", ("c", 15), ("d", 9)),
    openedcommitmentstoredv2=rows("commitmentindex block_number", ("c", 14)),
    commitmentprocessed=rows("commitmentindex block_number", ("c", 20)),
)
example(
    "bundle_inclusion",
    [
        ("c", "AA, 0xaa,", 1, 1, 1, True),
        ("d", "aa,bb,cc", 3, 2, 1, False),
        ("e", ",", 0, 0, 0, False),
    ],
    openedcommitmentstored=rows(
        "commitmentindex txnhash blocknumber",
        ("c", "AA, 0xaa,", 5),
        ("d", "aa,bb,cc", 5),
        ("e", ",", 5),
        ("f", "aa", 5),
    ),
    raw_txs=rows(
        "chain hash block_number", ("l1", "0xaa", 5), ("l1", "0xaa"), ("l1", "0xbb")
    ),
)

COMMITMENT_STAGE_TABLES = {
    "unopenedcommitmentstored": rows("commitmentindex", *"ccdef"),
    "openedcommitmentstored": rows(
        "commitmentindex txnhash blocknumber bid",
        ("c", "aa", 7, 1),
        ("d", "0xaa", 8, 1),
        ("e", "aa", None, 1),
        ("g", "bb", 6, 1),
    ),
    "openedcommitmentstoredv2": rows(
        "commitmentindex txnhash blocknumber bidamt",
        ("c", "aa", 7, 2),
        ("d", "0xaa", 8, 1),
        ("e", "aa", 9, 1),
        ("g", "cc", 6, 1),
    ),
    "commitmentprocessed": rows("commitmentindex", *"cd"),
    "l1transactions": rows("hash block_number", ("0xaa", 6)),
    "raw_txs": rows(
        "chain hash block_number", ("l1", "0xaa", 6), *[("l1", "0xaa", 7)] * 2
    ),
}
example(
    "commitment_lifecycle_status",
    [
        ("c", 2, 1, 1, 1, "complete"),
        ("d", 1, 1, 1, 0, "no_l1_tx"),
        ("e", 1, 1, 0, 1, "not_processed"),
        ("f", 1, 0, 0, 0, "not_opened"),
        ("g", 0, 2, 0, 0, "not_sealed"),
    ],
    **COMMITMENT_STAGE_TABLES,
)
example(
    "version_conflicts",
    [("c", "aa", "bid", 1, 2, 2), ("e", "aa", "blocknumber", 1, 1, 1)],
    **COMMITMENT_STAGE_TABLES,
)
example(
    "unique_key_violations",
    [("opened_commitments_all", "g", "6", 2), ("preconf_txs", "c", "0xaa", 2)],
    **COMMITMENT_STAGE_TABLES,
)
example(
    "pending_tx_hashes",
    [("c", "aa", 7, "0xaa", 6), ("d", "0xaa", 8, "0xaa", 6)],
    **COMMITMENT_STAGE_TABLES,
)
example("reorged_transactions", [("0xaa", 2, 6, 7, 1, 1, 2)], **COMMITMENT_STAGE_TABLES)
example(
    "stream_bid_windows",
    [(at(-3 * HOUR // 4), 1, 0, 5, 5), (at(HOUR // 4), 1, 1, 0, None)]
    + [(at(-quarter_hours * HOUR // 4), 2, 1, 5, 5) for quarter_hours in range(3)],
    openedcommitmentstored=rows(
        "dispatchtimestamp bid", (EPOCH_MS + HOUR // 4 - 1, 5), (None, 9)
    ),
    openedcommitmentstoredv2=rows("dispatchtimestamp", (EPOCH_MS + HOUR // 4,)),
)

example(
    "payout_reconciliation",
    [
        (make_hash(1), True, None, 1, 0, 5, "paid_though_slashed"),
        (make_hash(2), True, None, 0, 0, 0, "no_penalty"),
        (make_hash(3), False, None, 0, 0, 0, "unpaid"),
        (make_hash(4), False, None, 2, 0, 10, "paid_twice"),
        (make_hash(5), True, None, 0, 1, 0, "no_opening"),
        (make_hash(6), False, 4, 1, 0, 5, "overpaid"),
        (make_hash(7), False, 5, 1, 0, 5, "ok"),
    ],
    raw_logs=logs(
        *(
            ("CommitmentProcessed", 2, [index, index in (1, 2, 5)])
            for index in range(1, 8)
        ),
        ("CommitmentProcessed", 1, [7, True]),
        *(("BidPaid", 3, [0, 0, index, 5]) for index in (1, 4, 4, 6, 7, 8)),
        ("ProviderPenalized", 3, [0, 9, 5]),
        ("OpenedCommitmentStored", 1, [6, 0, 4, 0, 0, 0, "", 0]),
        ("OpenedCommitmentStoredV2", 1, [7, 0, 5, 0, 0, 0, "", 0, ""]),
    ),
)
example(
    "bidder_balance_ledger",
    [
        ("protocol", 1, 1, address(1), "BidderDeposited", 5, 5),
        ("protocol", 1, 2, address(1), "BidPaid", -2, 3),
        ("protocol", 2, 0, address(1), "BidderWithdrew", -4, -1),
    ],
    raw_logs=2
    * logs(
        ("BidderWithdrew", 2, [address(1), 0, 4]),
        ("BidderDeposited", 1, [address(1), 5, 0]),
        ("BidPaid", 1, [address(1), 0, 0, 2]),
    ),
)
example(
    "provider_bond_at_sealing",
    [
        ("protocol", 1, 0, make_hash(8), address(1), 0, None),
        ("protocol", 2, 3, make_hash(9), address(1), 7, 2),
    ],
    raw_logs=logs(
        ("UnopenedCommitmentStored", 1, [8, address(1), 0]),
        ("ProviderBonded", 1, [address(1), 10, ""]),
        ("ProviderPenalized", 2, [address(1), 3, 8]),
        ("UnopenedCommitmentStored", 2, [9, address(1), 0]),
        ("ProviderBonded", 2, [address(1), 100, ""]),
    ),
)

EVENT_ARRIVAL_TABLES = {
    "raw_logs": 2
    * logs(
        ("CommitmentProcessed", 5, [1, True], {"hash": "t", "seen_at": at(1_000)}),
        ("CommitmentProcessed", 5, [2, True], {"hash": "t", "seen_at": at(30_001)}),
        ("CommitmentProcessed", 3, [3, True], {"hash": "t", "seen_at": at(59_999)}),
        ("MarketPaused", 5, [], {"hash": "t"}),
        ("MarketPaused", 5, [], {"hash": "t", "chain": "l1"}),
    ),
    "raw_txs": rows(
        "chain block_number hash from_addr gas_used gas_price timestamp",
        ("protocol", 5, "t", "s", 3, ETH, EPOCH_MS),
    ),
}
example(
    "event_gas_costs",
    [("CommitmentProcessed", "s", 2, 1, 0, 2.0), ("MarketPaused", "s", 1, 1, 0, 1.0)],
    **EVENT_ARRIVAL_TABLES,
)
example("collapsed_events_audit", [(SETTLED, 5, "t", 2, 0, 2)], **EVENT_ARRIVAL_TABLES)
example(
    "late_logs_missed",
    [
        ("protocol", 5, 1, "CommitmentProcessed", at(30_001), 5, 0),
        ("protocol", 3, 2, "CommitmentProcessed", at(59_999), 5, 2),
    ],
    **EVENT_ARRIVAL_TABLES,
)
example(
    "ingest_lag",
    [
        ("CommitmentProcessed", day(0), 2, 1_000, 30_001, 30_001, 1),
        ("MarketPaused", day(0), 1, 0, 0, 0, 0),
    ],
    **EVENT_ARRIVAL_TABLES,
)
example(
    "ingest_row_counts",
    [
        (SETTLED, at(0), "protocol", 2, 1, 5, 5, 5),
        (SETTLED, at(30_000), "protocol", 4, 2, 3, 5, 5),
        ("marketpaused", at(0), "protocol", 2, 1, 5, 5, 5),
    ],
    **EVENT_ARRIVAL_TABLES,
)
example(
    "unconfigured_events",
    [
        (
            "l1",
            EVENT_CONFIGS_BY_NAME["MarketPaused"]["topic0"],
            1,
            1,
            1,
            5,
            5,
            address(1),
            True,
        )
    ],
    **EVENT_ARRIVAL_TABLES,
)
example(
    "enrich_logs_tx_block",
    [
        *(
            ("protocol", 5, n, "t", True, "s", None, None, EPOCH_MS, None)
            for n in (0, 1, 3)
        ),
        ("protocol", 3, 2, "t", False, None, None, None, None, None),
        ("l1", 5, 4, "t", False, None, None, None, None, None),
    ],
    **EVENT_ARRIVAL_TABLES,
)
example(
    "store_log_reconciliation",
    [(SETTLED, 3, "t", "only_in_logs"), (SETTLED, 4, "h2", "only_in_store")],
    commitmentprocessed=rows("block_number", (2,), (4,)),
    **EVENT_ARRIVAL_TABLES,
)

STAKING_TABLES = {
    "staked_old": rows(
        "valblspubkey txoriginator",
        ("0x01", "A"),
        ("0x01", "B"),
        ("0x02", "B"),
        ("0x02", "C"),
    ),
    "staked": rows(
        "valblspubkey msgsender block_number amount",
        ("0x01", "M", 9, 1),
        ("0x03", "D", 9, 2),
        ("0x04", "D", 9, 4),
        ("0x05", "E", 9, 8),
    ),
    "raw_logs": logs(
        ("Unstaked", 9, [0, b"\x05", 8]), ("Unstaked", 8, [0, b"\x04", 4])
    ),
}
example("staked_mismatch_count", [(2, 1, 1)], **STAKING_TABLES)
example(
    "validator_staker_history",
    [
        ("0x01", 1, "A", 1, 2, 1),
        ("0x01", 2, "B", 2, None, 2),
        ("0x02", 1, "B", 3, 4, 1),
        ("0x02", 2, "C", 4, None, 1),
        ("0x03", 1, "D", 9, None, 1),
        ("0x04", 1, "D", 9, None, 1),
        ("0x05", 1, "E", 9, None, 1),
    ],
    **STAKING_TABLES,
)
example(
    "active_stake_by_staker",
    [("D", 2, 6, 2 / 3, 2 / 3), ("B", 1, 1, 1 / 3, 1.0)],
    **STAKING_TABLES,
)
example(
    "staker_clusters",
    [
        ("A", "A", 3, 2),
        ("B", "A", 3, 2),
        ("C", "A", 3, 2),
        ("D", "D", 1, 2),
        ("E", "E", 1, 1),
    ],
    **STAKING_TABLES,
)

example(
    "provider_funding_paths",
    [("b", 0, "b"), ("x", 2, "a"), ("y", None, None)],
    unopenedcommitmentstored=rows("committer", *"ab"),
    openedcommitmentstored=rows("bidder", *"bxy"),
    raw_txs=make_l1_payment_rows(
        ("b", "m", 1), ("a", "m", 1), ("m", "x", 1), ("a", "y", 0), ("y", "a", 1)
    ),
)
example(
    "address_rank",
    # Address a has no incoming edges; b and c have equal scores and link only to each other.
    [("a", 0.05, 0), ("b", 0.475, 2), ("c", 0.475, 2)],
    raw_txs=make_l1_payment_rows(
        ("a", "b", 1),
        ("a", "b", 2),
        ("a", "c", 3),
        ("b", "c", 9),
        ("c", "b", 1),
        ("a", "a", 5),
    ),
)

example(
    "abi_version_diff",
    [
        (3, "A", "C", 1, "changed", "A(bool)", "A(bool);A(int8)"),
        (3, "B", "C", 1, "removed", "B()", None),
        (3, "b", "C", 1, "added", None, "b()"),
    ],
    contract_abis=interfaces(
        [event("A", "bool"), event("B"), event("Same")],
        [{}],
        [event("Same"), event("A", "int8"), event("A", "bool"), event("b")],
    ),
)
example(
    "abi_function_catalog",
    [(1, 1, "C", "pay", "pay(address,uint8)", ",", "ok", "bool", "")],
    contract_abis=interfaces(
        [
            event("A"),
            event("pay", "address", "uint8")
            | {"type": "function", "outputs": [{"name": "ok", "type": "bool"}]},
        ]
    ),
)
example(
    "abi_type_mapping",
    [
        ("uint32", "uint32", 3, 0, 2),
        ("int8[2]", "int64", 1, 0, 1),
        ("fixed8x1", "float64", 1, 0, 1),
        ("address", "uint64", 1, 0, 1),
    ],
    contract_abis=interfaces(
        [event("A", "uint32", "uint32", "int8[2]")],
        [event("B", "uint32", "fixed8x1", "address")],
    ),
)
example(
    "similar_contracts",
    [(1, 3, 0.8)],
    contract_abis=interfaces(
        *(
            list(map(event, event_names))
            for event_names in ("ABCDE", "EDCBA", "ABCD", "ABC")
        )
    ),
)
example(
    "schema_evolution",
    [
        ("paid", "block_number", "bigint", 1, False, 3, 0),
        ("paid", "hash", "string", 1, False, 3, 0),
        ("paid", "fee", "double", 2, True, 2, 1),
    ],
    event_batches=[
        fetched(
            batch_id,
            0,
            "Paid",
            ("block_number", "String", "1"),
            ("hash", "Int64", "h"),
            *extra_fields,
        )
        for batch_id, *extra_fields in [
            (1,),
            (2, (" Fee", "Float64", None)),
            (3, ("fee", "Int64", "1")),
        ]
    ],
)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_output_matches_hand_computed_result(
    spark, in_parallel, tmp_path_factory, name
):
    def check_example(name):
        tables, expected = EXAMPLES[name]
        data_dir = make_data_folder(tmp_path_factory.mktemp(name), **tables)
        actual = all_jobs()[name](spark, data_dir).toArrow()
        assert_same_table(
            actual, pa.table(list(map(list, zip(*expected))), actual.column_names)
        )

    in_parallel(check_example)
