"""Tests for event log decoding. All logs, including the corrupted ones, are synthetic."""

import random

import pytest

from sealbook.decoding import configs as configs_module
from sealbook.decoding.configs import EventConfig, parse_configs
from sealbook.decoding.logs import join_event_configs, decode_logs
from sealbook.schemas import CONFIGS, LOGS
from sealbook.sources.tables import read_table
from tests import awkward
from tests.building import (
    MAX_UINT64,
    address,
    config,
    make_dataframe,
    make_hash,
    write_table_file,
    make_log,
    word,
)
from tests.comparing import get_executed_plan, collect_rows, count_scanned_rows

ALL_TYPES_EVENT = config(
    "Everything",
    "indexed address who, uint256 big, string text, indexed int32 small, bytes blob, "
    "bool flag, int256 signed, bytes32 digest, indexed uint8 tiny",
)
NOTE = config("Note", "indexed address who, uint32 number, string text")


def decoded(spark, event, logs):
    return decode_logs(make_dataframe(spark, LOGS, logs), [EventConfig.parse(**event)])


def test_values_round_trip_through_encoding_and_decoding(spark):
    rng = random.Random(0)
    values = [
        (
            address(rng.getrandbits(150)),
            rng.choice([0, MAX_UINT64, rng.getrandbits(64)]),
            "".join(rng.choices("a Z\0é🚀", k=rng.choice([0, 1, 32, 9_000]))),
            rng.choice([-(2**31), 2**31 - 1, -1]),
            rng.randbytes(rng.choice([0, 31, 32, 33])),
            rng.choice([True, False]),
            rng.choice([-(2**63), 2**63 - 1, -rng.getrandbits(40)]),
            make_hash(rng.getrandbits(256)),
            rng.getrandbits(8),
        )
        for _ in range(60)
    ]
    logs = decoded(
        spark,
        ALL_TYPES_EVENT,
        [make_log(ALL_TYPES_EVENT, 1, i, *v) for i, v in enumerate(values)],
    )
    select_exprs = [
        param.typed for param in EventConfig.parse(**ALL_TYPES_EVENT).parameters
    ]
    actual = (
        logs.filter("fault IS NULL")
        .orderBy("log_index")
        .selectExpr(*select_exprs)
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (*v[:4], "0x" + v[4].hex(), *v[5:]) for v in values
    ]


def test_reports_first_applicable_decoding_fault(spark):
    def make_data(*numbers, content=""):
        return {"data": "0x" + "".join(map(word, numbers)) + content}

    cases = [
        (None, make_data(1, 64, 1, content="41")),
        (None, make_data(1, 65, 0, content="00") | {"topic2": "spare"}),
        (None, make_data(0, 0)),
        ("bad_topic", {"topic1": None, "data": "junk"}),
        ("bad_topic", {"topic1": "0x" + word(1)[1:]}),
        ("bad_hex", {"data": None}),
        ("bad_hex", make_data(2**32, content="4")),
        ("short_data", make_data(2**32)),
        ("short_data", make_data(2**32, 64, 2, content="ff")),
        ("short_data", make_data(1, 2**255 + 64, 0)),
        ("short_data", make_data(1, 64, 2**64)),
        ("overflow", make_data(2**32, 64, 1, content="ff")),
        ("overflow", make_data(-1, 64, 0)),
        ("bad_text", make_data(1, 64, 1, content="c3a9")),
    ]
    logs = [
        make_log(NOTE, 1, i, address(1), 1, "", **overrides)
        for i, (_, overrides) in enumerate(cases)
    ]
    faults = collect_rows(decoded(spark, NOTE, logs), "log_index", "fault")
    assert faults == [(log_index, fault) for log_index, (fault, _) in enumerate(cases)]


def test_validates_utf8_separately_for_each_string(spark):
    event = config("Pair", "string first, string second")
    logs = [make_log(event, 1, 0, b"\xc3", b"\xa9")]
    assert collect_rows(decoded(spark, event, logs), "fault") == [("bad_text",)]


def test_indexed_keyword_can_precede_or_follow_type():
    before, after = (
        config("E", text) for text in ("indexed uint8 a", "uint8 indexed a")
    )
    assert EventConfig.parse(**before) == EventConfig.parse(**after)


@pytest.mark.parametrize(
    "parameters",
    [
        "fixed8x1 a",
        "bytes33 a",
        "uint8[0] a",
        "tuple a",
        "() a",
        "(uint8 a",
        "uint8 a b",
        ", ".join(f"indexed bool {name}" for name in "abcd"),
    ],
)
def test_undecodable_signatures_are_flagged_unreadable(parameters):
    assert EventConfig.parse(**config("E", parameters)).unreadable


def test_arrays_tuples_and_digests_are_returned_as_raw_hex(spark):
    event = config(
        "E",
        "indexed string a, bytes4, uint8[] a, (bool,int8[2]) A, tuple(string s)[1] t, string",
    )
    heads = [0xCAFE << 240, 7 * 32, 1, 2, 3, 11 * 32, 9 * 32]
    data = "0x" + "".join(map(word, [*heads, 1, 9, 1, ord("s") << 248, 5]))
    valid_log = make_log(config("E", "indexed uint8 a"), 1, 0, 6, data=data)
    truncated_log = valid_log | {"log_index": 1, "data": data[:-2]}
    bad_length_log = valid_log | {
        "log_index": 2,
        "data": data.replace(word(1) + word(9), word(5) + word(9)),
    }
    logs = decoded(spark, event, [valid_log, truncated_log, bad_length_log])
    assert collect_rows(logs, "log_index", "fault") == [
        (0, None),
        (1, "short_data"),
        (2, "short_data"),
    ]
    select_exprs = [
        f"{param.typed} AS {param.name}"
        for param in EventConfig.parse(**event).parameters
    ]
    assert logs.filter("fault IS NULL").selectExpr(*select_exprs).first().asDict() == {
        "a": make_hash(6),
        "param_1": "0xcafe0000",
        "a_2": make_hash(1) + word(9),
        "a_3": make_hash(1) + word(2) + word(3),
        "t": make_hash(5),
        "param_5": "s",
    }


def test_configs_are_validated_before_broadcast(spark, monkeypatch):
    with pytest.raises(ValueError, match="same table"):
        parse_configs(
            make_dataframe(spark, CONFIGS, [config("Paid", ""), config(" paid", "")])
        )
    monkeypatch.setattr(configs_module, "MAX_CONFIGS", 1)
    with pytest.raises(ValueError, match="more than 1"):
        parse_configs(make_dataframe(spark, CONFIGS, [ALL_TYPES_EVENT, NOTE]))


def test_scan_skips_old_logs_per_event_when_some_watermarks_are_zero(
    spark, tmp_path, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    configs = parse_configs(make_dataframe(spark, CONFIGS, awkward.CONFIGS))
    inactive_configs = configs[:2]
    active_configs = configs[2:]
    for block in (10, 20, 30):
        logs = [
            {"chain": c.chain, "topic0": c.topic0, "block_number": block}
            for c in active_configs
        ]
        write_table_file(tmp_path, LOGS, logs)
    watermarks = {c.table_name: 0 if c in inactive_configs else 20 for c in configs}
    logs = join_event_configs(
        read_table(spark, str(tmp_path), LOGS), configs, watermarks
    ).select("hash")
    assert len(configs) == 15 and logs.count() == count_scanned_rows(logs) == len(
        active_configs
    )
    assert "data#" not in get_executed_plan(logs)
