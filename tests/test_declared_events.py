"""Test ABI-based event ingestion against a reference decoder that processes one log at a time."""

import json
import re
from collections import Counter
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from sealbook.plans.ingest.declared import abi_to_event_tables
from tests.building import config, make_data_folder, write_table_file, make_log
from tests.comparing import collect_rows


def words_of(member, declared=None):
    """Return the size of a static ABI type in 32-byte words, or 0 for a dynamic type."""
    declared = declared or member["type"]
    if declared.endswith("]"):
        element_type, _, length = declared[:-1].rpartition("[")
        return words_of(member, element_type) * int(length or 0)
    if declared == "tuple":
        sizes = list(map(words_of, member["components"]))
        return sum(sizes) * all(sizes)
    return int(declared not in ("string", "bytes"))


def readable(inputs_json):
    try:
        members = [
            member | {"words": words_of(member)} for member in json.loads(inputs_json)
        ]
    except (ValueError, TypeError, KeyError):
        return None
    return (
        members
        if sum(member.get("indexed", False) for member in members) <= 3
        else None
    )


def format_abi_value(abi_type, value):
    if int_match := re.fullmatch(r"(u?)int(\d*)", abi_type):
        number = int.from_bytes(value, signed=not int_match[1])
        number.to_bytes(
            4 if int(int_match[2] or 256) <= 32 else 8, signed=not int_match[1]
        )
        return str(number)
    if abi_type == "bool":
        return str(any(value)).lower()
    if bytes_match := re.fullmatch(r"bytes(\d+)", abi_type):
        value = value[: int(bytes_match[1])]
    return "0x" + (value[12:] if abi_type == "address" else value).hex()


def decode_log_values(log, members):
    def parse_hex(text, quantifier):
        return bytes.fromhex(
            re.fullmatch(f"0x((?:[0-9a-fA-F]{{2}}){quantifier})", text)[1]
        )

    def read_bytes(offset, size):
        if offset + size > len(data):
            raise ValueError("past the end")
        return data[offset : offset + size]

    data = parse_hex(log["data"], "*")
    heads = []
    head_offset = 0
    topics = iter(log[f"topic{i}"] for i in (1, 2, 3))
    for member in members:
        size = 0 if member.get("indexed") else 32 * max(member["words"], 1)
        heads.append(
            read_bytes(head_offset, size) if size else parse_hex(next(topics), "{32}")
        )
        head_offset += size
    dynamic_flags = [
        not (member["words"] or member.get("indexed")) for member in members
    ]
    tail_offsets = [
        int.from_bytes(head)
        for head, is_dynamic in zip(heads, dynamic_flags)
        if is_dynamic
    ]
    for member, head, is_dynamic in zip(members, heads, dynamic_flags):
        abi_type, offset = member["type"], int.from_bytes(head)
        if not is_dynamic:
            yield format_abi_value(abi_type, head)
            continue
        length = int.from_bytes(read_bytes(offset, 32))
        if abi_type in ("string", "bytes"):
            content = read_bytes(offset + 32, length)
            yield content.decode() if abi_type == "string" else "0x" + content.hex()
        else:
            read_bytes(offset + 32, 32 * length * abi_type.endswith("[]"))
            yield "0x" + data[
                offset : min((x for x in tail_offsets if x > offset), default=None)
            ].hex()


def expected_rows(data_dir):
    def read_records_by_key(table_name, *key_columns):
        rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
        return {itemgetter("chain", *key_columns)(row): row for row in rows}

    events = read_records_by_key("app_events", "topic0")
    logs = read_records_by_key("app_logs", "block_number", "log_index")
    transactions = read_records_by_key("raw_txs", "block_number", "hash")
    senders = {key: tx["from_addr"] for key, tx in transactions.items()}
    stored_keys = set()
    for key, log in sorted(logs.items()):
        if event := events.get((log["chain"], log["topic0"])):
            table_name, tx_key = event["event_name"].lower(), (*key[:2], log["hash"])
            members = readable(event["inputs"])
            try:
                outcome = (
                    "stored",
                    "|".join(decode_log_values(log, members)),
                    senders.get(tx_key),
                )
                if (table_name, tx_key) in stored_keys:
                    outcome = "collapsed", None, None
                stored_keys.add((table_name, tx_key))
            except (ValueError, TypeError, OverflowError):
                outcome = "unreadable" if members is None else "malformed", None, None
            yield *key, table_name, *outcome


def test_ingested_sample_logs_match_reference_decoder(
    spark, large_dir, store, failing_save
):
    with failing_save("tables/tokenmoved", nth=2), pytest.raises(
        RuntimeError, match="tokenmoved"
    ):
        abi_to_event_tables(spark, large_dir, store.folder.path)
    actual = collect_rows(abi_to_event_tables(spark, large_dir, store.folder.path))
    assert actual == list(expected_rows(large_dir))
    assert len(Counter(row[4] for row in actual)) == 4
    assert store.table_names() == sorted(
        {row[3] for row in actual if row[4] == "stored"}
    )


def test_each_parameter_gets_a_column_and_watermarks_persist(spark, tmp_path, store):
    names = [
        "hash",
        "hash_",
        "Hash",
        None,
        "param_3",
        "timestamp",
        "_version",
        "a.b",
        "words",
    ]
    # The event and its logs are synthetic.
    event = config("Clash", ", ".join(["uint8 a"] * len(names)))
    inputs_json = json.dumps([{"name": name, "type": "uint8"} for name in names])
    declared_events = [
        event | {"inputs": inputs_json},
        config("Broken", "") | {"inputs": "{}"},
    ]
    data_dir = make_data_folder(tmp_path / "data", app_events=declared_events)

    def ingest_blocks(*blocks, **options):
        write_table_file(
            data_dir,
            "app_logs",
            [make_log(event, block, 0, *range(9)) for block in blocks],
        )
        logs = abi_to_event_tables(spark, data_dir, store.folder.path, **options)
        return collect_rows(logs, "block_number", "status", "params")

    params = "0|1|2|3|4|5|6|7|8"
    assert ingest_blocks(0, 5) == [(5, "stored", params)]
    report_df = store.reports("declared_events").selectExpr(
        "*", "isnull(unreadable) AS readable"
    )
    assert collect_rows(report_df, "table_name", "new_mark", "readable") == [
        ("broken", 0, False),
        ("clash", 5, True),
    ]
    assert ingest_blocks(4) == [(4, "late", None), (5, "stored", params)]
    assert ingest_blocks(ignore_marks=True) == [
        (4, "stored", params),
        (5, "stored", params),
    ]
