"""Tests for shuffle and storage size during ingestion. All hashes are synthetic."""

import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sealbook.operators.packing import apply_with_packed_hex
from sealbook.plans.service import logs_to_preconf_txs
from sealbook.store import Store, blocks
from tests.building import MULTI_PARTITION_SETTINGS, config, make_data_folder
from tests.comparing import collect_rows

HASH = "concat('0x', sha2(string(id), 256)) AS hash"


def test_hex_packing_round_trips_without_collisions(spark):
    texts = [
        "",
        "0x",
        "0xab",
        "0xAB",
        "0Xab",
        "ab",
        "0xb",
        "0x0b",
        "b",
        "0b",
        "0xa\n",
        "0xab\r\n",
    ]
    texts += ["ab,cd ", "é🚀", "\x01ab", "ab" * 50_000]
    # The last two values are deliberately invalid UTF-8.
    values = [None, *(text.encode() for text in texts), b"\xab", b"0x\xff\xfe"]
    df = spark.createDataFrame([(value,) for value in values * 2], "raw binary")
    df = df.selectExpr("string(raw) AS `a.b`", "X'01ab' AS bytes")
    distinct_df = apply_with_packed_hex(lambda packed_df: packed_df.distinct(), df)
    assert distinct_df.dtypes == df.dtypes
    actual = distinct_df.selectExpr("binary(`a.b`)", "bytes").collect()
    assert len(actual) == len(values)
    assert set(map(tuple, actual)) == {(value, b"\x01\xab") for value in values}


def test_hex_packing_halves_hash_size(spark):
    def get_byte_lengths(packed_df):
        return packed_df.selectExpr(
            *(f"octet_length({name})" for name in packed_df.columns)
        )

    df = spark.range(1).selectExpr(HASH, "substr(hash, 3) AS bare", "hash AS kept")
    assert collect_rows(apply_with_packed_hex(get_byte_lengths, df, keep=["kept"])) == [
        (33, 33, 66)
    ]


@pytest.mark.parametrize(("bucket", "shuffles"), [("id DIV 40000", 0), ("id % 4", 1)])
def test_append_shuffles_new_blocks_only_to_avoid_small_files(
    recording_session, bucket, shuffles
):
    session, plans = recording_session(MULTI_PARTITION_SETTINGS)
    table = Store(session).table("paid")
    table.append(session.range(1).selectExpr("0L AS block_number", HASH))
    block_expr = f"1 + ({bucket}) * {blocks.BLOCKS_PER_BUCKET} AS block_number"
    batch_df = session.range(0, 80_000, 1, 2).selectExpr(block_expr, HASH)
    assert table.append(batch_df, unique=True) == 80_000
    assert plans[-1].count("Exchange") == shuffles
    assert table.folder.size() < 40 * 80_000
    assert table.append(batch_df, unique=True) == 0
    assert table.read().count() == 80_001


def test_service_packs_hashes_for_shuffle_and_compresses_output(
    recording_session, tmp_path
):
    def make_digest(*seed):
        return hashlib.sha256(repr(seed).encode()).hexdigest()

    def make_events(stage):
        return [
            {
                "block_number": block_number,
                "hash": "0x" + make_digest(stage, block_number),
                "commitmentindex": "0x" + make_digest("commitment", block_number),
                "txnhash": make_digest("landed", block_number),
            }
            for block_number in range(50)
        ]

    data_dir = make_data_folder(
        tmp_path / "data",
        event_configs=[config("NeverEmitted", "")],
        unopenedcommitmentstored=make_events("sealed"),
        openedcommitmentstored=make_events("opened"),
        commitmentprocessed=make_events("settled"),
        l1transactions=make_events("landed"),
    )
    session, plans = recording_session(MULTI_PARTITION_SETTINGS)
    store = Store(session, str(tmp_path / "store"))
    result_df = logs_to_preconf_txs(session, data_dir, store.folder.path)
    expected = sorted(
        (row["commitmentindex"], row["hash"]) for row in make_events("landed")
    )
    assert collect_rows(result_df, "commitmentindex", "txnhash") == expected

    wide_shuffle_plans = [
        plan for plan in plans if "commitmentdigest" in plan and "Exchange" in plan
    ]
    assert len(wide_shuffle_plans) >= 3 and all(
        "unhex" in plan for plan in wide_shuffle_plans
    )
    footers = map(pq.read_metadata, Path(store.folder.path).rglob("part-*.parquet"))
    codecs = {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }
    assert codecs == {"ZSTD"}
    index_df = store.index("commitment_stages", "key").read()
    assert collect_rows(
        index_df.filter("commitmentindex = key").select("stage").distinct()
    ) == [("opened",)]
