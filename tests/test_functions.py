import math

from pyspark.sql import functions as F

from sealbook.functions.bids import decay_multiplier, decayed_bid_eth, wei_to_eth
from sealbook.functions.hexadecimal import (
    clean_hash,
    ensure_hex_prefix,
    hex_to_bytes,
    prepend_hex_prefix,
)
from sealbook.functions.integers import UINT64, block_bucket
from sealbook.functions.names import avoid_name_collision
from sealbook.functions.times import (
    SECOND_MS,
    YEAR_10000_MS,
    epoch_to_timestamp,
    parse_iso_timestamp,
    utc_day,
)
from sealbook.plans.interfaces.configs import mapped_type
from sealbook.plans.market.blocks import builder_name
from tests.building import MAX_UINT64


def assert_function_outputs(spark, func, input_type, cases):
    """Assert that `func` maps each key of `cases` (one argument or a tuple) to its value."""

    def build_column(args):
        args = args if isinstance(args, tuple) else (args,)
        return func(
            *(F.lit(None if arg is None else str(arg)).cast(input_type) for arg in args)
        )

    results = spark.range(1).select(*map(build_column, cases)).first()
    assert dict(zip(cases, results)) == cases
    return results


def test_decay_multiplier_increases_toward_window_end(spark):
    results = assert_function_outputs(
        spark,
        decay_multiplier,
        UINT64,
        {
            (1000, 2000, 0): 0.5,
            (1000, 2000, 1000): 1.0,
            (1000, 2000, 1500): 2.0,
            (1000, 2000, 1999): 1000.0,
            (1000, 2000, 2000): 0.0,
            (1000, 2000, 2500): 0.0,
            (1000, 1000, 2500): 0.0,
            (2000, 1000, 1500): 2.0,
            (1000, 2000, None): 0.0,
            (MAX_UINT64 - 4, MAX_UINT64, MAX_UINT64 - 1): 4.0,
        },
    )
    assert all(math.copysign(1, value) == 1 for value in results)


def test_converts_bids_to_eth(spark):
    assert_function_outputs(
        spark, wei_to_eth, UINT64, {1: 1e-18, 2 * 10**18: 2.0, None: None}
    )
    assert_function_outputs(
        spark,
        decayed_bid_eth,
        UINT64,
        {
            (2 * 10**18, 0, 10, 5): 4.0,
            (2 * 10**18, 0, 10, None): 0.0,
            (None, 0, 10, 5): None,
        },
    )


def test_hex_prefixes(spark):
    assert_function_outputs(
        spark,
        prepend_hex_prefix,
        "string",
        {"ab": "0xab", "0xab": "0x0xab", None: None},
    )
    assert_function_outputs(
        spark, ensure_hex_prefix, "string", {"": "0x", "0xab": "0xab", "0Xab": "0x0Xab"}
    )
    assert_function_outputs(
        spark, clean_hash, "string", {" 0XAB ": "0xab", "AB": "0xab", None: None}
    )


def test_hex_to_bytes_requires_prefix_and_valid_digit_pairs(spark):
    cases = {
        "0x": b"",
        "0xaB00": b"\xab\0",
        "0xa": None,
        "ab": None,
        "0xzz": None,
        "0xé": None,
    }
    assert_function_outputs(spark, hex_to_bytes, "string", cases)


def test_buckets_hold_100_000_blocks(spark):
    cases = {0: 0, 99_999: 0, 100_000: 1, -1: -1, 2**63 - 1: (2**63 - 1) // 100_000}
    assert_function_outputs(spark, block_bucket, "bigint", cases)


def test_epoch_to_timestamp_preserves_millis_and_returns_null_after_year_9999(spark):
    max_epoch_ms = YEAR_10000_MS - 1
    cases = {
        1_999: 1_999,
        max_epoch_ms: max_epoch_ms,
        YEAR_10000_MS: None,
        MAX_UINT64: None,
        None: None,
    }
    assert_function_outputs(
        spark, lambda epoch: F.unix_millis(epoch_to_timestamp(epoch)), UINT64, cases
    )
    seconds_cases = {7: 7_000, 2**62: None}
    assert_function_outputs(
        spark,
        lambda epoch: F.unix_millis(epoch_to_timestamp(epoch, SECOND_MS)),
        UINT64,
        seconds_cases,
    )


def test_utc_day_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    cases = {86_399_999: "1970-01-01", 86_400_000: "1970-01-02", -1: "1969-12-31"}
    assert_function_outputs(
        spark,
        lambda ms: utc_day(F.timestamp_millis(ms)).cast("string"),
        "bigint",
        cases,
    )


def test_naive_timestamps_parse_as_utc_regardless_of_session_time_zone(
    spark, configure
):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    cases = {
        "1970-01-01T00:00:01.5Z": 1_500,
        "1970-01-01T00:00:01.5": 1_500,
        "1970-01-01T01:00:00+01:00": 0,
        "1970-01-02": 86_400_000,
        "soon": None,
    }
    assert_function_outputs(
        spark, lambda text: F.unix_millis(parse_iso_timestamp(text)), "string", cases
    )


def test_abi_types_map_to_numeric_types(spark):
    cases = {
        "uint32": ["uint8", "uint32"],
        "uint64": [
            "uint40",
            "uint",
            "uint8[]",
            "ufixed128x18",
            "address",
            "bool",
            "tuple",
            "",
        ],
        "int32": ["int8", "int32"],
        "int64": ["int64", "int256", "int", "int8[2]"],
        "float64": ["fixed", "fixed128x18"],
    }
    assert_function_outputs(
        spark,
        mapped_type,
        "string",
        {abi_type: dtype for dtype in cases for abi_type in cases[dtype]},
    )


def test_builder_names_ignore_padding_and_ascii_case(spark):
    cases = {
        "0x" + " ÉAb\0".encode().hex(): "Éab",
        "0x00": "(unknown)",
        "0xff": "(unknown)",
    }
    assert_function_outputs(spark, builder_name, "string", cases)


def test_avoid_name_collision_keeps_names_distinct():
    assert [avoid_name_collision(["a"], name) for name in ("a", "a_", "b", "b_")] == [
        "a_",
        "a__",
        "b",
        "b_",
    ]
