"""Table names, schemas and keys."""

from sealbook.functions.integers import UINT64

LOGS = "raw_logs"
TRANSACTIONS = "raw_txs"
CONFIGS = "event_configs"
BATCHES = "event_batches"
INTERFACES = "contract_abis"
APP_LOGS = "app_logs"
APP_EVENTS = "app_events"
SEALED = "unopenedcommitmentstored"
OPENED_V1 = "openedcommitmentstored"
OPENED_V2 = "openedcommitmentstoredv2"
SETTLED = "commitmentprocessed"
L1_TRANSACTIONS = "l1transactions"
STAKED = "staked"
STAKED_OLD = "staked_old"

# Table names of the events that are read from the logs.
DEPOSITED = "bidderdeposited"
WITHDREW = "bidderwithdrew"
BID_PAID = "bidpaid"
BONDED = "providerbonded"
PENALIZED = "providerpenalized"
UNSTAKED = "unstaked"

STORED_EVENTS = (SEALED, OPENED_V1, OPENED_V2, SETTLED, STAKED, STAKED_OLD)
STORED_TABLES = (*STORED_EVENTS, L1_TRANSACTIONS)

L1_CHAIN = "l1"

# The protocol chain has a two-second block time.
BLOCKS_PER_HOUR = 1_800

# Deduplication keys for the raw logs and transactions.
LOG_KEY = ["block_number", "log_index", "chain"]
TRANSACTION_KEY = ["block_number", "hash", "chain"]


def _opened_schema(bid_column: str) -> str:
    return (
        "block_number bigint, hash string, commitmentindex string, txnhash string, "
        f"blocknumber {UINT64}, bidder string, {bid_column} {UINT64}, decaystarttimestamp {UINT64}, "
        f"decayendtimestamp {UINT64}, dispatchtimestamp {UINT64}"
    )


def _stake_schema(staker_column: str) -> str:
    return f"block_number bigint, valblspubkey string, {staker_column} string, amount {UINT64}, hash string"


_LOG_SCHEMA = (
    "chain string, block_number bigint, log_index bigint, hash string, address string, "
    "topic0 string, topic1 string, topic2 string, topic3 string, data string, seen_at timestamp"
)

SCHEMAS = {
    LOGS: _LOG_SCHEMA,
    APP_LOGS: _LOG_SCHEMA,
    APP_EVENTS: "event_name string, chain string, topic0 string, inputs string",
    TRANSACTIONS: (
        "chain string, block_number bigint, hash string, from_addr string, to_addr string, "
        f"value_wei {UINT64}, gas_used bigint, gas_price bigint, timestamp {UINT64}, "
        "extra_data string"
    ),
    CONFIGS: "event_name string, chain string, topic0 string, signature string, start_block bigint",
    BATCHES: (
        "batch_id bigint, row_no bigint, event_name string, fetched_at timestamp, "
        "fields array<struct<name: string, dtype: string, val: string>>"
    ),
    INTERFACES: "abi_id bigint, contract string, abi string",
    SEALED: (
        "block_number bigint, hash string, commitmentindex string, committer string, "
        "commitmentdigest string"
    ),
    OPENED_V1: _opened_schema("bid"),
    OPENED_V2: _opened_schema("bidamt"),
    SETTLED: "block_number bigint, hash string, commitmentindex string, isslash boolean",
    L1_TRANSACTIONS: f"block_number bigint, hash string, timestamp {UINT64}, extra_data string",
    STAKED: _stake_schema("msgsender"),
    STAKED_OLD: _stake_schema("txoriginator"),
}

LOG_COLUMNS = [column.split()[0] for column in SCHEMAS[LOGS].split(", ")]
TRANSACTION_COLUMNS = [
    column.split()[0] for column in SCHEMAS[TRANSACTIONS].split(", ")
]


def row_key_column(table_name: str) -> str:
    """Return the column that, with `block_number`, uniquely identifies a stored row.

    One transaction can stake many validators, so the stake tables use the validator's public key.
    """
    return "valblspubkey" if table_name in (STAKED, STAKED_OLD) else "hash"
