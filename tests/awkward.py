"""Generator for a small market dataset in which almost every row is an edge case.

It covers duplicate keys, nulls in every nullable column, numeric boundary values, and skew with
one hot value per key. All data is synthetic, including the corrupted logs and
documents.
"""

import datetime as dt
import json
import random
from itertools import product

from tests.building import (
    EPOCH,
    EPOCH_MS,
    MAX_UINT64,
    address,
    config,
    fetched,
    make_hash,
    make_log,
    word,
)

_OPENING_PARAMS = (
    "uint64 blockNumber, uint64 decayStartTimeStamp, uint64 decayEndTimeStamp, string txnHash, "
    "uint64 dispatchTimestamp"
)
_INDEX_PARAM = "indexed bytes32 commitmentIndex"
_STAKE_PARAMS = "bytes valBLSPubKey, uint256 amount"
CONFIGS = [
    config(
        "UnopenedCommitmentStored",
        f"{_INDEX_PARAM}, address committer, bytes32 commitmentDigest",
    ),
    config(
        "OpenedCommitmentStored",
        f"{_INDEX_PARAM}, address bidder, uint256 bid, {_OPENING_PARAMS}",
    ),
    config(
        "OpenedCommitmentStoredV2",
        f"{_INDEX_PARAM}, address bidder, uint256 bidAmt, {_OPENING_PARAMS}, string note",
    ),
    config("CommitmentProcessed", f"{_INDEX_PARAM}, bool isSlash"),
    config(
        "BidPaid",
        f"indexed address bidder, indexed address provider, {_INDEX_PARAM}, uint256 amount",
    ),
    config("BidderDeposited", "indexed address bidder, uint256 amount, uint32 window"),
    config("BidderWithdrew", "indexed address bidder, uint32 window, uint256 amount"),
    config("ProviderBonded", "indexed address provider, uint256 amount, string label"),
    config(
        "ProviderPenalized", f"indexed address provider, uint256 amount, {_INDEX_PARAM}"
    ),
    config(
        "FeeAdjusted",
        "int32 deltaBps, indexed int256 change, bool from",
        start_block=100_001,
    ),
    config("MarketPaused", ""),
    config("NeverEmitted", "uint8 level"),
    config("Staked", f"indexed address msgSender, {_STAKE_PARAMS}", "l1"),
    config("Staked_old", f"indexed address txOriginator, {_STAKE_PARAMS}", "l1"),
    config("Unstaked", f"indexed address msgSender, {_STAKE_PARAMS}", "l1"),
]


class MarketDataGenerator:
    """Generates rows for every table from small value pools, so that join keys overlap."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def any_of(self, *values):
        return self.random.choice(values)

    def maybe(self, value, null_rate=0.07):
        return None if self.random.random() < null_rate else value

    def skewed(self, cardinality, hot=0.3):
        return 0 if self.random.random() < hot else self.random.randrange(cardinality)

    def commitment(self):
        return make_hash(0xC000 + self.skewed(150, hot=0.03))

    def account(self, cardinality=25):
        return address(self.skewed(cardinality))

    def transaction(self):
        return word(0xAB00 + self.skewed(90, hot=0.1))

    def validator(self):
        return bytes([self.skewed(60)]) * 48

    def amount(self):
        typical_amount = self.random.randrange(1, 40) * 10**14
        return self.any_of(0, 1, 2**63, MAX_UINT64, *[typical_amount] * 12)

    def block(self):
        return self.any_of(5, 99_998, 101_797, 199_999) + self.random.randrange(4)

    def time(self):
        step_ms = self.any_of(1, 299_999, 300_000, 300_001, 3_600_000, 86_400_000)
        return EPOCH_MS + step_ms * self.random.randrange(16)

    def txnhash(self):
        tx_hash = self.transaction()
        other_hash = self.transaction()
        bundle = f"{tx_hash}, 0X{other_hash.upper()},,{tx_hash}"
        edge_cases = [
            "0x" + tx_hash,
            tx_hash.upper(),
            f" {tx_hash} ",
            "",
            ",",
            bundle,
            "é\n",
        ]
        return self.any_of(*edge_cases, *[tx_hash] * 25)

    def terms(self):
        start = self.time()
        end = self.any_of(start, start - 5, MAX_UINT64, *[start + 12_000] * 6)
        in_window_time = start + self.random.randrange(0, 12_000, 600)
        dispatch = self.any_of(
            0, start - 1, end, MAX_UINT64, start, start, *[in_window_time] * 6
        )
        return self.any_of(MAX_UINT64, *[self.block()] * 9), start, end, dispatch

    def block_fields(self):
        extra_data_values = [
            "0x",
            "0x00",
            "0xff",
            "0x4",
            "zz",
            "0x204162200000",
            "0x6142",
            "0xC389",
        ]
        return {
            "timestamp": self.maybe(self.any_of(MAX_UINT64, *[self.time()] * 15)),
            "extra_data": self.maybe(self.any_of(*extra_data_values)),
        }

    def stored(self, count, make_row, key="hash"):
        """Generate rows with unique keys and random nulls elsewhere, excluding the latest blocks."""
        rows_by_key = {}
        for _ in range(count):
            row = {"hash": make_hash(self.random.randrange(400))} | make_row()
            row = {
                name: v if name in (key, "hash") else self.maybe(v)
                for name, v in row.items()
            }
            row["block_number"] = min(self.block(), 101_799)
            rows_by_key[row["block_number"], row[key]] = row
        return list(rows_by_key.values())

    def opening(self, bid_column):
        term_columns = [
            "blocknumber",
            "decaystarttimestamp",
            "decayendtimestamp",
            "dispatchtimestamp",
        ]
        bidder = self.account()
        return dict(zip(term_columns, self.terms())) | {
            "commitmentindex": self.commitment(),
            "txnhash": self.txnhash(),
            "bidder": self.any_of(bidder.upper(), *[bidder] * 9),
            bid_column: self.amount(),
        }

    def openings(self):
        v1_rows = self.stored(170, lambda: self.opening("bid"))

        def make_v2_row():
            v1_row = self.any_of(*v1_rows)
            duplicate_key = {
                name: v1_row[name] for name in ("commitmentindex", "txnhash")
            }
            duplicate_row = v1_row | {"bidamt": v1_row["bid"]}
            return self.opening("bidamt") | self.any_of(
                {}, {}, duplicate_key, duplicate_row
            )

        return v1_rows, self.stored(230, make_v2_row)

    def stake(self, staker_column):
        pubkey = "0x" + self.validator().hex()
        return {
            "valblspubkey": pubkey,
            staker_column: self.account(90),
            "amount": self.amount(),
        }

    def event_values(self, event_name):
        block, start, end, dispatch = self.terms()
        opened_values = [
            self.account(),
            self.amount(),
            block,
            start,
            end,
            self.txnhash(),
            dispatch,
        ]
        text = self.any_of("", " a|B ", "🚀" * 40, "x" * 32, "\0")
        commitment_index = self.commitment()
        provider = self.account(4)
        amount = self.amount()
        return {
            "UnopenedCommitmentStored": [commitment_index, provider, make_hash(-7)],
            "OpenedCommitmentStored": [commitment_index, *opened_values],
            "OpenedCommitmentStoredV2": [commitment_index, *opened_values, text],
            "CommitmentProcessed": [commitment_index, self.any_of(0, 0, 1, 2**255)],
            "BidPaid": [self.account(), provider, commitment_index, amount],
            "BidderDeposited": [
                self.account(),
                amount,
                self.any_of(7, 2**32 - 1, 2**32),
            ],
            "BidderWithdrew": [self.account(), 7, amount],
            "ProviderBonded": [
                provider,
                amount,
                self.any_of(text, text, b"\xed\xa0\x80"),
            ],
            "ProviderPenalized": [provider, amount, commitment_index],
            "FeeAdjusted": [
                self.any_of(-1, 5, -(2**31), 2**31 - 1, 2**31, -(2**31) - 1),
                self.any_of(-1, 0, -(2**63), 2**63 - 1, 2**63, -(2**63) - 1),
                1,
            ],
            "MarketPaused": [],
        }.get(event_name, [self.account(90), self.validator(), amount])

    def damaged(self, log):
        data = log["data"]
        offset = 2 + 64 * self.random.randrange(max(len(data) // 64, 1))
        corrupt_word = word(self.any_of(2**64, -1, 2**31 - 1, 2**31, 33, 2**63))
        overrides = self.any_of(
            {
                "topic1": self.any_of(
                    None, "0x12", "0X" + word(1), "0x" + "g" * 64, "0x" + "é" * 32
                )
            },
            {
                "data": self.any_of(
                    None, "", data[2:], data + "0", data + "zz", data + "\n\n"
                )
            },
            {
                "data": self.any_of(
                    data[:-2], data[:offset], data + "00", "0x" + data[2:].upper()
                )
            },
            {"data": data[:offset] + corrupt_word + data[offset + 64 :]},
            {
                "topic0": self.any_of(None, make_hash(1), make_hash(2)),
                "address": self.account(3),
            },
            {"chain": "elsewhere"},
        )
        return log | overrides

    def logs(self):
        emitted_events = [
            event for event in CONFIGS if event["event_name"] != "NeverEmitted"
        ]
        logs = []
        for log_index in range(1_100):
            event = self.any_of(*emitted_events, *emitted_events[:4] * 2)
            allow_null_hash = event["event_name"] in ("BidderWithdrew", "Staked")
            log = make_log(
                event,
                self.block(),
                log_index,
                *self.event_values(event["event_name"]),
                hash=self.maybe("0x" + self.transaction(), 0.2 * allow_null_hash),
                seen_at=EPOCH
                + dt.timedelta(milliseconds=self.time() - EPOCH_MS, microseconds=999),
            )
            logs.append(self.damaged(log) if self.random.random() < 0.2 else log)
        return self.with_copies(logs)

    def transactions(self):
        rows_by_key = {}
        for _ in range(700):
            chain = self.any_of("l1", *["protocol"] * 3)
            block = self.block()
            row = self.block_fields() | {
                "chain": chain,
                "block_number": block,
                "hash": "0x" + self.transaction(),
                "from_addr": address(self.random.randrange(80)),
                "to_addr": self.maybe(self.account(80)),
                "value_wei": self.maybe(self.amount()),
                "gas_used": self.maybe(self.any_of(21_000, 2**62)),
                "gas_price": self.maybe(self.any_of(0, 10**9, 2**62)),
            }
            rows_by_key[chain, block, row["hash"]] = row
        return self.with_copies(list(rows_by_key.values()))

    def with_copies(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 8) + [rows[0]] * 40
        self.random.shuffle(rows)
        return rows

    def batches(self):
        rows = []
        for batch_id in range(70):
            for row_no in range(self.any_of(1, 2, 9)):
                event_name = self.any_of(
                    "CommitmentProcessed", " commitmentPROCESSED", "Staked ", "../_x"
                )
                fields = [
                    (
                        " Block_Number",
                        self.any_of("UInt64", "String"),
                        f"0{self.block()}",
                    ),
                    ("hash", "Int64", make_hash(self.random.randrange(12))),
                    ("valBLSPubKey", "String", "0x" + self.validator().hex()),
                    *self.random.sample(self.optional_fields(), 3),
                ]
                if self.random.random() < 0.08:
                    fields[self.random.randrange(3)] = self.any_of(
                        None,
                        (None, "String", "1"),
                        ("HASH ", "String", None),
                        ("other", "String", "1"),
                        (
                            "block_number",
                            "String",
                            self.any_of("-1", "1\n", str(2**63), "", None),
                        ),
                    )
                rows.append(fetched(batch_id, row_no, event_name, *fields))
        return rows

    def optional_fields(self):
        dtypes = [
            "UInt64",
            "UInt32",
            "Int64",
            "Float64",
            "Boolean",
            "Datetime",
            "List",
            None,
        ]
        values = ["1", "1.5", "true", "2025-02-24T18:16:36.186Z", str(MAX_UINT64), None]
        names = [
            "from",
            "window",
            "a.b `c`",
            "",
            "block_bucket",
            "_batch_id",
            "blockNumber",
        ]
        return [
            ("commitmentIndex", "String", self.maybe(self.commitment())),
            ("isSlash", "Boolean", self.any_of("true", "false", "TRUE", "1", None)),
            *((name, self.any_of(*dtypes), self.any_of(*values)) for name in names),
        ]

    def parameter(self):
        abi_types = [
            "uint8",
            "uint032",
            "uint33",
            "uint",
            "int",
            "int32",
            "int8[2]",
            "fixed8x1",
            "",
        ]
        fields = {
            "name": self.any_of("a", "a", "B", "", None),
            "type": self.any_of(
                *abi_types, "ufixed", "address", "Uint8", "uint" + "9" * 30
            ),
            "indexed": self.any_of(True, False, False, None),
        }
        return {
            name: value
            for name, value in fields.items()
            if value is not None or name == "name"
        }

    def interfaces(self):
        def make_entry():
            return {
                "type": self.any_of("event", "event", "function", "error"),
                "name": self.any_of("Paid", "paid", "Été", "stop"),
                "inputs": self.maybe(
                    [self.parameter() for _ in range(self.random.randrange(5))]
                ),
                "outputs": self.maybe([self.parameter()], 0.5),
                "stateMutability": self.maybe("view", 0.5),
            }

        base_abis = [[make_entry() for _ in range(size)] for size in (1, 5, 12, 25)]
        documents = [
            None,
            "",
            "[]",
            "{}",
            '{"type": "event", "name": "A"}',
            "[1]",
            "[null]",
            "[] x",
        ]
        documents += [
            "[{}]",
            '[{"type": "event"}]',
            "[{'type': 'error'}]",
            '[{"type": "error"}',
        ]
        for entry_type, direction in product(
            ["event", "function"], ["inputs", "outputs"]
        ):
            documents.append(
                json.dumps(
                    [{"type": entry_type, "name": "A", direction: [{"name": "a"}]}]
                )
            )
        for _ in range(70):
            entries = [
                entry
                for entry in self.any_of(*base_abis)
                if self.random.random() < 0.93
            ]
            entries += [make_entry() for _ in range(self.any_of(0, 0, 1, 2))]
            documents.append(json.dumps(self.random.sample(entries, len(entries))))
        self.random.shuffle(documents)
        return [
            {"abi_id": 7 * index, "contract": f"C{self.skewed(9)}", "abi": document}
            for index, document in enumerate(documents)
        ]

    def tables(self):
        def make_sealed_row():
            committer = self.account(4)
            digest = make_hash(self.skewed(2))
            return {
                "committer": committer,
                "commitmentdigest": digest,
            } | make_commitment_key()

        def make_commitment_key():
            return {"commitmentindex": self.commitment()}

        opened_v1, opened_v2 = self.openings()
        return {
            "event_configs": CONFIGS,
            "raw_logs": self.logs(),
            "raw_txs": self.transactions(),
            "event_batches": self.batches(),
            "contract_abis": self.interfaces(),
            "unopenedcommitmentstored": self.stored(260, make_sealed_row),
            "openedcommitmentstored": opened_v1,
            "openedcommitmentstoredv2": opened_v2,
            "commitmentprocessed": self.stored(
                260,
                lambda: make_commitment_key() | {"isslash": self.any_of(True, False)},
            ),
            "l1transactions": self.stored(
                90, lambda: self.block_fields() | {"hash": "0x" + self.transaction()}
            ),
            "staked": self.stored(90, lambda: self.stake("msgsender"), "valblspubkey"),
            "staked_old": self.stored(
                90, lambda: self.stake("txoriginator"), "valblspubkey"
            ),
        }
