"""Join the stored events into one row per preconfirmed transaction.

A bidder pays a committer for a commitment to include a transaction in an L1 block. The
commitment is sealed, then opened, and finally settled, possibly with a slash.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.functions.bids import decay_multiplier, decayed_bid_eth, wei_to_eth
from sealbook.functions.hexadecimal import prepend_hex_prefix
from sealbook.functions.times import epoch_to_timestamp
from sealbook.operators.joins import skew_join
from sealbook.operators.keys import first_per_key, last_per_key
from sealbook.operators.parallel import run_concurrently
from sealbook.schemas import L1_TRANSACTIONS, OPENED_V1, OPENED_V2, SEALED, SETTLED
from sealbook.sources.tables import read_tables
from sealbook.store import Store

ColumnNormalizer = Callable[[Column], Column]

LIFECYCLE_TABLES = (SEALED, OPENED_V1, OPENED_V2, SETTLED, L1_TRANSACTIONS)

OPENED_VIEW = "opened_commitments_all"
PRECONF_VIEW = "preconf_txs"

COMMITMENT_KEY = ["commitmentindex"]
OPENING_KEY = ["commitmentindex", "txnhash"]
DECAY_TIMES = ["decaystarttimestamp", "decayendtimestamp", "dispatchtimestamp"]
OPENING_TERMS = ["blocknumber", "bidder", "bid", *DECAY_TIMES]
OPENED_COLUMNS = [*OPENING_KEY, *OPENING_TERMS]

PRECONF_FACTS = [
    "commitmentindex",
    "committer",
    "commitmentdigest",
    "txnhash",
    "isslash",
    "inc_block_number",
    "hash",
    "timestamp",
    "builder_graffiti",
    "bidder",
    "bid",
    *DECAY_TIMES,
]
PRECONF_COLUMNS = [
    *PRECONF_FACTS,
    "bid_eth",
    "date",
    "decay_multiplier",
    "decayed_bid_eth",
]


class Lifecycle(NamedTuple):
    """The five source tables that record the commitment lifecycle."""

    sealed: DataFrame
    opened_v1: DataFrame
    opened_v2: DataFrame
    settled: DataFrame
    l1: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Lifecycle:
        """Read the tables from a data directory. Raises if any table is missing."""
        return cls(*read_tables(spark, data_dir, *LIFECYCLE_TABLES))

    @classmethod
    def stored(cls, store: Store, since: Mapping[str, int] | None = None) -> Lifecycle:
        """Read the tables from a store, optionally only rows added after the `since` versions.

        Missing tables are treated as empty.
        """
        return cls(
            *(
                store.rows(name, since=(since or {}).get(name))
                for name in LIFECYCLE_TABLES
            )
        )

    def up_to(self, block: int) -> Lifecycle:
        """Return the event tables as of a protocol block. The L1 table is not filtered."""
        events = (self.sealed, self.opened_v1, self.opened_v2, self.settled)
        return Lifecycle(
            *(df.filter(f"block_number <= {block}") for df in events), self.l1
        )

    def marks(self) -> list[int | None]:
        """Return each table's high watermark (max block number), or None for an empty table."""
        spark = self.sealed.sparkSession
        return run_concurrently(
            spark, lambda df: df.agg(F.max("block_number")).first()[0], self
        )

    def after(self, watermarks: Sequence[int | None]) -> Lifecycle:
        """Filter each table to the rows above its watermark."""
        filtered_tables = (
            df if watermark is None else df.filter(f"block_number > {watermark}")
            for df, watermark in zip(self, watermarks)
        )
        return Lifecycle(*filtered_tables)

    def sealed_blocks(self) -> tuple[int, int]:
        """Return the min and max block number of the sealed table, or (0, 0) if it is empty."""
        min_block, max_block = self.sealed.agg(
            F.min("block_number"), F.max("block_number")
        ).first()
        return min_block or 0, max_block or 0

    def opened(self) -> DataFrame:
        """Return the consolidated openings of both event versions."""
        return consolidate(self.opened_v1, self.opened_v2)

    def preconfs(self) -> DataFrame:
        """Build `preconf_txs` from these tables."""
        return build_preconfs(self.sealed, self.opened(), self.settled, self.l1)


def read_opened_commitments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and consolidate the openings in `data_dir`. Raises if either version is missing."""
    return consolidate(*read_tables(spark, data_dir, OPENED_V1, OPENED_V2))


def read_preconfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `preconf_txs` if it is published; otherwise build it lazily from the source tables."""
    table = Store(spark, data_dir).derived(PRECONF_VIEW)
    return (
        table.read() if table.exists() else Lifecycle.read(spark, data_dir).preconfs()
    )


def all_openings(opened_v1: DataFrame, opened_v2: DataFrame) -> DataFrame:
    """Union both event versions into one schema with a `version` column. Supports streaming."""
    columns = ["block_number", "hash", *OPENED_COLUMNS]
    aligned_v2 = opened_v2.withColumnRenamed("bidamt", "bid").selectExpr(
        *columns, "2 AS version"
    )
    return opened_v1.selectExpr(*columns, "1 AS version").unionByName(aligned_v2)


def opening_sort_order() -> list[Column | str]:
    """Return the sort keys that put the current opening last: by target block, nulls last.

    Ties go to the newer event version, then to the most recently recorded row.
    """
    return [F.isnull("blocknumber"), "blocknumber", "version", "block_number", "hash"]


def consolidate(opened_v1: DataFrame, opened_v2: DataFrame) -> DataFrame:
    """Deduplicate both event versions to the latest opening per commitment and transaction."""
    openings = all_openings(opened_v1, opened_v2)
    return last_per_key(openings, OPENING_KEY, opening_sort_order()).selectExpr(
        *OPENED_COLUMNS
    )


def get_first_sealings(sealed: DataFrame) -> DataFrame:
    """Return the `committer` and `sealed_block` of each commitment's earliest sealing event."""
    valid_sealings = sealed.filter("commitmentindex IS NOT NULL").drop(
        "commitmentdigest"
    )
    earliest = first_per_key(valid_sealings, COMMITMENT_KEY, ["block_number", "hash"])
    return earliest.selectExpr(
        "commitmentindex", "committer", "block_number AS sealed_block"
    )


def with_promised_hash(
    opened: DataFrame, spell: ColumnNormalizer = prepend_hex_prefix
) -> DataFrame:
    """Add `hash`, the join key to L1 transactions, by normalizing `txnhash` with `spell`.

    The default always prepends `0x`, so an already prefixed hash never matches.
    Pass `ensure_hex_prefix` or `clean_hash` to tolerate such formatting differences.
    """
    return opened.withColumn("hash", spell(F.col("txnhash")))


def with_settlement(commitments: DataFrame, settled: DataFrame) -> DataFrame:
    """Join settlements to add `isslash`. Drops unsettled commitments but keeps slashed ones."""
    return skew_join(
        commitments, settled.select("commitmentindex", "isslash"), COMMITMENT_KEY
    )


def with_l1_transaction(
    commitments: DataFrame, l1: DataFrame, spell: ColumnNormalizer = prepend_hex_prefix
) -> DataFrame:
    """Join L1 transactions on hash, regardless of inclusion block. Drops unmatched rows."""
    l1_txs = l1.selectExpr(
        "hash",
        "timestamp",
        "extra_data AS builder_graffiti",
        "block_number AS landed_block",
    )
    keyed_commitments = with_promised_hash(commitments, spell).drop("txnhash")
    return skew_join(keyed_commitments, l1_txs, ["hash"]).withColumn(
        "txnhash", F.col("hash")
    )


def with_sealing(commitments: DataFrame, sealed: DataFrame) -> DataFrame:
    """Join sealing events to add the committer and digest. Drops never-sealed commitments."""
    sealings = sealed.select("commitmentindex", "committer", "commitmentdigest")
    return skew_join(commitments, sealings, COMMITMENT_KEY)


def join_lifecycle_stages(
    sealed: DataFrame,
    opened: DataFrame,
    settled: DataFrame,
    l1: DataFrame,
    spell: ColumnNormalizer = prepend_hex_prefix,
) -> DataFrame:
    """Inner-join the sealed, opened, settled and L1 rows, keeping every matching combination.

    The selective, narrow joins run first, and the wide sealed table is joined last.
    """
    openings = opened.withColumnRenamed("blocknumber", "inc_block_number")
    matched = with_l1_transaction(with_settlement(openings, settled), l1, spell)
    return with_sealing(matched, sealed)


def build_preconfs(
    sealed: DataFrame,
    opened: DataFrame,
    settled: DataFrame,
    l1: DataFrame,
    spell: ColumnNormalizer = prepend_hex_prefix,
) -> DataFrame:
    """Build the 18 columns of `preconf_txs`: the joined stages plus bid value and decay."""
    decay_cols = [F.col(name) for name in DECAY_TIMES]
    facts = join_lifecycle_stages(sealed, opened, settled, l1, spell).selectExpr(
        *PRECONF_FACTS
    )
    return facts.withColumns(
        {
            "bid_eth": wei_to_eth(F.col("bid")),
            "date": epoch_to_timestamp(F.col("timestamp")),
            "decay_multiplier": decay_multiplier(*decay_cols),
            "decayed_bid_eth": decayed_bid_eth(F.col("bid"), *decay_cols),
        }
    )
