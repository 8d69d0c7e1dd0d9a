"""Running balances. They start from 0 at the first ingested log, so they may be negative."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.decoding.logs import read_events
from sealbook.functions.integers import WIDE
from sealbook.jobs import job
from sealbook.operators.ordered import OrderedGroups
from sealbook.schemas import BID_PAID, BONDED, DEPOSITED, PENALIZED, SEALED, WITHDREW

CHAIN_ORDER = ["block_number", "log_index"]


@job
def bidder_balance_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bidder's running balance after every deposit, withdrawal and payment."""
    columns = {"bidder": "string", "amount": WIDE}
    logs = read_events(
        spark, data_dir, [DEPOSITED, WITHDREW, BID_PAID], columns, ["event_name"]
    )
    deltas = logs.selectExpr(
        "chain",
        *CHAIN_ORDER,
        "bidder",
        "event_name",
        f"IF(table_name = '{DEPOSITED}', amount, -amount) AS delta_wei",
    )
    return (
        OrderedGroups.of(deltas, ["bidder", "chain"], CHAIN_ORDER)
        .with_earlier(sums={"before_wei": F.col("delta_wei")})
        .rows.selectExpr(*deltas.columns, "before_wei + delta_wei AS balance_wei")
    )


@job
def provider_bond_at_sealing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the committer's bond balance as of the time each commitment was sealed.

    Sealing events and bond changes share one timeline per committer, which avoids a range join
    between each sealing event and all earlier changes.
    """
    columns = dict.fromkeys(["commitmentindex", "committer", "provider"], "string")
    logs = read_events(
        spark, data_dir, [SEALED, BONDED, PENALIZED], columns | {"amount": WIDE}
    )
    timeline = logs.selectExpr(
        "chain",
        *CHAIN_ORDER,
        "commitmentindex",
        f"IF(table_name = '{SEALED}', committer, provider) AS committer",
        f"""CASE table_name WHEN '{BONDED}' THEN amount
                            WHEN '{PENALIZED}' THEN -amount END AS change_wei""",
    )
    return (
        OrderedGroups.of(timeline, ["committer", "chain"], CHAIN_ORDER)
        .with_earlier(
            sums={"bond_wei": F.col("change_wei")},
            latest={
                "last_change_block": F.expr(
                    "IF(change_wei IS NULL, NULL, block_number)"
                )
            },
        )
        .rows.filter("change_wei IS NULL")
        .drop("change_wei")
    )
