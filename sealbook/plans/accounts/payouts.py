"""Reconcile settlements against their expected payments and penalties."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.decoding.logs import read_events
from sealbook.functions.integers import UINT64, WIDE
from sealbook.jobs import job
from sealbook.schemas import BID_PAID, OPENED_V1, OPENED_V2, PENALIZED, SETTLED

_FINDING_SQL = """
    CASE WHEN isslash AND payments > 0 THEN 'paid_though_slashed'
         WHEN isslash AND penalties = 0 THEN 'no_penalty'
         WHEN NOT isslash AND payments = 0 THEN 'unpaid'
         WHEN payments > 1 THEN 'paid_twice'
         WHEN max_bid IS NULL THEN 'no_opening'
         WHEN paid_wei > max_bid THEN 'overpaid'
         ELSE 'ok' END
"""


@job
def payout_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each settlement in the logs with its payment or penalty, and with the bid."""
    events = [SETTLED, OPENED_V1, OPENED_V2, BID_PAID, PENALIZED]
    columns = {
        "commitmentindex": "string",
        "isslash": "boolean",
        "bid": UINT64,
        "bidamt": UINT64,
        "amount": WIDE,
    }
    settlement_order = (
        f"IF(table_name = '{SETTLED}', struct(block_number, log_index), NULL)"
    )
    return (
        read_events(spark, data_dir, events, columns)
        .groupBy("commitmentindex")
        .agg(
            F.expr(f"max_by(isslash, {settlement_order}) AS isslash"),
            F.expr("max(coalesce(bidamt, bid)) AS max_bid"),
            F.expr(f"count_if(table_name = '{BID_PAID}') AS payments"),
            F.expr(f"count_if(table_name = '{PENALIZED}') AS penalties"),
            F.expr(f"sum(IF(table_name = '{BID_PAID}', amount, 0)) AS paid_wei"),
        )
        .filter("isslash IS NOT NULL")
        .withColumn("finding", F.expr(_FINDING_SQL))
    )
