"""Gas costs of emitted events."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sealbook.decoding.configs import read_configs
from sealbook.decoding.logs import join_event_configs
from sealbook.functions.bids import wei_to_eth
from sealbook.functions.integers import sum_or_zero
from sealbook.jobs import job
from sealbook.schemas import LOGS, LOG_KEY, TRANSACTIONS, TRANSACTION_KEY
from sealbook.sources.tables import read_tables


@job
def event_gas_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum gas fees by event and sender.

    Each transaction's fee is split evenly across its logs that match a configured event.
    """
    logs, transactions = read_tables(spark, data_dir, LOGS, TRANSACTIONS)
    event_counts = (
        join_event_configs(logs, read_configs(spark, data_dir))
        .select(*LOG_KEY, "hash", "event_name")
        .distinct()
        .groupBy(*TRANSACTION_KEY, "event_name")
        .agg(F.count("*").alias("events"))
    )
    # Both sides are reduced to a few rows per transaction; the window and join share a shuffle.
    fees = transactions.selectExpr(
        *TRANSACTION_KEY, "from_addr", "double(gas_used) * gas_price AS fee"
    ).dropDuplicates(TRANSACTION_KEY)
    fee_share = F.col("events") / F.sum("events").over(
        Window.partitionBy(*TRANSACTION_KEY)
    )
    return (
        event_counts.withColumn("share", fee_share)
        .join(fees, TRANSACTION_KEY)
        .groupBy("event_name", "from_addr")
        .agg(
            F.sum("events").alias("events"),
            F.count("*").alias("transactions"),
            F.expr("sum(IF(fee IS NULL, events, 0)) AS unpriced_events"),
            wei_to_eth(sum_or_zero(F.col("fee") * F.col("share"))).alias("fee_eth"),
        )
    )
