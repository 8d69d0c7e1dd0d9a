"""Log arrival audits: counts per polling cycle, ingestion lag, and logs behind the watermark."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sealbook.decoding.configs import read_configs
from sealbook.decoding.logs import join_event_configs
from sealbook.functions.integers import WIDE
from sealbook.functions.times import CYCLE_SECONDS, SECOND_MS, floor_timestamp, utc_day
from sealbook.jobs import job
from sealbook.operators.joins import skew_join
from sealbook.operators.ranks import exact_percentiles
from sealbook.plans.ingest.enrich import with_transaction
from sealbook.schemas import LOGS, LOG_KEY, TRANSACTIONS
from sealbook.scratch import materialize
from sealbook.sources.tables import read_table

CYCLE_MS = CYCLE_SECONDS * SECOND_MS


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw logs of configured events, with the `cycle_start` of their polling cycle."""
    logs = join_event_configs(
        read_table(spark, data_dir, LOGS), read_configs(spark, data_dir)
    )
    return logs.withColumn("cycle_start", floor_timestamp("seen_at", CYCLE_MS))


def with_previous_watermark(cycles: DataFrame) -> DataFrame:
    """Add the watermark column `mark`, the highest `max_block` in the table's previous cycles.

    It is null in the table's first cycle. The running maximum is computed within each day and
    across days, so a window partition holds at most one day's 2,880 cycles or one row per day.
    """
    cycles = cycles.withColumn("day", utc_day("cycle_start"))

    def previous_max_block(*group: str, order: str):
        window = (
            Window.partitionBy(*group)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("max_block").over(window)

    daily_max = cycles.groupBy("table_name", "day").agg(
        F.max("max_block").alias("max_block")
    )
    day_start_watermarks = daily_max.select(
        "table_name",
        "day",
        previous_max_block("table_name", order="day").alias("morning"),
    )
    intraday_max = previous_max_block("table_name", "day", order="cycle_start")
    joined = cycles.join(day_start_watermarks, ["table_name", "day"])
    return joined.withColumn("mark", F.greatest("morning", intraday_max)).drop(
        "day", "morning"
    )


@job
def ingest_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count per event for each 30-second polling cycle."""
    cycles = (
        read_arrivals(spark, data_dir)
        .groupBy("table_name", "cycle_start", "chain")
        .agg(
            F.count("*").alias("fetched_rows"),
            F.count_distinct("block_number", "log_index").alias("distinct_logs"),
            F.min("block_number").alias("min_block"),
            F.max("block_number").alias("max_block"),
        )
    )
    watermarked = with_previous_watermark(materialize(cycles))
    return watermarked.withColumn("mark", F.greatest("mark", "max_block"))


@job
def late_logs_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving logs that a loader reading only past its watermark would miss."""
    cycle_key = ["table_name", "cycle_start"]
    logs = read_arrivals(spark, data_dir).select(
        *LOG_KEY, *cycle_key, "event_name", "seen_at"
    )
    cycles = logs.groupBy(*cycle_key).agg(
        F.min("block_number").alias("min_block"),
        F.max("block_number").alias("max_block"),
    )
    # Few cycles contain late logs, so the right side of the join is small.
    late_cycles = with_previous_watermark(materialize(cycles)).filter(
        "min_block <= mark"
    )
    missed = skew_join(logs, late_cycles.select(*cycle_key, "mark"), cycle_key).filter(
        "block_number <= mark"
    )
    return missed.selectExpr(
        "chain",
        "block_number",
        "log_index",
        "event_name",
        "seen_at",
        "mark",
        "mark - block_number AS blocks_behind",
    ).distinct()


@job
def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the lag from block timestamp to arrival at the indexer, per event and day."""
    logs = read_arrivals(spark, data_dir).select(
        *LOG_KEY, "hash", "event_name", "seen_at"
    )
    transactions = read_table(spark, data_dir, TRANSACTIONS)
    enriched_logs = with_transaction(logs.distinct(), transactions, "timestamp")
    lag_ms = (F.unix_millis("seen_at") - F.col("timestamp")).cast(WIDE)
    lags = enriched_logs.select(
        "event_name", utc_day("seen_at").alias("day"), lag_ms.alias("lag")
    )
    return exact_percentiles(
        lags,
        ["event_name", "day"],
        "lag",
        percents={"p50_ms": 50, "p99_ms": 99, "max_ms": 100},
        counts={"over_cycle": F.col("lag") > CYCLE_MS},
    ).selectExpr(
        "event_name", "day", "count AS logs", "p50_ms", "p99_ms", "max_ms", "over_cycle"
    )
