"""Streaming bid aggregations by dispatch time. Every opening is counted, without consolidation."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sealbook.functions.integers import UINT64, WIDE, exact_sum
from sealbook.functions.times import (
    YEAR_1970_MS,
    YEAR_9999_MS,
    epoch_to_timestamp,
    floor_timestamp,
)
from sealbook.jobs import job
from sealbook.operators.frames import union_by_name
from sealbook.scratch import staged
from sealbook.store import Store
from sealbook.streaming.cycles import (
    is_applied,
    await_termination,
    start_micro_batch_query,
    stream_openings,
)

WINDOWS = "bid_windows"
WINDOW_KEY = ["window_start"]
WINDOW_SCHEMA = f"window_start timestamp, openings bigint, v2_openings bigint, bid_wei {WIDE}, max_bid {UINT64}"

SESSIONS = "bidder_sessions"
SESSION_KEY = ["bidder", "session_start"]
SESSION_SCHEMA = (
    "bidder string, session_start timestamp, session_end timestamp, openings bigint, "
    f"bid_wei {WIDE}"
)
SESSION_GAP_MS = 300_000


def _with_event_time(openings: DataFrame) -> DataFrame:
    """Add the dispatch time as `time`, keeping only openings in the years 1970 to 9998."""
    dispatch_epoch = F.col("dispatchtimestamp")
    event_time = epoch_to_timestamp(
        dispatch_epoch, since_ms=YEAR_1970_MS, until_ms=YEAR_9999_MS
    )
    return openings.withColumn("time", event_time).filter("time IS NOT NULL")


def start_bid_windows(
    store: Store, openings: DataFrame, continuous: bool = False
) -> StreamingQuery:
    """Start a query that aggregates bid volume over one-hour windows sliding every 15 minutes.

    There are 96 windows a day regardless of data volume, so they fit in Spark's state store.
    Spark emits the new totals of each updated window, which makes the upsert idempotent.
    """
    windows = (
        _with_event_time(openings)
        .groupBy(F.window("time", "1 hour", "15 minutes"))
        .agg(
            F.count("*").alias("openings"),
            F.expr("count_if(version = 2) AS v2_openings"),
            exact_sum("bid").alias("bid_wei"),
            F.max("bid").alias("max_bid"),
        )
        .selectExpr(
            "window.start AS window_start",
            "openings",
            "v2_openings",
            "bid_wei",
            "max_bid",
        )
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        store.derived(WINDOWS).upsert(batch_df, WINDOW_KEY)

    return start_micro_batch_query(store, WINDOWS, windows, process_batch, continuous)


def _build_partial_sessions(openings: DataFrame) -> DataFrame:
    """Pre-aggregate each bidder's openings into five-minute tumbling windows.

    Openings in the same window always belong to the same session. The result has at most
    288 rows per bidder per day, regardless of the number of bids.
    """
    return (
        openings.groupBy(
            "bidder", floor_timestamp("time", SESSION_GAP_MS).alias("slot")
        )
        .agg(
            F.min("time").alias("session_start"),
            F.max("time").alias("session_end"),
            F.count("*").alias("openings"),
            exact_sum("bid").alias("bid_wei"),
        )
        .drop("slot")
    )


def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge each bidder's partial sessions that overlap or are at most five minutes apart."""
    window = Window.partitionBy("bidder").orderBy("session_start", "session_end")
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        F.unix_millis("session_start") - F.unix_millis(prev_max_end) > SESSION_GAP_MS
    )
    return (
        partial_sessions.withColumn("after_gap", is_new_session)
        .withColumn("session_no", F.count_if("after_gap").over(window))
        .groupBy("bidder", "session_no")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("openings").alias("openings"),
            F.sum("bid_wei").alias("bid_wei"),
        )
        .drop("session_no")
    )


def _find_adjacent_sessions(sessions: DataFrame, new_sessions: DataFrame) -> DataFrame:
    """Return the sessions that the same bidder's new partial sessions may extend or merge."""
    time_bounds = new_sessions.groupBy("bidder").agg(
        F.expr(f"unix_millis(min(session_start)) - {SESSION_GAP_MS} AS since_ms"),
        F.expr(f"unix_millis(max(session_end)) + {SESSION_GAP_MS} AS until_ms"),
    )
    in_range = "unix_millis(session_end) >= since_ms AND unix_millis(session_start) <= until_ms"
    return (
        sessions.join(time_bounds, "bidder")
        .filter(in_range)
        .drop("since_ms", "until_ms")
    )


def start_bidder_sessions(
    store: Store, openings: DataFrame, continuous: bool = False
) -> StreamingQuery:
    """Start a query that maintains each bidder's sessions, including open ones.

    A late opening may merge two existing sessions.
    """
    table = store.derived(SESSIONS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.exists():
            table.replace(
                merge_sessions(_build_partial_sessions(batch_df)), cycle_no=batch_id
            )
        elif not is_applied(table, batch_id):
            with (
                staged(_build_partial_sessions(batch_df)) as new_sessions,
                staged(_find_adjacent_sessions(table.read(), new_sessions)) as adjacent,
            ):
                merged_sessions = merge_sessions(
                    union_by_name([adjacent, new_sessions])
                )
                table.upsert(
                    merged_sessions, SESSION_KEY, remove=adjacent, cycle_no=batch_id
                )

    bids = (
        _with_event_time(openings)
        .filter("bidder IS NOT NULL")
        .select("bidder", "time", "bid")
    )
    return start_micro_batch_query(store, SESSIONS, bids, process_batch, continuous)


@job
def stream_bid_windows(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    continuous: bool = False,
    files_per_cycle: int | None = None,
) -> DataFrame:
    """Stream the openings into bid volumes over sliding one-hour windows of dispatch time."""
    store = Store(spark, store_dir)
    openings = stream_openings(spark, data_dir, files_per_cycle)
    await_termination(start_bid_windows(store, openings, continuous))
    return store.derived(WINDOWS).read(else_empty=WINDOW_SCHEMA)


@job
def stream_bidder_sessions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    continuous: bool = False,
    files_per_cycle: int | None = None,
) -> DataFrame:
    """Sessionize the stream of openings by bidder, with a five-minute inactivity gap."""
    store = Store(spark, store_dir)
    openings = stream_openings(spark, data_dir, files_per_cycle)
    await_termination(start_bidder_sessions(store, openings, continuous))
    return store.derived(SESSIONS).read(else_empty=SESSION_SCHEMA)
