"""Column expressions for timestamps and UTC dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sealbook.functions.integers import floor_div

SECOND_MS = 1_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Start of each year, in epoch milliseconds.
YEAR_1_MS = -62_135_596_800_000
YEAR_1970_MS = 0
YEAR_9999_MS = 253_370_764_800_000
YEAR_10000_MS = 253_402_300_800_000

# Polling interval between loader cycles.
CYCLE_SECONDS = 30


def epoch_to_timestamp(
    epoch: Column,
    unit_ms: int = 1,
    since_ms: int = YEAR_1_MS,
    until_ms: int = YEAR_10000_MS,
) -> Column:
    """Convert an epoch value to a timestamp; null outside `[since_ms, until_ms)`.

    The default unit is milliseconds. Pass `unit_ms=SECOND_MS` for chains that use seconds.
    """
    millis = F.try_multiply(epoch.try_cast("long"), F.lit(unit_ms))
    return F.timestamp_millis(
        F.when((millis >= since_ms) & (millis < until_ms), millis)
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp; null if invalid. Assume UTC if no time zone is given."""
    has_zone = text.rlike(r":[0-9.]+ ?(Z|[+-][0-9:]+)\z")
    utc_text = F.concat(text.try_cast("timestamp_ntz").cast("string"), F.lit("Z"))
    return F.when(has_zone, text).otherwise(utc_text).try_cast("timestamp")


def floor_timestamp(timestamp: Column | str, interval_ms: int) -> Column:
    """Round a timestamp down to a multiple of `interval_ms` since the epoch."""
    millis = F.unix_millis(timestamp)
    return F.timestamp_millis(millis - F.pmod(millis, F.lit(interval_ms)))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_div(F.unix_millis(timestamp), DAY_MS).cast("int")
    )
