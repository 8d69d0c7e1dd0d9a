"""Exact arithmetic on block numbers and unsigned 64-bit amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark has no unsigned types: 20 digits hold any unsigned 64-bit value, 38 hold their sums.
UINT64 = "decimal(20,0)"
WIDE = "decimal(38,0)"

# Size of the block ranges used to partition stored tables.
BLOCKS_PER_BUCKET = 100_000


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity, avoiding the precision loss of doubles."""
    return F.call_function("div", dividend, F.lit(divisor)) - (
        dividend % divisor < 0
    ).cast("long")


def block_bucket(block_number: Column) -> Column:
    """Return the index of the 100,000-block bucket that contains a block."""
    return floor_div(block_number, BLOCKS_PER_BUCKET)


def exact_sum(amount_col: str) -> Column:
    """Sum an amount column without precision loss; 0 if all values are null."""
    return F.coalesce(F.sum(F.col(amount_col).cast(WIDE)), F.lit(0).cast(WIDE))


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column of doubles or counts; 0 if all values are null."""
    return F.coalesce(F.sum(column), F.lit(0))
