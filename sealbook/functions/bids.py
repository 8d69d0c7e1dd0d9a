"""Column expressions for bid value and decay."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WEI_PER_ETH = 1e18


def wei_to_eth(wei: Column) -> Column:
    """Convert wei to ETH as a double."""
    return wei.cast("double") / WEI_PER_ETH


def decay_multiplier(start: Column, end: Column, dispatch: Column) -> Column:
    """Return the decay window duration divided by the time remaining at dispatch.

    Despite its name, the multiplier increases over the window: it is 1 at the start, 2 halfway,
    and unbounded. It is 0 if the ratio is negative, no time remains or any input is null.
    Differences are computed exactly before being cast to double.
    """
    ratio = F.try_divide((end - start).cast("double"), (end - dispatch).cast("double"))
    return F.when(ratio > 0, ratio).otherwise(0.0)


def decayed_bid_eth(
    bid: Column, start: Column, end: Column, dispatch: Column
) -> Column:
    """Return the bid in ETH times its decay multiplier; null only if the bid is null."""
    return decay_multiplier(start, end, dispatch) * wei_to_eth(bid)


def decay_window_fraction(start: Column, end: Column, dispatch: Column) -> Column:
    """Return the fraction of the decay window elapsed at dispatch; null if `end <= start`."""
    duration = (end - start).cast("double")
    return F.when(
        duration > 0, F.try_divide((dispatch - start).cast("double"), duration)
    )
