"""Detect committers who bid to themselves to inflate their volume or the price level.

The score is a weighted sum of four signals, each from 0 to 1:

funding      the committer is the nearest one whose payments reach the bidder
exclusivity  the bidder picks the committer more often than other bidders do
timing       the committer accepts this bidder's bids sooner than other bids
pricing      the bidder bids different amounts with this committer than with others

The last three are significance tests, so a small sample is not treated as evidence. A high
score flags a pair for review; it does not prove self-dealing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.functions.bids import decay_window_fraction
from sealbook.jobs import job
from sealbook.operators.joins import skew_join
from sealbook.plans.commitments.lifecycle import DECAY_TIMES, Lifecycle
from sealbook.plans.payments.flows import find_funded_addresses
from sealbook.schemas import TRANSACTIONS
from sealbook.scratch import materialize_with_metric
from sealbook.sources.tables import read_table

WEIGHTS = {"funding": 0.35, "exclusivity": 0.35, "timing": 0.15, "pricing": 0.15}

# A signal rises linearly from 0 to 1 between these z-scores.
CHANCE, CERTAINTY = 2.0, 6.0

# Variance floor, so that constant values do not produce infinite z-scores.
MIN_VARIANCE = 0.01

MEASURES = ("position", "log_bid")
STAT_COLUMNS = [
    "preconfs",
    *(f"{name}_{power}" for name in MEASURES for power in range(3)),
]


def _aggregate_pair_stats(preconfs: DataFrame) -> DataFrame:
    """Compute each pair's row count and the count, sum and sum of squares of each measure."""
    position = decay_window_fraction(*map(F.col, DECAY_TIMES))
    observations = preconfs.dropna(subset=["bidder", "committer"]).select(
        # Addresses are case-insensitive; lowercase them to match the payment data.
        F.lower("bidder").alias("bidder"),
        F.lower("committer").alias("committer"),
        F.when(position.between(0, 1), position).alias("position"),
        F.log("bid_eth").alias("log_bid"),
    )
    moments = (
        F.expr(f"coalesce(sum(pow({name}, {power})), 0) AS {name}_{power}")
        for name in MEASURES
        for power in range(3)
    )
    return observations.groupBy("bidder", "committer").agg(
        F.count("*").alias("preconfs"), *moments
    )


def _with_totals(pairs: DataFrame, pair_stats: DataFrame, party: str) -> DataFrame:
    """Add a struct `of_<party>` with the pair statistics summed per bidder or committer."""
    sums = F.struct(*(F.sum(name).alias(name) for name in STAT_COLUMNS))
    return skew_join(
        pairs, pair_stats.groupBy(party).agg(sums.alias(f"of_{party}")), [party]
    )


def _mean_z_score(measure: str, party: str) -> Column:
    """Return the z-score of a pair's mean against the mean of the party's other pairs."""
    count, total, sum_squares = (F.col(f"{measure}_{power}") for power in range(3))
    party_count, party_total, party_sum_squares = (
        F.col(f"of_{party}.{measure}_{n}") for n in range(3)
    )
    other_count = party_count - count
    other_total = party_total - total
    mean = F.try_divide(total, count)
    other_mean = F.try_divide(other_total, other_count)
    pooled_variance = F.try_divide(
        party_sum_squares - mean * total - other_mean * other_total, party_count - 2
    )
    variance = F.greatest(pooled_variance, F.lit(MIN_VARIANCE))
    std_error = F.sqrt(variance * F.try_divide(party_count, count * other_count))
    return F.when(
        (count >= 3) & (other_count >= 3), F.try_divide(mean - other_mean, std_error)
    )


def _share_z_score(market_count: int) -> Column:
    """Return the z-score of the committer's share of this bidder's bids versus other bidders'."""
    pair_count = F.col("preconfs")
    bidder_count = F.col("of_bidder.preconfs")
    other_share = (F.col("of_committer.preconfs") - pair_count + 1) / (
        market_count - bidder_count + 2
    )
    # After the arcsine transform, a share's standard error depends only on the number of bids.
    return (
        2
        * F.sqrt(bidder_count - 1)
        * (F.asin(F.sqrt(pair_count / bidder_count)) - F.asin(F.sqrt(other_share)))
    )


def _z_score_to_signal(z_score: Column) -> Column:
    scaled = (F.coalesce(z_score, F.lit(0.0)) - CHANCE) / (CERTAINTY - CHANCE)
    return F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0))


def compute_self_dealing_scores(
    preconfs: DataFrame, funded_addresses: DataFrame
) -> DataFrame:
    """Return the four signals and their `score` for each observed bidder-committer pair."""
    pair_stats, market_count = materialize_with_metric(
        _aggregate_pair_stats(preconfs), F.sum("preconfs")
    )
    pairs = _with_totals(
        _with_totals(pair_stats, pair_stats, "bidder"), pair_stats, "committer"
    )
    funding_paths = funded_addresses.selectExpr(
        "bidder", "nearest_committer AS committer", "hops AS funding_hops"
    )
    signals = pairs.join(funding_paths, ["bidder", "committer"], "left").select(
        "bidder",
        "committer",
        "preconfs",
        F.expr("preconfs / of_bidder.preconfs AS bidder_share"),
        "funding_hops",
        F.expr("IF(funding_hops IS NULL, 0, 1 / greatest(funding_hops, 1)) AS funding"),
        _z_score_to_signal(_share_z_score(market_count or 0)).alias("exclusivity"),
        _z_score_to_signal(-_mean_z_score("position", "committer")).alias("timing"),
        _z_score_to_signal(F.abs(_mean_z_score("log_bid", "bidder"))).alias("pricing"),
    )
    return signals.withColumn(
        "score", sum(F.col(name) * weight for name, weight in WEIGHTS.items())
    )


@job
def wash_bidding_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bidder-committer pairs for self-dealing, from 0 to 1."""
    tables = Lifecycle.read(spark, data_dir)
    funded_addresses = find_funded_addresses(
        read_table(spark, data_dir, TRANSACTIONS), tables.sealed
    )
    return compute_self_dealing_scores(tables.preconfs(), funded_addresses)
