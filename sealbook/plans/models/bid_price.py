"""Predict a bidder's bid amount at a given time.

The log bid is modelled as a per-bidder effect plus hour and weekday effects. Estimates for
bidders with few or no bids are shrunk towards the mean of bidders who use the same decay
window length. The model is stored as two tables, so it scales with the number of bidders and
never has to fit in a single process.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.functions.times import DAY_MS, HOUR_MS
from sealbook.jobs import job
from sealbook.operators.frames import from_records, union_by_name
from sealbook.operators.joins import skew_join
from sealbook.operators.ranks import exact_percentiles
from sealbook.plans.commitments.lifecycle import OPENING_KEY, read_opened_commitments
from sealbook.scratch import materialize
from sealbook.store import Store

FEATURES = ["bidder", "hour", "weekday", "window"]

# Pseudo-counts that shrink the bidder effect and the other effects towards their priors.
BIDDER_PRIOR = 0.7
EFFECT_PRIOR = 3.0

# Mistyped amounts are off by many orders of magnitude. Training clips each log bid to within
# OVERALL_LIMIT standard deviations of the global mean and RESIDUAL_LIMIT of its bidder's mean.
OVERALL_LIMIT = 3.0
RESIDUAL_LIMIT = 1.5


class BidModel(NamedTuple):
    """`effects` has a row per hour, weekday and window length; `bidders` has one per bidder."""

    effects: DataFrame
    bidders: DataFrame


def with_features(opened: DataFrame) -> DataFrame:
    """Add the feature columns. `window` buckets the decay window length by powers of sqrt(2)."""
    return opened.selectExpr(
        "*",
        f"pmod(dispatchtimestamp div {HOUR_MS}, 24) AS hour",
        f"pmod(dispatchtimestamp div {DAY_MS}, 7) AS weekday",
        "floor(2 * log2(decayendtimestamp - decaystarttimestamp)) AS window",
    )


def _clip(value: Column, centre: float, radius: float) -> Column:
    return F.least(F.greatest(value, F.lit(centre - radius)), F.lit(centre + radius))


def _fit_feature_effect(df: DataFrame, feature: str, residual: Column) -> DataFrame:
    shrunk_mean = F.sum(residual) / (F.count("*") + EFFECT_PRIOR)
    effects = df.groupBy(F.col(feature).alias("level")).agg(shrunk_mean.alias("effect"))
    return effects.dropna().withColumn("feature", F.lit(feature))


def _with_effects(df: DataFrame, effects: DataFrame, *features: str) -> DataFrame:
    """Add `<feature>_effect` with a broadcast join, as no feature has more than 140 levels."""
    for feature in features:
        lookup = effects.filter(F.col("feature") == feature)
        lookup = lookup.selectExpr(f"level AS {feature}", f"effect AS {feature}_effect")
        df = df.join(F.broadcast(lookup), feature, "left")
    return df.fillna(0.0, [f"{feature}_effect" for feature in features])


def train(examples: DataFrame) -> BidModel:
    """Fit the model to examples that have the feature columns and a `log_bid` label."""
    global_mean, stddev = examples.agg(
        F.avg("log_bid"), F.stddev_pop("log_bid")
    ).first()
    target = _clip(F.col("log_bid"), global_mean, OVERALL_LIMIT * stddev) - global_mean
    examples = examples.select(*FEATURES, target.alias("target"))
    bidder_means = examples.groupBy("bidder").agg(F.avg("target").alias("mean"))
    centred = materialize(skew_join(examples, bidder_means, ["bidder"]))

    residual = F.col("target") - F.col("mean")
    time_effects = materialize(
        union_by_name(
            _fit_feature_effect(centred, feature, _clip(residual, 0, RESIDUAL_LIMIT))
            for feature in ("hour", "weekday")
        )
    )
    adjusted_residual = residual - F.col("hour_effect") - F.col("weekday_effect")
    bidder_stats = materialize(
        _with_effects(centred, time_effects, "hour", "weekday")
        .groupBy("bidder", "window")
        .agg(
            F.count("*").alias("bids"),
            F.sum(F.col("mean") + _clip(adjusted_residual, 0, RESIDUAL_LIMIT)).alias(
                "total"
            ),
        )
    )
    intercept = from_records(
        examples.sparkSession,
        [{"feature": "overall", "level": 0, "effect": global_mean}],
        "feature string, level bigint, effect double",
    )
    return BidModel(
        union_by_name(
            [
                intercept,
                time_effects,
                _fit_feature_effect(
                    bidder_stats, "window", F.col("total") / F.col("bids")
                ),
            ]
        ),
        bidder_stats.groupBy("bidder").agg(
            F.sum("bids").alias("bids"), F.sum("total").alias("total")
        ),
    )


def predict(model: BidModel, openings: DataFrame) -> DataFrame:
    """Add `predicted_log_bid` to openings that have the feature columns."""
    joined = skew_join(
        openings.withColumn("overall", F.lit(0)), model.bidders, ["bidder"], "left"
    )
    smoothed_total = f"coalesce(total, 0) + {BIDDER_PRIOR} * window_effect"
    bidder_effect = f"({smoothed_total}) / (coalesce(bids, 0) + {BIDDER_PRIOR})"
    return _with_effects(
        joined, model.effects, "overall", "hour", "weekday", "window"
    ).selectExpr(
        *openings.columns,
        f"overall_effect + hour_effect + weekday_effect + {bidder_effect} AS predicted_log_bid",
    )


@job
def bid_price_model(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train on the earliest 80% of bids and predict the log bid for the held-out remainder."""
    store = Store(spark, store_dir)
    valid_openings = read_opened_commitments(spark, data_dir).dropna(
        subset=[*OPENING_KEY, "dispatchtimestamp"]
    )
    columns = [*OPENING_KEY, "dispatchtimestamp", *FEATURES, "ln(bid) AS log_bid"]
    examples = materialize(
        with_features(valid_openings.filter("bid > 0")).selectExpr(*columns)
    )
    split = exact_percentiles(examples, [], "dispatchtimestamp", {"cut": 80}).first()
    if split is None:
        return examples.selectExpr(
            *OPENING_KEY, "log_bid", "log_bid AS predicted_log_bid"
        )

    is_training = F.col("dispatchtimestamp") <= split.cut
    model = train(examples.filter(is_training))
    saved_model = BidModel(
        store.derived("bid_price_effects").replace(model.effects.hint("rebalance")),
        store.derived("bid_price_bidders").replace(model.bidders),
    )
    predictions = predict(saved_model, examples.filter(~is_training))
    predictions = materialize(
        predictions.select(*OPENING_KEY, "log_bid", "predicted_log_bid")
    )
    metrics = predictions.selectExpr(
        "count(*) AS held_out",
        "avg(abs(predicted_log_bid - log_bid)) AS mean_absolute_error",
    )
    store.report("bid_price_model", [metrics.first().asDict()])
    return predictions
