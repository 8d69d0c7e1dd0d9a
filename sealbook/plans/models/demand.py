"""Forecast hourly commitment counts per committer.

A forecast is the committer's recent demand level times the market's weekly seasonality.
Individual committers are too noisy, so seasonality is estimated across all of them.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.functions.integers import floor_div
from sealbook.jobs import job
from sealbook.operators.frames import collect_small
from sealbook.operators.joins import skew_join
from sealbook.schemas import BLOCKS_PER_HOUR, SEALED
from sealbook.scratch import materialize
from sealbook.sources.tables import read_table
from sealbook.store import Store

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY
HORIZON_HOURS = 2 * HOURS_PER_DAY

# Exponential decay of an hour's weight in a committer's level, with a two-week half-life.
HOURLY_DECAY = 0.5 ** (1 / (2 * HOURS_PER_WEEK))

# Training caps each hour's market total at this multiple of the mean over non-empty hours.
SPIKE_THRESHOLD = 5

# Pseudo-count of commitments that shrinks each seasonal factor towards 1.
SEASONALITY_PRIOR = 20.0

# Hour offsets of the centred moving window that smooths the weekday effect.
SMOOTHING_OFFSETS = range(-6, 7)


def estimate_weekly_seasonality(
    commitment_counts: np.ndarray, hour_counts: np.ndarray
) -> np.ndarray:
    """Return the relative demand for each hour of the week.

    Both arrays are indexed by hour of the week: `commitment_counts` holds the observed
    commitments and `hour_counts` the number of times that hour occurred.
    """

    def shrunk_ratio(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return (observed + SEASONALITY_PRIOR) / (expected + SEASONALITY_PRIOR)

    def sum_by_hour_of_day(values: np.ndarray) -> np.ndarray:
        return np.tile(values.reshape(7, HOURS_PER_DAY).sum(axis=0), 7)

    def rolling_sum(values: np.ndarray) -> np.ndarray:
        return sum(np.roll(values, shift) for shift in SMOOTHING_OFFSETS)

    uniform_counts = hour_counts * commitment_counts.sum() / max(hour_counts.sum(), 1)
    daily_factors = shrunk_ratio(
        sum_by_hour_of_day(commitment_counts), sum_by_hour_of_day(uniform_counts)
    )
    return daily_factors * shrunk_ratio(
        rolling_sum(commitment_counts), rolling_sum(uniform_counts * daily_factors)
    )


def dampen_spikes(training: DataFrame) -> DataFrame:
    """Scale down outlier hours so that a one-off spike is not learned as seasonality."""
    market_totals = training.groupBy("hour_no").agg(
        F.sum("commitments").alias("of_market")
    )
    cap = SPIKE_THRESHOLD * (market_totals.agg(F.avg("of_market")).first()[0] or 0)
    scale_factor = F.least(F.lit(1.0), cap / F.col("of_market"))
    joined = skew_join(training, market_totals, ["hour_no"])
    return joined.withColumn("commitments", F.col("commitments") * scale_factor).drop(
        "of_market"
    )


def forecast_demand(training: DataFrame, first_hour: int, last_hour: int) -> DataFrame:
    """Return each committer's `forecast` and flat `baseline` for the 48 hours after `last_hour`.

    `training` counts the `commitments` per `committer` and `hour_no`; idle hours have no row.
    """
    training = dampen_spikes(training)
    hour_of_week = F.pmod("hour_no", F.lit(HOURS_PER_WEEK)).cast("int")
    observed = dict(
        collect_small(
            training.groupBy(hour_of_week).agg(F.sum("commitments")),
            HOURS_PER_WEEK,
            "hours",
        )
    )
    num_hours = max(last_hour - first_hour + 1, 1)
    age = (last_hour - np.arange(HOURS_PER_WEEK)) % HOURS_PER_WEEK
    hour_counts = np.ceil((num_hours - age) / HOURS_PER_WEEK)
    seasonality = estimate_weekly_seasonality(
        np.array([observed.get(hour, 0) for hour in range(HOURS_PER_WEEK)]), hour_counts
    )

    # Normalise by the decay-weighted demand at level 1: a geometric series per hour of the week.
    normaliser = float(
        seasonality
        @ (
            HOURLY_DECAY**age
            * (1 - HOURLY_DECAY ** (HOURS_PER_WEEK * hour_counts))
            / (1 - HOURLY_DECAY**HOURS_PER_WEEK)
        )
    )
    weight = F.pow(F.lit(HOURLY_DECAY), last_hour - F.col("hour_no"))
    levels = training.groupBy("committer").agg(
        (F.sum(weight * F.col("commitments")) / normaliser).alias("level"),
        (F.sum("commitments") / num_hours).alias("baseline"),
    )
    forecast_hours = F.explode(
        F.expr(f"sequence({last_hour + 1}L, {last_hour + HORIZON_HOURS}L)")
    )
    seasonal_factor = F.from_json(F.lit(str(seasonality.tolist())), "array<double>")[
        hour_of_week
    ]
    forecasts = levels.withColumn("hour_no", forecast_hours)
    return forecasts.withColumn("forecast", F.col("level") * seasonal_factor).drop(
        "level"
    )


@job
def commitment_demand_forecast(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backtest each committer's forecast on the last 48 full hours, training on earlier ones."""
    hourly_counts = materialize(
        read_table(spark, data_dir, SEALED)
        .filter("committer IS NOT NULL")
        .groupBy(
            "committer",
            floor_div(F.col("block_number"), BLOCKS_PER_HOUR).alias("hour_no"),
        )
        .agg(F.count("*").alias("commitments"))
    )
    first_hour, partial_hour = hourly_counts.agg(
        F.min("hour_no"), F.max("hour_no")
    ).first()
    last_hour = (partial_hour or 0) - HORIZON_HOURS - 1
    forecasts = forecast_demand(
        hourly_counts.filter(f"hour_no <= {last_hour}"), first_hour or 0, last_hour
    )
    actuals = hourly_counts.filter(f"hour_no > {last_hour}").withColumnRenamed(
        "commitments", "actual"
    )
    backtest = materialize(
        forecasts.join(actuals, ["committer", "hour_no"], "left").fillna(0)
    )

    metrics = backtest.selectExpr(
        "sum(actual) AS commitments",
        "sum(pow(forecast - actual, 2)) AS squared_error",
        "sum(pow(baseline - actual, 2)) AS baseline_squared_error",
    )
    Store(spark, store_dir).report("demand_forecast", [metrics.first().asDict()])
    return backtest.select("committer", "hour_no", "actual", "forecast")
