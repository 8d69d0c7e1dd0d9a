"""Predict the probability that a newly opened commitment is slashed.

The model is a logistic regression on the committer and the position in the decay window. All
features are known at opening time, so the saved model can score unsettled commitments.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.functions.bids import decay_window_fraction
from sealbook.jobs import job
from sealbook.plans.commitments.lifecycle import (
    COMMITMENT_KEY,
    DECAY_TIMES,
    read_opened_commitments,
)
from sealbook.schemas import SEALED, SETTLED
from sealbook.scratch import materialize, materialize_with_metric
from sealbook.sources.tables import read_tables
from sealbook.store import Store

FEATURES = ["committer", "lateness", "untimed"]
OUTPUT_COLUMNS = ["commitmentindex", "committer", "isslash", "slash_probability"]

# Lateness is rounded to twentieths of the window and capped at half a window past its end.
LATENESS_STEPS = 20
MAX_LATENESS = 1.5

NUM_HASHED_FEATURES = 2**14

# L2 penalty, in units of rows. It shrinks committers with few settlements towards the mean.
PRIOR_STRENGTH = 2.0


def with_features(commitments: DataFrame) -> DataFrame:
    """Add the feature columns to commitments that have a committer and decay times."""
    position = decay_window_fraction(*map(F.col, DECAY_TIMES))
    lateness = F.least(F.greatest(position, F.lit(0.0)), F.lit(MAX_LATENESS))
    return commitments.withColumns(
        {
            "lateness": F.rint(lateness * LATENESS_STEPS) / LATENESS_STEPS,
            "untimed": position.isNull().cast("double"),
        }
    )


def build_labelled_examples(
    sealed: DataFrame, opened: DataFrame, settled: DataFrame
) -> DataFrame:
    """Build examples from commitments with exactly one row per stage and a known outcome."""

    def exclude_duplicated_keys(df: DataFrame, *columns: str) -> DataFrame:
        grouped = df.groupBy(*COMMITMENT_KEY).agg(
            F.count("*").alias("rows"), *(F.max(name).alias(name) for name in columns)
        )
        return grouped.filter("rows = 1").drop("rows")

    examples = (
        exclude_duplicated_keys(sealed, "committer", "block_number")
        .join(exclude_duplicated_keys(opened, *DECAY_TIMES), COMMITMENT_KEY)
        .join(exclude_duplicated_keys(settled, "isslash"), COMMITMENT_KEY)
    )
    return with_features(examples.filter("isslash IS NOT NULL")).drop(*DECAY_TIMES)


def train(examples: DataFrame) -> PipelineModel:
    """Fit the model, grouping identical examples into weighted rows to keep iterations cheap."""
    counts = examples.groupBy(
        *FEATURES, F.col("isslash").cast("double").alias("label")
    ).count()
    weighted_examples, num_examples = materialize_with_metric(
        counts.orderBy(*FEATURES, "label"), F.sum("count")
    )
    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count", regParam=PRIOR_STRENGTH / num_examples, standardization=False
    )
    return Pipeline(stages=[hasher, regression]).fit(weighted_examples)


def score(model: PipelineModel, commitments: DataFrame) -> DataFrame:
    """Add `slash_probability` to commitments that have the feature columns."""
    probability = vector_to_array("probability")[1].alias("slash_probability")
    return model.transform(commitments).select(*commitments.columns, probability)


@job
def slash_risk_model(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train the slash risk model on the first 80% of blocks and score the later commitments."""
    store = Store(spark, store_dir)
    sealed, settled = read_tables(spark, data_dir, SEALED, SETTLED)
    examples = materialize(
        build_labelled_examples(
            sealed, read_opened_commitments(spark, data_dir), settled
        )
    )
    min_block, max_block = examples.agg(
        F.min("block_number"), F.max("block_number")
    ).first()
    if min_block == max_block:
        return (
            examples.limit(0)
            .withColumn("slash_probability", F.lit(0.0))
            .select(*OUTPUT_COLUMNS)
        )

    is_training = F.col("block_number") <= min_block + 4 * (max_block - min_block) // 5
    model_path = (store.folder / "models").fresh("slash_risk").path
    train(examples.filter(is_training)).save(model_path)
    scored = materialize(
        score(PipelineModel.load(model_path), examples.filter(~is_training))
    )

    labelled = scored.withColumn("label", F.col("isslash").cast("double"))
    metrics = labelled.selectExpr(
        "count(*) AS held_out",
        "avg(label) AS slash_rate",
        "avg(pow(slash_probability - label, 2)) AS brier_score",
    ).first()
    auc = BinaryClassificationEvaluator(rawPredictionCol="slash_probability").evaluate(
        labelled
    )
    store.report(
        "slash_risk_model",
        [{"model": model_path, "area_under_roc": auc, **metrics.asDict()}],
    )
    return scored.select(*OUTPUT_COLUMNS)
