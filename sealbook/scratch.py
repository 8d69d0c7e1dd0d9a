"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from sealbook.folders import Folder, CreatedPath


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where tasks share the driver's disk and memory."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint directory, which is shared by executors and survives their loss.

    It must be configured on a cluster. Local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="sealbook-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def new_scratch_folder(spark: SparkSession, purpose: str) -> CreatedPath:
    """Return a unique scratch path in the shared checkpoint directory."""
    return get_shared_folder(spark).fresh(f"sealbook-{purpose}")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize a DataFrame and return it with an aggregate observed in the same pass."""
    observation = Observation()
    rows = materialize(rows.observe(observation, metric.alias("measure")))
    return rows, observation.get["measure"]


def written(
    rows: DataFrame, folder: CreatedPath, *split_by: str, **options: Any
) -> DataFrame:
    """Write a DataFrame to a new directory as Parquet and read it back."""
    rows.write.options(**options).partitionBy(*split_by).parquet(folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def staged(rows: DataFrame, *split_by: str, **options: Any) -> Iterator[DataFrame]:
    """Stage a DataFrame as temporary Parquet files for reuse, and delete them on exit.

    Staged data survives executor loss and gives the planner accurate size statistics, so joins
    broadcast it only if it is small. Filters on the `split_by` columns benefit from partition
    pruning.
    """
    folder = new_scratch_folder(rows.sparkSession, "stage")
    try:
        yield written(rows, folder, *split_by, **options)
    finally:
        folder.remove()


class IterationStore:
    """Storage for the intermediate results of an iterative self-join.

    Results are written as Parquet. A checkpoint would retain Spark's size estimate, which every
    self-join squares, until planning takes longer than execution.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._latest: CreatedPath | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Write and return this iteration's result. The previous one can no longer be read."""
        previous, self._latest = self._latest, new_scratch_folder(self._spark, "step")
        rows = written(rows, self._latest)
        if previous:
            previous.remove()
        return rows
