"""Readers for input tables, each a `<name>.parquet` file or directory in a data directory.

A store can also be used as the data directory, so that reports can run on the loaders' output.
"""

from pyspark.sql import DataFrame, SparkSession

from sealbook.folders import Folder
from sealbook.operators.frames import conform_to_schema
from sealbook.schemas import SCHEMAS, row_key_column
from sealbook.store.blocks import BUCKET, BlockTable


def _location(spark: SparkSession, data_dir: str, name: str) -> str | None:
    candidates = (
        Folder(spark, data_dir) / path for path in (f"{name}.parquet", f"tables/{name}")
    )
    return next(
        (candidate.path for candidate in candidates if candidate.exists()), None
    )


def has_tables(spark: SparkSession, data_dir: str, *names: str) -> bool:
    """Return whether all the named tables exist in the data directory."""
    return all(_location(spark, data_dir, name) for name in names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return read_tables(spark, data_dir, name)[0]


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables, or raise FileNotFoundError listing all that are missing."""
    locations = {name: _location(spark, data_dir, name) for name in names}
    if missing := [name for name, location in locations.items() if not location]:
        raise FileNotFoundError(f"{data_dir} lacks the tables {', '.join(missing)}")
    return [_read(Folder(spark, locations[name]), name) for name in names]


def _read(location: Folder, name: str) -> DataFrame:
    """Read a table. Store tables are read through their state to exclude deleted rows."""
    table = BlockTable(location, ["block_number", row_key_column(name)])
    if location.name == name and table.exists():
        return conform_to_schema(table.read(), SCHEMAS[name])
    return location.spark.read.schema(SCHEMAS[name]).parquet(location.path).drop(BUCKET)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_cycle: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_cycle:
        reader = reader.option("maxFilesPerTrigger", files_per_cycle)
    # By default Spark skips files a week older than the newest, but late data must not be dropped.
    reader = reader.option("maxFileAge", "36500d")
    # A glob lets the path match a single file or a directory that does not exist yet.
    patterns = f"{name}.parquet"
    if not (Folder(spark, data_dir) / patterns).exists():
        patterns += f",tables/{name}/{BUCKET}=*"
    return reader.parquet(f"{data_dir}/{{{patterns}}}")
