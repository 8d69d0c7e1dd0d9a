"""Import existing tables into a store, and report their watermarks and partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sealbook.jobs import job
from sealbook.operators.frames import empty, from_records, union_by_name
from sealbook.operators.parallel import run_concurrently
from sealbook.schemas import STORED_TABLES
from sealbook.sources.tables import has_tables, read_table
from sealbook.store import Store


def import_tables(store: Store, data_dir: str, table_names: Sequence[str]) -> None:
    """Copy tables from `data_dir`, skipping any that are missing there or already in the store."""

    def import_table(name: str) -> None:
        table = store.table(name)
        if not table.is_founded() and has_tables(store.spark, data_dir, name):
            rows = read_table(store.spark, data_dir, name)
            table.append(rows, unique=True)
            if not table.exists():
                table.declare(rows.schema)

    run_concurrently(store.spark, import_table, table_names)


def read_stored_blocks(store: Store, table_names: Sequence[str]) -> DataFrame:
    """Return `table_name`, `block_number` and `block_bucket` for every row of the given tables."""
    tables = [(name, store.table(name)) for name in table_names]
    return union_by_name(
        [
            empty(
                store.spark,
                "table_name string, block_number bigint, block_bucket bigint",
            ),
            *(
                table.read().select(
                    F.lit(name).alias("table_name"), "block_number", "block_bucket"
                )
                for name, table in tables
                if table.exists()
            ),
        ]
    )


def get_table_watermarks(
    store: Store, table_names: Sequence[str], data_dir: str | None = None
) -> dict[str, int]:
    """Return each table's watermark (the block loading resumes after), or 0 if empty or missing.

    A table that `import_tables` has not yet copied from `data_dir` uses the source's watermark.
    """

    def get_watermark(name: str) -> int:
        table = store.table(name)
        if table.is_founded() or data_dir is None or name not in STORED_TABLES:
            return table.mark()
        source = Store(store.spark, data_dir).table(name)
        if source.exists() or not has_tables(store.spark, data_dir, name):
            return source.mark()
        return (
            read_table(store.spark, data_dir, name)
            .agg(F.max("block_number"))
            .first()[0]
            or 0
        )

    return dict(
        zip(table_names, run_concurrently(store.spark, get_watermark, table_names))
    )


@job
def high_water_mark(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report each stored table's watermark: its highest block, or 0 if empty or missing."""
    store = Store(spark, store_dir or data_dir)
    watermarks = get_table_watermarks(
        store, sorted({*STORED_TABLES, *store.table_names()}), data_dir
    )
    records = (
        {"table_name": name, "mark": watermark}
        for name, watermark in watermarks.items()
    )
    return from_records(spark, records, "table_name string, mark bigint")


@job
def block_partitioned_write(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the stored tables in partitions of 100,000 blocks, and return partition statistics."""
    store = Store(spark, store_dir)
    import_tables(store, data_dir, STORED_TABLES)
    bucket_stats = (
        read_stored_blocks(store, STORED_TABLES)
        .groupBy("table_name", "block_bucket")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("block_number").alias("blocks"),
            F.min("block_number").alias("min_block"),
            F.max("block_number").alias("max_block"),
        )
    )
    # The window only processes one row per bucket, regardless of table size.
    return bucket_stats.withColumn(
        "table_mark", F.max("max_block").over(Window.partitionBy("table_name"))
    )
