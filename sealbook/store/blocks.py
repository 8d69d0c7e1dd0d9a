"""Tables with a primary key, partitioned by block range."""

import math
from collections.abc import Container, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from sealbook.folders import Folder
from sealbook.functions.integers import BLOCKS_PER_BUCKET, block_bucket
from sealbook.operators.conform import conform_types, normalize_columns, merge_schemas
from sealbook.operators.frames import collect_small, empty, union_by_name
from sealbook.operators.joins import anti_join
from sealbook.operators.keys import first_per_key
from sealbook.operators.packing import apply_with_packed_hex
from sealbook.store.state import TableState

BUCKET = "block_bucket"

# Hashes make up most of every table. zstd halves their size; Spark's default codec saves nothing.
COMPRESSION = "zstd"

# Maximum batch size, in rows, for broadcasting the batch's keys.
BROADCAST_KEYS = 200_000

# A bucket is salted across several write tasks if it holds more than one core's share of a
# batch. These limits on rows per task avoid both small and oversized files.
MIN_ROWS_PER_WRITE_TASK = 20_000
MOST_ROWS_PER_LANE = 2_000_000

MAX_BUCKETS = 1_000_000

_LEAST_BLOCK = -(2**63)
_GREATEST_BLOCK = 2**63 - 1

# Internal column, hidden from readers, that records the table version that wrote each row.
_VERSION = "_version"
RESERVED_COLUMNS = (BUCKET, _VERSION)


class RejectedBatchError(ValueError):
    """Raised when a batch has a missing key column or a null key. No rows are written."""


class BatchExtent(NamedTuple):
    """A batch's block range and row distribution. A piece is one task's rows for one bucket."""

    first_block: int
    last_block: int
    rows_per_bucket: dict[int, int]
    pieces: int
    largest_piece: int

    @property
    def size(self) -> int:
        """The total row count."""
        return sum(self.rows_per_bucket.values())

    @property
    def is_laid_out(self) -> bool:
        """Whether the current partitioning would produce reasonably sized files."""
        meets_min_avg_size = self.pieces * MIN_ROWS_PER_WRITE_TASK <= self.size
        return meets_min_avg_size and self.largest_piece <= MOST_ROWS_PER_LANE


class BlockTable:
    """A Parquet table partitioned by `block_bucket`, with immutable rows and an additive schema.

    Only one writer is supported at a time. The table state stores the schema, so reads need no
    schema inference, and the high-water marks of started and finished appends, so an interrupted
    append is retried in full.
    """

    def __init__(
        self, folder: Folder, key: Sequence[str], partition_by: Sequence[str] = ()
    ):
        self.folder = folder
        self.key = list(key)
        self._partitions = [*partition_by, BUCKET]
        self._state = TableState(folder)

    def exists(self) -> bool:
        """Return whether the table has been declared or appended to, even partially."""
        return bool(self._state.read())

    def is_founded(self) -> bool:
        """Return whether the first append has finished."""
        return self._state.read().get("finished_mark") is not None

    def version(self) -> int:
        """Return the version, which increases with every change; 0 if the table does not exist."""
        return self._state.number()

    def schema(self) -> StructType | None:
        """Return the stored schema without `block_bucket`; None if the table does not exist."""
        state = self._state.read()
        return StructType.fromJson(state["schema"]) if state else None

    def read(
        self, first_block: int | None = None, last_block: int | None = None
    ) -> DataFrame:
        """Read an inclusive block range without listing the files in other buckets."""
        first = _LEAST_BLOCK if first_block is None else first_block
        last = _GREATEST_BLOCK if last_block is None else last_block
        df = self._read_buckets(
            range(first // BLOCKS_PER_BUCKET, last // BLOCKS_PER_BUCKET + 1)
        )
        if first_block is None and last_block is None:
            return df
        return df.filter(f"block_number >= {first} AND block_number <= {last}")

    def added_since(self, version: int) -> DataFrame:
        """Read the rows appended by any job after `version`, listing only the affected buckets."""
        bucket_versions = self._state.read().get("appended", {})
        buckets = {
            int(bucket)
            for bucket, latest in bucket_versions.items()
            if latest > version
        }
        df = self._read_files(self.folder, buckets)
        return df.filter(f"{_VERSION} > {version}").drop(_VERSION)

    def has_only_grown_since(self, version: int) -> bool:
        """Return whether no deletes followed `version`, so `added_since` covers all changes."""
        return all(
            entry["version"] <= version
            for entry in self._state.read().get("rewrites", [])
        )

    def _read_buckets(self, buckets: Container[int]) -> DataFrame:
        """Read buckets, resolving each rewritten one to its latest rewrite plus later appends."""
        df = self._read_files(self.folder, buckets)
        rewritten_dfs = []
        for rewrite in self._state.read().get("rewrites", []):
            not_rewritten = (
                f"{BUCKET} NOT IN ({', '.join(map(str, rewrite['buckets']))})"
            )
            df = df.filter(f"{not_rewritten} OR {_VERSION} > {rewrite['version']}")
            requested = {bucket for bucket in rewrite["buckets"] if bucket in buckets}
            rewritten_dfs.append(
                self._read_files(self.folder / rewrite["folder"], requested)
            )
        return union_by_name([df, *rewritten_dfs]).drop(_VERSION)

    def _read_files(self, folder: Folder, buckets: Container[int]) -> DataFrame:
        schema = self.schema()
        if schema is None:
            raise FileNotFoundError(f"no table at {self.folder.path}")
        schema = schema.add(_VERSION, LongType()).add(BUCKET, LongType())
        all_paths = folder.matching("/".join(f"{name}=*" for name in self._partitions))
        paths = [path for path in all_paths if int(path.rpartition("=")[2]) in buckets]
        if not paths:
            return empty(folder.spark, schema)
        reader = folder.spark.read.schema(schema).option("basePath", folder.path)
        return reader.parquet(*([folder.path] if paths == all_paths else paths))

    def mark(self) -> int:
        """Return the highest stored block number, after which loading resumes; 0 if empty.

        An interrupted append may have written higher blocks but not lower ones. Until it is
        retried, this high-water mark stays at the value set by the finished appends.
        """
        state = self._state.read()
        finished_mark = state.get("finished_mark")
        if finished_mark is None or state["begun_mark"] > finished_mark:
            return finished_mark or 0
        return (
            self.read(first_block=finished_mark).agg(F.max("block_number")).first()[0]
            or 0
        )

    def declare(self, schema: StructType) -> None:
        """Declare column types before any data is written to those columns."""
        schema_json = merge_schemas(self.schema(), schema).jsonValue()
        self._state.save(self._state.read() | {"schema": schema_json})

    def append(
        self, df: DataFrame, order: Sequence[str] = (), unique: bool = False
    ) -> int:
        """Insert the rows whose key is not in the table, and return the inserted row count.

        Column names and types are conformed, new columns are added, and stored types are
        preserved. Deduplication keeps the first row per key by `order`; without an order, rows
        that share a key must be identical. Set `unique` if keys are known to be unique, to save
        a shuffle. An empty batch is a no-op. `df` is evaluated twice, so stage it if it is
        expensive to compute.
        """
        stored_schema = self.schema()
        df = conform_types(normalize_columns(df).drop(BUCKET), stored_schema)
        extent = self._checked_extent(df)
        if not extent.size:
            return 0

        if not unique:
            df = (
                first_per_key(df, self.key, order)
                if order
                else df.dropDuplicates(self.key)
            )
        version = self.version() + 1
        state = self._state.read()
        overlaps = "begun_mark" in state and extent.first_block <= state["begun_mark"]
        if overlaps:
            df = df.join(self._stored_keys(df, extent), self.key, "anti").to(df.schema)
        # Deduplication and the anti join both change the partitioning that `extent` measured.
        if overlaps or not unique or not extent.is_laid_out:
            df = self._in_lanes(df, extent)

        state["schema"] = merge_schemas(stored_schema, df.schema).jsonValue()
        state.setdefault("appended", {}).update(
            {str(b): version for b in extent.rows_per_bucket}
        )

        def advance_mark(mark_key: str) -> None:
            state[mark_key] = max(state.get(mark_key, _LEAST_BLOCK), extent.last_block)
            self._state.save(state)

        advance_mark("begun_mark")
        inserted_count = self._write(df, self.folder, version)
        advance_mark("finished_mark")
        return inserted_count

    def remove(self, keys_df: DataFrame) -> None:
        """Atomically delete the rows with the given keys.

        Affected buckets are rewritten to a new directory (copy-on-write), which is then
        committed to the table state. Other buckets and all existing files are left unchanged.
        """
        buckets = set(self._checked_extent(keys_df).rows_per_bucket)
        if not buckets:
            return
        df = self._read_buckets(buckets).drop(BUCKET)
        folder = self.folder.fresh("_rewrites/copy")
        version = self.version() + 1
        state = self._state.read()
        remaining_df = self._in_lanes(
            anti_join(df, keys_df, self.key), self._checked_extent(df)
        )
        self._write(remaining_df, folder, version)
        old_rewrites = [
            rewrite | {"buckets": sorted(unaffected_buckets)}
            for rewrite in state.get("rewrites", [])
            if (unaffected_buckets := set(rewrite["buckets"]) - buckets)
        ]
        new_rewrite = {"folder": f"_rewrites/{folder.name}", "buckets": sorted(buckets)}
        self._state.save(
            state | {"rewrites": [*old_rewrites, new_rewrite | {"version": version}]}
        )

    def _checked_extent(self, df: DataFrame) -> BatchExtent:
        """Compute a batch's extent. Raise RejectedBatchError if a key is missing or null."""
        missing = [name for name in self.key if name not in df.columns]
        if missing:
            raise RejectedBatchError(
                f"{self.folder.name}: no key column {', '.join(missing)}"
            )
        keys = df.select(*self.key, F.spark_partition_id().alias("_task"))
        task_stats = keys.groupBy(
            block_bucket(F.col("block_number")).alias("bucket"), "_task"
        ).agg(
            F.expr("count(*) AS size"),
            F.expr("min(block_number) AS first_block"),
            F.expr("max(block_number) AS last_block"),
            F.count_if(
                F.expr(" OR ".join(f"{name} IS NULL" for name in self.key))
            ).alias("nulls"),
        )
        bucket_stats = task_stats.groupBy("bucket").agg(
            F.expr("sum(size) AS size"),
            F.expr("min(first_block) AS first_block"),
            F.expr("max(last_block) AS last_block"),
            F.expr("sum(nulls) AS nulls"),
            F.expr("count(*) AS pieces"),
            F.expr("max(size) AS largest_piece"),
        )
        bucket_rows = collect_small(bucket_stats, MAX_BUCKETS, "ranges of blocks")
        if null_key_count := sum(row.nulls for row in bucket_rows):
            raise RejectedBatchError(
                f"{self.folder.name}: {null_key_count} rows have a null key"
            )
        return BatchExtent(
            min((row.first_block for row in bucket_rows), default=0),
            max((row.last_block for row in bucket_rows), default=0),
            {row.bucket: row.size for row in bucket_rows},
            sum(row.pieces for row in bucket_rows),
            max((row.largest_piece for row in bucket_rows), default=0),
        )

    def _stored_keys(self, df: DataFrame, extent: BatchExtent) -> DataFrame:
        """Return the existing keys that the batch might duplicate."""
        in_range = f"block_number BETWEEN {extent.first_block} AND {extent.last_block}"
        existing_keys = (
            self._read_buckets(extent.rows_per_bucket)
            .filter(in_range)
            .select(*self.key)
        )
        if extent.size > BROADCAST_KEYS:
            return existing_keys
        # One late row can widen a small batch's range to a whole bucket; avoid shuffling its keys.
        return existing_keys.join(F.broadcast(df.select(*self.key)), self.key, "semi")

    def _lane(self, extent: BatchExtent) -> str:
        """Build a SQL salt expression that splits only skewed buckets across tasks."""
        cores = self.folder.spark.sparkContext.defaultParallelism
        rows_per_task = min(
            max(extent.size // cores, MIN_ROWS_PER_WRITE_TASK), MOST_ROWS_PER_LANE
        )
        splits = ", ".join(
            f"{bucket}L, {math.ceil(row_count / rows_per_task)}"
            for bucket, row_count in extent.rows_per_bucket.items()
            if row_count > rows_per_task
        )
        return (
            f"pmod(xxhash64({', '.join(self.key)}), map({splits})[{BUCKET}])"
            if splits
            else "0"
        )

    def _in_lanes(self, df: DataFrame, extent: BatchExtent) -> DataFrame:
        """Repartition by the table's partition columns and the salt."""
        exprs = [*self._partitions, F.expr(self._lane(extent)).cast("long")]
        df = df.withColumn(BUCKET, block_bucket(F.col("block_number")))
        return apply_with_packed_hex(
            lambda packed: packed.repartition(*exprs), df
        ).drop(BUCKET)

    def _write(self, df: DataFrame, folder: Folder, version: int) -> int:
        observation = Observation()
        output_df = (
            df.withColumn(BUCKET, block_bucket(F.col("block_number")))
            .observe(observation, F.count("*").alias("rows"))
            .sortWithinPartitions(*self._partitions, "block_number")
            .withColumn(_VERSION, F.lit(version).cast("long"))
        )
        # A distinct attempt ID makes the committer ignore task files left by a killed write.
        writer = output_df.write.option("mapreduce.job.application.attempt.id", version)
        writer = writer.option("compression", COMPRESSION)
        writer.mode("append").partitionBy(*self._partitions).parquet(folder.path)
        return observation.get["rows"]
