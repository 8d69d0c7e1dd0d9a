"""Generic table writer for events that arrive already decoded.

Each input row is a list of fields, each with a name, a type and a string value. A batch is the
set of rows with the same `batch_id` and event. Batches are written atomically.
"""

from collections.abc import Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sealbook.functions.integers import UINT64
from sealbook.functions.names import avoid_name_collision, normalize_name_column
from sealbook.functions.times import parse_iso_timestamp
from sealbook.jobs import job
from sealbook.operators.conform import KEY_TYPES
from sealbook.operators.frames import collect_small, empty, union_by_name
from sealbook.operators.joins import skew_join
from sealbook.operators.parallel import run_concurrently
from sealbook.plans.ingest.stored import import_tables
from sealbook.schemas import BATCHES, SETTLED, STAKED, STAKED_OLD, row_key_column
from sealbook.scratch import materialize, staged
from sealbook.sources.tables import read_table
from sealbook.store import Store
from sealbook.store.blocks import RESERVED_COLUMNS

BATCH_KEY = ["batch_id", "table_name"]

# Row-level validation errors, most severe first.
VALIDATION_ERRORS = ["bad_names", "missing_key", "null_key", "bad_block"]

# Maps source types to storage types. Unlisted types are stored as strings.
STORAGE_TYPES = {
    "Datetime": "timestamp",
    "Int64": "bigint",
    "Float64": "double",
    "Boolean": "boolean",
    "UInt64": UINT64,
}

# Metadata columns added to each row: its source batch and row number, its non-null field count,
# and a JSON object of the values that could not be cast to their column's type.
PROVENANCE_COLUMNS = ["_batch_id", "_row_no", "_filled_fields", "_unreadable"]

MAX_COLUMNS = 100_000


def normalize_batches(batches: DataFrame) -> DataFrame:
    """Add `table_name` and `names`, the trimmed and lower-cased event and field names."""
    return batches.withColumns(
        {
            "table_name": normalize_name_column("event_name"),
            "names": F.transform(
                "fields.name", lambda name: normalize_name_column(name)
            ),
        }
    )


def _get_field_value(name: Column | str) -> Column:
    """Return the string value of the named field, or null if the row has no such field."""
    return F.get("fields", F.array_position("names", name).cast("int") - 1)["val"]


def _error_rank() -> Column:
    """Return the `VALIDATION_ERRORS` index of a row's most severe error, or null if valid."""
    names = F.col("names")
    is_stake = F.col("table_name").isin(STAKED, STAKED_OLD)
    row_key = F.when(is_stake, row_key_column(STAKED)).otherwise("hash")
    block = _get_field_value("block_number")
    return (
        F.when(F.size(F.array_distinct(F.array_compact(names))) != F.size(names), 0)
        .when(
            ~F.array_contains(names, "block_number")
            | ~F.array_contains(names, row_key),
            1,
        )
        .when(block.isNull() | _get_field_value(row_key).isNull(), 2)
        .when(~block.rlike(r"^[0-9]+\z") | block.try_cast("long").isNull(), 3)
    )


def compute_batch_statuses(rows: DataFrame) -> DataFrame:
    """Return each normalized batch's most severe error (or `ok`) and total and bad row counts."""
    most_severe_error = F.get(F.lit(VALIDATION_ERRORS), F.min("fault"))
    return (
        rows.select(*BATCH_KEY, _error_rank().alias("fault"))
        .groupBy(*BATCH_KEY)
        .agg(
            F.coalesce(most_severe_error, F.lit("ok")).alias("status"),
            F.count("*").alias("batch_rows"),
            F.count("fault").alias("bad_rows"),
        )
    )


def _filter_rejected_batches(statuses: DataFrame) -> DataFrame:
    return statuses.filter("status != 'ok'").select(*BATCH_KEY, "status")


def filter_accepted_rows(rows: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the normalized rows of the batches that passed validation."""
    return skew_join(rows, _filter_rejected_batches(statuses), BATCH_KEY, "anti")


def validate_batches(store: Store, rows: DataFrame) -> DataFrame:
    """Quarantine all rows of each invalid batch with its status, and return all statuses."""
    statuses = materialize(compute_batch_statuses(rows))
    if not _filter_rejected_batches(statuses).isEmpty():
        rejected = skew_join(
            rows.drop("names"), _filter_rejected_batches(statuses), BATCH_KEY
        )
        store.quarantine("batches").upsert(rejected, ["batch_id", "row_no"])
    return statuses


def _storage_type(name: Column, dtype: Column) -> Column:
    def lookup_type(types: Mapping[str, str], key: Column) -> Column:
        return F.try_element_at(
            F.map_from_arrays(F.lit([*types]), F.lit([*types.values()])), key
        )

    return F.coalesce(
        lookup_type(KEY_TYPES, name), lookup_type(STORAGE_TYPES, dtype), F.lit("string")
    )


def compute_column_history(accepted: DataFrame) -> DataFrame:
    """Return the storage type, batch count and type drift count for each table column.

    A column's first occurrence determines its type. Sorting by `first_seen` gives a table's
    columns in order of appearance.
    """
    exploded_fields = F.posexplode(F.arrays_zip("names", "fields.dtype")).alias(
        "place", "field"
    )
    fields = accepted.select(*BATCH_KEY, "row_no", exploded_fields).select(
        *BATCH_KEY,
        "row_no",
        "place",
        F.col("field.names").alias("column_name"),
        _storage_type(F.col("field.names"), F.col("field.dtype")).alias("type"),
    )
    # Apply fixed-width aggregates first to reduce most of the rows without a sort.
    first_occurrences = fields.groupBy(*BATCH_KEY, "column_name", "type").agg(
        F.min("row_no").alias("row_no"), F.min_by("place", "row_no").alias("place")
    )
    per_batch = first_occurrences.groupBy(*BATCH_KEY, "column_name").agg(
        F.expr("min(struct(batch_id, row_no, place, type)) AS first_seen"),
        F.expr("IF(count(*) = 1, min(type), NULL) AS only_type"),
    )
    per_type = per_batch.groupBy("table_name", "column_name", "only_type").agg(
        F.min("first_seen").alias("first_seen"), F.count("*").alias("batches")
    )
    column_window = Window.partitionBy("table_name", "column_name")
    return (
        per_type.withColumn("first_seen", F.min("first_seen").over(column_window))
        .groupBy("table_name", "column_name", "first_seen")
        .agg(
            F.sum("batches").alias("batches"),
            F.expr(
                "sum(IF(only_type <=> first_seen.type, 0, batches)) AS drifted_batches"
            ),
        )
        .withColumn("storage_type", F.col("first_seen.type"))
    )


def _parse_value(text: Column, storage_type: str) -> Column:
    """Parse a string value as `storage_type`, returning null if it cannot be parsed."""
    if storage_type == "boolean":
        return F.when(text == "true", True).when(text == "false", False)
    if storage_type == "timestamp":
        return parse_iso_timestamp(text)
    if storage_type == UINT64:
        # A plain cast would accept a fractional value and round it to an integer.
        return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast(UINT64))
    return text.try_cast(storage_type)


def _column_name(field_name: str) -> str:
    return avoid_name_collision(
        ["", "_place", *RESERVED_COLUMNS, *PROVENANCE_COLUMNS], field_name
    )


def build_typed_rows(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert one table's accepted rows to one typed column per field, plus provenance columns."""
    raw_values = {name: _get_field_value(name) for name in types}
    parsed_values = {
        name: _parse_value(raw_values[name], dtype) for name, dtype in types.items()
    }
    unparseable_values = F.struct(
        *(
            F.when(parsed_values[name].isNull(), raw_values[name]).alias(name)
            for name, dtype in types.items()
            if dtype != "string"
        )
    )
    return rows.select(
        *(value.alias(_column_name(name)) for name, value in parsed_values.items()),
        F.col("batch_id").alias("_batch_id"),
        F.col("row_no").alias("_row_no"),
        F.size(F.array_compact("fields.val")).cast("long").alias("_filled_fields"),
        F.nullif(F.to_json(unparseable_values), F.lit("{}")).alias("_unreadable"),
    )


def write_batches(store: Store, batches: DataFrame) -> dict[str, int]:
    """Append fetched batches to their tables and return the inserted row count per table.

    Equivalent to writing the batches sequentially in `batch_id` order, but with a single append
    per table: the earliest row is kept for each key, and the earliest type for each column.
    """
    rows = normalize_batches(batches)
    accepted = filter_accepted_rows(rows, validate_batches(store, rows))
    staging_rows = accepted.selectExpr(
        *BATCH_KEY, "row_no", "names", "fields", "md5(table_name) AS shelf"
    )
    with staged(staging_rows, "shelf") as accepted:
        history = compute_column_history(accepted).select(
            "table_name", "first_seen", "column_name", "storage_type"
        )
        columns = sorted(
            collect_small(history, MAX_COLUMNS, "columns in the fetched batches")
        )
        schemas = {
            name: {column.column_name: column.storage_type for column in table_columns}
            for name, table_columns in groupby(
                columns, lambda column: column.table_name
            )
        }

        def append_to_table(name: str) -> int:
            table = store.table(name)
            stored_types = {
                field.name: field.dataType.simpleString()
                for field in table.schema() or []
            }
            types = {
                field: stored_types.get(_column_name(field), first_type)
                for field, first_type in schemas[name].items()
            }
            table_rows = accepted.filter(F.col("shelf") == F.md5(F.lit(name)))
            return table.append(
                build_typed_rows(table_rows, types), order=["_batch_id", "_row_no"]
            )

        inserted = dict(
            zip(schemas, run_concurrently(store.spark, append_to_table, schemas))
        )
    store.report(
        "batch_writes", ({"table_name": n, "inserted": i} for n, i in inserted.items())
    )
    return inserted


@job
def validate_event_batches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate the field names and keys of every fetched batch, and quarantine invalid batches."""
    rows = normalize_batches(read_table(spark, data_dir, BATCHES))
    return validate_batches(Store(spark, store_dir), rows)


@job
def schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added columns and type drift for each table across the accepted batches."""
    rows = normalize_batches(read_table(spark, data_dir, BATCHES))
    return compute_column_history(
        filter_accepted_rows(rows, compute_batch_statuses(rows))
    ).selectExpr(
        "table_name",
        "column_name",
        "storage_type",
        "first_seen.batch_id AS first_batch_id",
        "first_seen.batch_id > min(first_seen.batch_id) OVER (PARTITION BY table_name)"
        " AS added_later",
        "batches",
        "drifted_batches",
    )


@job
def write_event_batches(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write fetched batches of any event to keyed tables, and return each row's provenance."""
    store = Store(spark, store_dir)
    empty_df = empty(
        spark,
        "table_name string, block_number bigint, row_key string, batch_id bigint, "
        "row_no bigint, filled_fields int",
    )
    provenance_dfs = (
        store.table(name)
        .read()
        .selectExpr(
            "block_number",
            f"{row_key_column(name)} AS row_key",
            "_batch_id AS batch_id",
            "_row_no AS row_no",
            "int(_filled_fields) AS filled_fields",
        )
        .withColumn("table_name", F.lit(name))
        for name in write_batches(store, read_table(spark, data_dir, BATCHES))
    )
    return union_by_name([empty_df, *provenance_dfs])


@job
def idempotent_append(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Add the settlements that were fetched again to their table. Stored rows always win."""
    store = Store(spark, store_dir)
    import_tables(store, data_dir, [SETTLED])
    batches = read_table(spark, data_dir, BATCHES)
    write_batches(store, batches.filter(normalize_name_column("event_name") == SETTLED))
    return store.rows(SETTLED, also="_batch_id bigint").selectExpr(
        "block_number",
        "hash",
        "commitmentindex",
        "isslash",
        "_batch_id IS NOT NULL AS is_new",
    )
