"""Generate loader configs for ABI events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.jobs import job
from sealbook.plans.interfaces.documents import (
    explode_entries,
    event_signature,
    parameters,
    read_documents,
    load_valid_entries,
)
from sealbook.store import Store

# `int` or `uint` with a width of at most 32 bits.
_NARROW_INTEGER_PATTERN = r"^u?int0*([12]?[0-9]|3[0-2])\z"


def mapped_type(declared_type: Column) -> Column:
    """Map a declared ABI type to the numeric type used in a loader config.

    Anything other than a narrow integer, signed integer or fixed-point number defaults to
    `uint64`, including addresses and strings. The decoder uses the declared type for those.
    """
    is_signed = declared_type.startswith("int")
    return (
        F.when(
            declared_type.rlike(_NARROW_INTEGER_PATTERN),
            F.when(is_signed, "int32").otherwise("uint32"),
        )
        .when(is_signed, "int64")
        .when(declared_type.startswith("fixed"), "float64")
        .otherwise("uint64")
    )


def event_configs(events: DataFrame) -> DataFrame:
    """Build one config per event, with a `mapping` of named, unindexed parameters to types.

    A duplicate name keeps the position of its first occurrence and the type of its last.
    """
    entry = F.col("entry")

    def is_mapped(param: Column) -> Column:
        return (
            ~param["indexed"].eqNullSafe(True)
            & (param["name"] != "")
            & (param["type"] != "")
        )

    def get_last_type(name: Column) -> Column:
        matching_params = F.filter("mapped", lambda param: param["name"] == name)
        return F.element_at(matching_params, -1)["type"]

    names = F.array_distinct("mapped.name")
    types = F.transform(F.transform(names, get_last_type), mapped_type)
    return events.withColumn("mapped", F.filter(parameters(entry), is_mapped)).select(
        "abi_id",
        "entry_no",
        entry["name"].alias("event_name"),
        event_signature(entry).alias("signature"),
        F.map_from_arrays(names, types).alias("mapping"),
    )


@job
def abi_event_configs(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish one loader config per event of each valid ABI, and quarantine invalid ABIs."""
    store = Store(spark, store_dir)
    configs = event_configs(load_valid_entries(store, data_dir, "event"))
    mapping_sql = "array_join(transform(map_entries(mapping), e -> concat(e.key, '=', e.value)), ',')"
    published = store.derived("abi_event_configs").replace(configs)
    return published.withColumn("column_mapping", F.expr(mapping_sql)).drop("mapping")


@job
def abi_type_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mapped numeric type and usage counts for each declared event parameter type."""
    events = explode_entries(read_documents(spark, data_dir), "event")
    usage = (
        events.select("abi_id", F.inline("entry.inputs"))
        .groupBy(F.col("type").alias("declared_type"))
        .agg(
            F.count("*").alias("params"),
            F.count_if("indexed").alias("indexed_params"),
            F.count_distinct("abi_id").alias("documents"),
        )
    )
    return usage.select(
        "declared_type",
        mapped_type(F.col("declared_type")).alias("mapped_type"),
        "params",
        "indexed_params",
        "documents",
    )
