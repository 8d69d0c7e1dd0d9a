"""Catalogs of ABI events and functions, and event changes between ABI versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.jobs import job
from sealbook.operators.joins import skew_join
from sealbook.operators.ordered import OrderedGroups
from sealbook.plans.interfaces.documents import (
    event_signature,
    function_signature,
    parameters,
    read_documents,
    load_valid_entries,
)
from sealbook.scratch import materialize
from sealbook.store import Store


@job
def abi_event_catalog(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the events of all valid ABIs with their signatures, and quarantine invalid ABIs."""
    entry = F.col("entry")
    return load_valid_entries(Store(spark, store_dir), data_dir, "event").select(
        "abi_id",
        "entry_no",
        "contract",
        entry["name"].alias("event_name"),
        event_signature(entry).alias("signature"),
        F.size(parameters(entry)).alias("input_count"),
        F.size(F.filter(parameters(entry), lambda param: param["indexed"])).alias(
            "indexed_count"
        ),
    )


@job
def abi_function_catalog(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the functions of all valid ABIs with their outputs, and quarantine invalid ABIs."""
    entry = F.col("entry")
    inputs = parameters(entry)
    outputs = parameters(entry, "outputs")
    return load_valid_entries(Store(spark, store_dir), data_dir, "function").select(
        "abi_id",
        "entry_no",
        "contract",
        entry["name"].alias("function_name"),
        function_signature(entry).alias("signature"),
        F.array_join(inputs["name"], ",", "").alias("input_names"),
        F.array_join(outputs["name"], ",", "").alias("output_names"),
        F.array_join(outputs["type"], ",").alias("output_types"),
        F.coalesce(entry["stateMutability"], F.lit("")).alias("state_mutability"),
    )


def find_event_changes(documents: DataFrame) -> DataFrame:
    """Return the events in each ABI whose signatures differ from the contract's previous ABI.

    Each ABI's events are kept in a single array, so versions can be compared without
    shuffling one row per event.
    """
    events = F.transform(
        F.filter("entries", lambda entry: entry["type"] == "event"),
        lambda entry: F.struct(
            entry["name"].alias("name"), event_signature(entry).alias("text")
        ),
    )
    versions = materialize(
        documents.select(
            "abi_id", "contract", F.sort_array(F.array_distinct(events)).alias("new")
        )
    )
    version_links = (
        OrderedGroups.of(
            versions.select("contract", "abi_id"), ["contract"], ["abi_id"]
        )
        .with_earlier(latest={"previous_abi_id": F.col("abi_id")})
        .rows.drop("contract")
    )
    previous = versions.selectExpr("abi_id AS previous_abi_id", "new AS old")
    pairs = skew_join(
        skew_join(version_links, previous, ["previous_abi_id"]), versions, ["abi_id"]
    )

    def signatures_sql(column: str) -> str:
        return f"nullif(array_join(filter({column}, e -> e.name = event_name).text, ';'), '')"

    changed_names = (
        "array_distinct(concat(array_except(old, new), array_except(new, old)).name)"
    )
    return pairs.selectExpr("*", f"explode({changed_names}) AS event_name").selectExpr(
        "abi_id",
        "event_name",
        "contract",
        "previous_abi_id",
        """CASE WHEN NOT array_contains(old.name, event_name) THEN 'added'
                WHEN NOT array_contains(new.name, event_name) THEN 'removed'
                ELSE 'changed' END AS change_type""",
        f"{signatures_sql('old')} AS old_signatures",
        f"{signatures_sql('new')} AS new_signatures",
    )


@job
def abi_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the events that changed between contract versions and therefore need a new config."""
    return find_event_changes(read_documents(spark, data_dir))
