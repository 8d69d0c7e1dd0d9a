"""Detect near-duplicate ABIs, such as contract forks and upgrades."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.jobs import job
from sealbook.operators.similarity import find_similar_sets
from sealbook.plans.interfaces.documents import (
    event_signature,
    function_signature,
    read_documents,
)

NEAR_DUPLICATE_THRESHOLD = Fraction(4, 5)


def deduplicate_interfaces(documents: DataFrame) -> DataFrame:
    """Return each distinct, non-empty signature set as `members`, with its min `abi_id` as `id`."""

    def format_entry(entry: Column) -> Column:
        signature = F.when(entry["type"] == "event", event_signature(entry)).when(
            entry["type"] == "function", function_signature(entry)
        )
        return F.concat(entry["type"], F.lit(" "), signature)

    members = F.sort_array(
        F.array_distinct(F.array_compact(F.transform("entries", format_entry)))
    )
    non_empty_abis = documents.filter(
        "exists(entries, e -> e.type IN ('event', 'function'))"
    )
    return non_empty_abis.groupBy(members.alias("members")).agg(
        F.min("abi_id").alias("id")
    )


@job
def similar_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all ABI pairs whose events and functions have a Jaccard similarity of at least 0.8."""
    pairs = find_similar_sets(
        deduplicate_interfaces(read_documents(spark, data_dir)),
        NEAR_DUPLICATE_THRESHOLD,
    )
    return pairs.toDF("abi_id_a", "abi_id_b", "jaccard")
