"""Read, parse and validate ABI documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.schemas import INTERFACES
from sealbook.scratch import materialize_with_metric
from sealbook.sources.tables import read_table
from sealbook.store import Store

_PARAMETERS_SCHEMA = "array<struct<name: string, type: string, indexed: boolean>>"
_ENTRIES_SCHEMA = (
    "array<struct<type: string, name: string, stateMutability: string, "
    f"inputs: {_PARAMETERS_SCHEMA}, outputs: {_PARAMETERS_SCHEMA}>>"
)

# A parameter list parses as null if it is missing or is not an array of objects. To distinguish
# the two cases, only documents with such a null are re-parsed, with their lists as strings.
_RAW_PARAMETERS_SQL = "from_json(abi, 'array<struct<inputs: string, outputs: string>>')"
_MISSING_INPUTS_SQL = "e.type IN ('event', 'function') AND e.inputs IS NULL"
_MISSING_OUTPUTS_SQL = "e.type = 'function' AND e.outputs IS NULL"

_VALIDATION_ERROR_SQL = f"""
    CASE WHEN abi IS NULL THEN 'no_document'
         WHEN entries IS NULL THEN 'not_a_json_array_of_objects'
         WHEN exists(entries, e -> e.type IS NULL) THEN 'entry_without_type'
         WHEN exists(entries, e -> e.type IN ('event', 'function') AND e.name IS NULL)
              THEN 'entry_without_name'
         WHEN exists(entries, e ->
                  (e.type IN ('event', 'function') AND exists(e.inputs, p -> p.type IS NULL))
                  OR (e.type = 'function' AND exists(e.outputs, p -> p.type IS NULL)))
              THEN 'parameter_without_type'
         WHEN NOT exists(entries, e -> {_MISSING_INPUTS_SQL} OR {_MISSING_OUTPUTS_SQL}) THEN NULL
         WHEN array_contains(zip_with(entries, {_RAW_PARAMETERS_SQL}, (e, text) ->
                  {_MISSING_INPUTS_SQL} AND text.inputs IS NOT NULL
                  OR {_MISSING_OUTPUTS_SQL} AND text.outputs IS NOT NULL), true)
              THEN 'parameter_without_type'
    END
"""


def parse_documents(interfaces: DataFrame) -> DataFrame:
    """Add the parsed `entries` and a `fault` column with the validation error (null if valid)."""
    # Spark would accept a single object or trailing garbage as an array. Wrap the document in a
    # list with its hash as a sentinel, which comes second only if the document is exactly one array.
    sentinel = F.xxhash64("abi").cast("string")
    wrapped = F.concat(F.lit("["), "abi", F.lit(',[{"type":"'), sentinel, F.lit('"}]]'))
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    # Use a generator so each document is parsed only once, regardless of downstream filters.
    parsed = F.explode(
        F.array(F.from_json(wrapped, f"array<{_ENTRIES_SCHEMA}>", strict_options))
    )
    has_sentinel = F.expr("get(get(parsed, 1), 0).type") == sentinel
    return (
        interfaces.withColumn("parsed", parsed)
        .withColumn(
            "entries", F.explode(F.array(F.when(has_sentinel, F.get("parsed", 0))))
        )
        .withColumn("fault", F.expr(_VALIDATION_ERROR_SQL))
        .drop("parsed")
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `abi_id`, `contract` and `entries` of each valid document in `data_dir`."""
    documents = parse_documents(read_table(spark, data_dir, INTERFACES))
    return documents.filter("fault IS NULL").select("abi_id", "contract", "entries")


def explode_entries(documents: DataFrame, entry_type: str) -> DataFrame:
    """Return one row per `entry` of the given type, with its index in `entries` as `entry_no`."""
    entries = documents.selectExpr(
        "abi_id", "contract", "posexplode(entries) AS (entry_no, entry)"
    )
    return entries.filter(F.col("entry.type") == entry_type)


def load_valid_entries(store: Store, data_dir: str, entry_type: str) -> DataFrame:
    """Quarantine invalid documents and apply `explode_entries` to the valid ones.

    Parsing dominates the cost, so both steps share one pass that materializes only what they need.
    """
    documents, invalid_count = materialize_with_metric(
        parse_documents(read_table(store.spark, data_dir, INTERFACES)).selectExpr(
            "abi_id",
            "contract",
            "IF(fault IS NULL, NULL, abi) AS abi",
            "fault",
            f"transform(entries, entry -> IF(entry.type = '{entry_type}', entry, NULL)) AS entries",
        ),
        F.count("fault"),
    )
    if invalid_count:
        rejected = (
            documents.filter("fault IS NOT NULL").drop("entries").hint("rebalance")
        )
        store.quarantine("interfaces").upsert(rejected, ["abi_id"])
    return explode_entries(documents.filter("fault IS NULL"), entry_type)


def parameters(entry: Column, field: str = "inputs") -> Column:
    """Return an entry's `inputs` or `outputs`, or an empty array if they are missing."""
    return F.coalesce(entry[field], F.array())


def event_signature(entry: Column) -> Column:
    """Build the signature used in event configs, e.g. `Paid(indexed address who, uint8)`."""

    def format_param(param: Column) -> Column:
        modifier = F.when(param["indexed"], "indexed")
        return F.trim(F.concat_ws(" ", modifier, param["type"], param["name"]))

    return _format_signature(
        entry, F.array_join(F.transform(parameters(entry), format_param), ", ")
    )


def function_signature(entry: Column) -> Column:
    """Build a function signature, e.g. `pay(address,uint256)`."""
    return _format_signature(entry, F.array_join(parameters(entry)["type"], ","))


def _format_signature(entry: Column, formatted_params: Column) -> Column:
    return F.concat(entry["name"], F.lit("("), formatted_params, F.lit(")"))
