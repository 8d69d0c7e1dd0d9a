"""Validate logs against their layouts and decode parameters from 32-byte words.

A log's three topics and its data are concatenated into one binary column, `words`. A layout
lists the `parameters`, each with its `kind` and byte `offset` in that column. Validation takes
the layout as data, so the query plan does not grow with the number of events. Decoding is a
separate step, so a job decodes only the parameters it uses.

Expressions are built as SQL strings, which are far cheaper to pass to Spark than Column trees.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealbook.functions.hexadecimal import hex_to_bytes

WORD_BYTES = 32
TOPICS = ["topic1", "topic2", "topic3"]
DATA_OFFSET = WORD_BYTES * len(TOPICS)
MAX_LOG_BYTES = 2**29

# Inclusive (min, max) range of each integer kind.
INTEGER_RANGES = {
    "uint32": (0, 2**32 - 1),
    "uint64": (0, 2**64 - 1),
    "int32": (-(2**31), 2**31 - 1),
    "int64": (-(2**63), 2**63 - 1),
}
VARIABLE_LENGTH_KINDS = ("bytes", "string")
# `list` is a length-prefixed array; `nested` covers all other dynamic arrays and tuples.
COMPOSITE_KINDS = ("list", "nested")
KINDS = (
    *INTEGER_RANGES,
    "address",
    "bool",
    "fixed",
    *VARIABLE_LENGTH_KINDS,
    *COMPOSITE_KINDS,
)


def word_literal(number: int) -> str:
    """Build a big-endian two's complement word literal. Words compare as unsigned bytes."""
    return f"X'{number.to_bytes(WORD_BYTES, 'big', signed=True).hex()}'"


def word_at(offset: int | str, last_bytes: int = WORD_BYTES) -> str:
    """Build SQL to extract the word at `offset`, or only its trailing `last_bytes` bytes."""
    return f"substr(words, {offset} + {WORD_BYTES - last_bytes + 1}, {last_bytes})"


def topic_word(topic: str) -> str:
    """Build SQL to convert a topic to a word; null unless it is `0x` plus 64 hex digits."""
    has_valid_format = (
        f"octet_length({topic}) = {2 + 2 * WORD_BYTES} AND startswith({topic}, '0x')"
    )
    return f"IF({has_valid_format}, unhex(string(substr(binary({topic}), 3))), NULL)"


def size_at(offset: int | str) -> str:
    """Build SQL to read a word as an offset or length; null if at least `MAX_LOG_BYTES`."""
    number = f"int(conv(hex({word_at(offset, 4)}), 16, 10))"
    return f"IF({word_at(offset)} < {word_literal(MAX_LOG_BYTES)}, {number}, NULL)"


def dynamic_starts_at(offsets: str) -> str:
    """Build SQL to resolve an array of head offsets to the start of each dynamic value."""
    return f"transform({offsets}, head -> {DATA_OFFSET} + {size_at('head')})"


def content_at(start: str) -> str:
    """Build SQL to extract the length-prefixed bytes at `start`; null if out of bounds."""
    in_bounds = f"{start} + {WORD_BYTES} + {size_at(start)} <= length(words)"
    return f"IF({in_bounds}, substr(words, {start} + {WORD_BYTES + 1}, {size_at(start)}), NULL)"


def decode_value_sql(
    kind: str, offset: int | str, size: int | str, head_offsets: str
) -> str:
    """Build SQL to decode a parameter from a well-formed log as a string."""
    if kind in INTEGER_RANGES:
        return f"conv(hex({word_at(offset, 8)}), 16, {-10 if kind.startswith('int') else 10})"
    if kind == "bool":
        return f"string({word_at(offset)} != {word_literal(0)})"
    start = f"{DATA_OFFSET} + {size_at(offset)}"
    if kind in VARIABLE_LENGTH_KINDS:
        content = f"substr(words, {start} + {WORD_BYTES + 1}, {size_at(start)})"
    elif kind in COMPOSITE_KINDS:
        next_start = f"array_min(filter({dynamic_starts_at(head_offsets)}, other -> other > {start}))"
        content = f"substr(words, {start} + 1, coalesce({next_start}, length(words)) - ({start}))"
    elif kind == "address":
        content = word_at(offset, 20)
    else:
        content = f"substr(words, {offset} + 1, {size})"
    return (
        f"string({content})"
        if kind == "string"
        else f"concat('0x', lower(hex({content})))"
    )


def decode_parameter_sql(parameter: str) -> str:
    """Apply `decode_value_sql` to a parameter whose layout is given by a struct in the row."""
    layout_fields = [f"{parameter}.{field}" for field in ("offset", "size", "peers")]
    cases = (
        f"WHEN '{kind}' THEN {decode_value_sql(kind, *layout_fields)}" for kind in KINDS
    )
    return f"CASE {parameter}.kind {' '.join(cases)} END"


def with_layout_checks(layouts_df: DataFrame) -> DataFrame:
    """Add the `checks` struct used by `with_words_and_fault`, derived from `parameters`."""
    # Negative numbers sort last as unsigned words, so overflowing values form a single range.
    overflow_ranges = ", ".join(
        f"'{kind}', struct({word_literal(max_value + 1)} AS first, {word_literal(min_value - 1)} AS last)"
        for kind, (min_value, max_value) in INTEGER_RANGES.items()
    )
    return layouts_df.selectExpr(
        "*",
        f"""struct(
            size(filter(parameters, p -> p.offset < {DATA_OFFSET})) AS topics,
            array_max(transform(parameters, p -> p.offset + greatest(p.size, {WORD_BYTES})))
                AS least_length,
            filter(parameters, p -> p.kind = 'list').offset AS lists,
            filter(parameters, p -> p.kind = 'nested').offset AS nested,
            filter(parameters, p -> p.kind = 'string').offset AS strings,
            filter(parameters, p -> p.kind = 'bytes').offset AS blobs,
            transform(filter(parameters, p -> p.kind IN {tuple(INTEGER_RANGES)}),
                      p -> struct(p.offset AS offset, map({overflow_ranges})[p.kind] AS unfit)) AS integers
        ) AS checks""",
    )


def with_words_and_fault(logs_df: DataFrame) -> DataFrame:
    """Add `words` and `fault` columns to logs that have their layout's `checks` column.

    `fault` is null for a well-formed log. Otherwise it is the error code of the first
    validation check that fails for any parameter.
    """
    topics_sql = ", ".join(
        f"IF(checks.topics > {index}, {topic_word(topic)}, {word_literal(0)})"
        for index, topic in enumerate(TOPICS)
    )

    def concat_values(offsets: str) -> str:
        """Build SQL to concatenate dynamic values as a string; null if any is out of bounds."""
        concat_sql = f"concat(so_far, ' ', string({content_at('start')}))"
        return f"aggregate({dynamic_starts_at(offsets)}, '', (so_far, start) -> {concat_sql})"

    def any_out_of_bounds(offsets: str, extra_words: str) -> str:
        in_bounds = f"start + {WORD_BYTES}L * (1 + {extra_words}) <= length(words)"
        return (
            f"exists({dynamic_starts_at(offsets)}, start -> ({in_bounds}) IS NOT TRUE)"
        )

    overflows = f"{word_at('n.offset')} >= n.unfit.first AND {word_at('n.offset')} <= n.unfit.last"
    fault_sql = f"""
        CASE WHEN words IS NULL THEN IF(concat({topics_sql}) IS NULL, 'bad_topic', 'bad_hex')
             WHEN length(words) < checks.least_length OR is_text IS NULL
                  OR {concat_values("checks.blobs")} IS NULL
                  OR {any_out_of_bounds("checks.lists", size_at("start"))}
                  OR {any_out_of_bounds("checks.nested", "0")} THEN 'short_data'
             WHEN exists(checks.integers, n -> {overflows}) THEN 'overflow'
             WHEN NOT is_text THEN 'bad_text' END"""
    return (
        logs_df.withColumn(
            "words",
            F.concat(F.expr(f"concat({topics_sql})"), hex_to_bytes(F.col("data"))),
        )
        .selectExpr("*", f"is_valid_utf8({concat_values('checks.strings')}) AS is_text")
        # The generator blocks predicate pushdown, so later filters don't recompute these columns.
        .selectExpr(
            "*", f"explode(array(struct(words, {fault_sql} AS fault))) AS checked"
        )
        .selectExpr(
            *(name for name in logs_df.columns if name != "checks"), "checked.*"
        )
    )
