"""Infer draft configs from the logs of events with no known ABI.

Each topic and data word of every log is classified by shape. A slot populated in nearly all of
an event's logs becomes a parameter, with the narrowest type compatible with nearly all of its
words. The drafts are then evaluated against the same logs using the actual decoder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealbook.decoding.configs import read_configs
from sealbook.decoding.logs import build_layouts_df
from sealbook.decoding.words import (
    DATA_OFFSET,
    TOPICS,
    VARIABLE_LENGTH_KINDS,
    WORD_BYTES,
    content_at,
    size_at,
    topic_word,
    with_layout_checks,
    with_words_and_fault,
    word_at,
    word_literal,
)
from sealbook.functions.hexadecimal import hex_to_bytes
from sealbook.jobs import job
from sealbook.operators.joins import skew_join
from sealbook.plans.audits.coverage import filter_unconfigured_logs
from sealbook.schemas import LOGS, LOG_KEY
from sealbook.scratch import materialize
from sealbook.sources.tables import read_table

EVENT_KEY = ["chain", "topic0"]

# Minimum fraction of logs or words that must match. The remainder may be malformed.
MIN_MATCH_RATIO = 0.95

# Compatible word shapes for each type, from narrowest to widest. `bytes32` accepts any word.
_SMALL_SHAPES = ["flag", "small", "text_offset", "bytes_offset"]
COMPATIBLE_SHAPES = {
    "string": ["text_offset"],
    "bytes": ["text_offset", "bytes_offset"],
    "bool": ["flag"],
    "uint32": _SMALL_SHAPES,
    "uint64": [*_SMALL_SHAPES, "large"],
    "int32": [*_SMALL_SHAPES, "small_negative"],
    "int64": [*_SMALL_SHAPES, "large", "small_negative", "large_negative"],
    "address": ["flag", "address"],
}


def _word_shape_sql(word: str) -> str:
    return f"""
        CASE WHEN {word} < {word_literal(2)} THEN 'flag'
             WHEN {word} < {word_literal(2**31)} THEN 'small'
             WHEN {word} < {word_literal(2**64)} THEN 'large'
             WHEN {word} >= {word_literal(2**128)} AND {word} < {word_literal(2**160)} THEN 'address'
             WHEN {word} >= {word_literal(-(2**31))} THEN 'small_negative'
             WHEN {word} >= {word_literal(-(2**63))} THEN 'large_negative'
             WHEN {word} IS NOT NULL THEN 'opaque' END"""


def classify_data_words(logs: DataFrame) -> DataFrame:
    """Return one row per topic and data word, with its `offset`, `shape` and pointer `target`."""
    data = F.coalesce(hex_to_bytes(F.col("data")), F.lit(b""))
    topics = f"array({', '.join(map(topic_word, TOPICS))})"
    is_forward_pointer = (
        f"offset >= {DATA_OFFSET} AND start > offset AND start % {WORD_BYTES} = 0"
    )
    content = f"IF({is_forward_pointer}, {content_at('start')}, NULL)"
    return (
        logs.withColumn("words", F.concat(F.lit(bytes(DATA_OFFSET)), data))
        .selectExpr(*EVENT_KEY, "words", f"{topics} AS topics")
        .selectExpr(
            "*",
            f"explode(sequence(0, length(words) - {WORD_BYTES}, {WORD_BYTES})) AS offset",
        )
        .selectExpr(
            "*",
            f"IF(offset < {DATA_OFFSET}, topics[offset div {WORD_BYTES}], {word_at('offset')}) AS word",
            f"{DATA_OFFSET} + {size_at('offset')} AS start",
        )
        .selectExpr("*", f"is_valid_utf8(string({content})) AS is_text")
        .selectExpr(
            *EVENT_KEY,
            "offset",
            f"""CASE WHEN is_text THEN 'text_offset' WHEN NOT is_text THEN 'bytes_offset'
                     ELSE {_word_shape_sql("word")} END AS shape""",
            "IF(is_text IS NULL, NULL, start) AS target",
        )
    )


def infer_parameters(logs: DataFrame) -> DataFrame:
    """Infer each event's `parameters` in the format the decoder expects."""
    candidate_types = (
        F.when(
            F.count_if(F.col("shape").isin(shapes))
            >= MIN_MATCH_RATIO * F.count("shape"),
            kind,
        )
        for kind, shapes in COMPATIBLE_SHAPES.items()
    )
    slots = (
        classify_data_words(logs)
        .groupBy(*EVENT_KEY, "offset")
        .agg(
            F.count("*").alias("logs"),
            F.count("shape").alias("filled"),
            F.coalesce(*candidate_types, F.lit("bytes32")).alias("kind"),
            (F.rint(F.avg("target") / WORD_BYTES) * WORD_BYTES).alias("target"),
        )
    )
    # The number of slots collected per event is bounded by the word count of its longest log.
    events = slots.groupBy(*EVENT_KEY).agg(
        F.max("logs").alias("logs"),
        F.min(
            F.when(F.col("kind").isin(*VARIABLE_LENGTH_KINDS), F.col("target"))
        ).alias("first_content"),
        F.expr(
            f"collect_list(struct(offset, kind, filled, {WORD_BYTES} AS size)) AS slots"
        ),
    )
    # Words from `first_content` onward hold the payloads of variable-length parameters.
    parameters = f"""filter(sort_array(slots), one -> one.filled >= {MIN_MATCH_RATIO} * logs
                         AND (first_content IS NULL OR one.offset < first_content))"""
    return events.selectExpr(*EVENT_KEY, f"{parameters} AS parameters")


def infer_configs(logs: DataFrame) -> DataFrame:
    """Infer one `event_configs` row per event, with its `logs` count and `decoded_share`."""
    logs = logs.filter("topic0 IS NOT NULL").select(*LOG_KEY, "topic0", *TOPICS, "data")
    logs = materialize(logs.dropDuplicates(LOG_KEY))
    modifier = f"IF(one.offset < {DATA_OFFSET}, 'indexed ', '')"
    declarations = f"transform(parameters, (one, place) -> concat({modifier}, one.kind, ' arg', place))"
    name = "concat('Unknown_', chain, '_', substr(md5(topic0), 1, 12))"
    return (
        with_words_and_fault(
            skew_join(logs, with_layout_checks(infer_parameters(logs)), EVENT_KEY)
        )
        .groupBy(*EVENT_KEY, "parameters")
        .agg(
            F.count("*").alias("logs"),
            F.expr("avg(int(fault IS NULL)) AS decoded_share"),
        )
        .selectExpr(
            f"{name} AS event_name",
            *EVENT_KEY,
            f"concat({name}, '(', array_join({declarations}, ', '), ')') AS signature",
            "0L AS start_block",
            "logs",
            "decoded_share",
        )
    )


@job
def infer_event_layouts(
    spark: SparkSession, data_dir: str, feed: str = LOGS
) -> DataFrame:
    """Draft a config for each unconfigured event by inferring its parameter types from its logs.

    `feed` is the name of the source log table: `raw_logs` or `app_logs`.
    """
    layouts = build_layouts_df(spark, read_configs(spark, data_dir))
    return infer_configs(
        filter_unconfigured_logs(read_table(spark, data_dir, feed), layouts)
    )
