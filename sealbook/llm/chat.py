"""Format conversations with any chat template and compute spans for loss masking."""

from collections.abc import Collection, Iterable
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealbook.llm import chat_template
from sealbook.llm.chat_spans import Span, Template, render_with_spans
from sealbook.llm.chat_template import Turn
from sealbook.llm.columns import readable
from sealbook.llm.documents import NARROW_ROW_BYTES, broadcast_if_small
from sealbook.llm.tasks import apply_udf
from sealbook.operators.joins import skew_join
from sealbook.operators.ordered import OrderedGroups
from sealbook.scratch import materialize_with_metric

# In short-context mode, later parts are prefixed with the first two and the preceding two turns,
# so the template does not treat them as new conversations and roles still alternate.
CONTEXT_TURNS = 2

_TURN_ORDER = ["unnumbered", "turn", "role", "text"]
_FORMATTED_SCHEMA = (
    "formatted string, spans array<struct<role: string, start: int, end: int, text_start: int, "
    "text_end: int, loss: boolean>>, rewrites_history boolean"
)


def format_conversations(
    df: DataFrame,
    template: Template = chat_template.render,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 256,
    short_context: bool = False,
) -> DataFrame:
    """Format turns into `conv_id`, `part`, `whole`, `formatted`, `spans` and `rewrites_history`.

    `template` is any function from turns to text. Each turn has a span in `formatted`, whose
    `loss` flag indicates whether its text contributes to the loss. Conversations longer than
    `turns_per_part` are split into parts (`whole` is false) that concatenate in order to the full
    text. A single task renders each turn with its full history, which takes quadratic time. If
    the template rewrites history, the conversation is not split.

    Set `short_context` if the template needs only four turns of context per part: the first two
    and the preceding two. Parts are then rendered in parallel, as they always are for the default
    template, which needs no context. An error is raised if extra context changes a part, but this
    check is best-effort, and the parts will not concatenate correctly if history is rewritten.

    Null roles and texts become empty strings, and texts are never truncated. Rows are ordered by
    `turn` (nulls last), role and text; duplicates are separate turns. Rows with a null `conv_id`
    form one conversation. Other columns are ignored, and empty input produces empty output.
    """
    if turns_per_part < 2 * CONTEXT_TURNS or turns_per_part % 2:
        raise ValueError(
            f"a part takes an even number of turns, {2 * CONTEXT_TURNS} or more"
        )
    turns = df.select(
        "conv_id",
        F.isnull("turn").alias("unnumbered"),
        "turn",
        readable("role").alias("role"),
        readable("text").alias("text"),
    )
    turn_counts = turns.groupBy("conv_id").agg(F.count("*").alias("length"))
    long_convs, n_long = materialize_with_metric(
        turn_counts.filter(f"length > {turns_per_part}"), F.count("*")
    )
    long_convs = broadcast_if_small(long_convs, n_long * NARROW_ROW_BYTES)

    short_conv_turns = skew_join(
        turns, long_convs, ["conv_id"], "anti", nulls_match=True
    )
    parts = _collect_turns(short_conv_turns.selectExpr("*", "0L AS part"), whole=True)
    format_args = template, frozenset(loss_roles)
    if not n_long:
        return _format_parts(parts, *format_args)
    long_conv_turns = skew_join(turns, long_convs, ["conv_id"], nulls_match=True)
    if short_context or template is chat_template.render:
        long_conv_parts = _collect_turns(
            _assign_turns_to_parts(long_conv_turns, turns_per_part), whole=False
        )
        return _format_parts(parts.unionByName(long_conv_parts), *format_args)
    formatted_parts = apply_udf(
        partial(_format_and_split, *format_args, turns_per_part),
        f"array<struct<part bigint, whole boolean, {_FORMATTED_SCHEMA}>>",
        *map(F.col, ("turns.role", "turns.text")),
    )
    unsplit_convs = _collect_turns(
        long_conv_turns.selectExpr("*", "0L AS part"), whole=True
    )
    return _format_parts(parts, *format_args).unionByName(
        unsplit_convs.select("conv_id", F.inline_outer(formatted_parts))
    )


def _format_parts(
    parts: DataFrame, template: Template, loss_roles: Collection[str]
) -> DataFrame:
    formatted = apply_udf(
        partial(_format_part, template, loss_roles),
        _FORMATTED_SCHEMA,
        *map(F.col, ("part", "turns.role", "turns.text")),
    )
    parts = parts.select("conv_id", "part", "whole", formatted.alias("made"))
    return parts.select("conv_id", "part", "whole", "made.*")


def _assign_turns_to_parts(turns: DataFrame, per_part: int) -> DataFrame:
    """Explode each turn into its own `part` and every part that needs it as context."""
    indexed_turns = (
        OrderedGroups.of(turns, ["conv_id"], _TURN_ORDER).with_place("place").rows
    )
    own_part = F.expr(f"place div {per_part}")
    last_part = F.expr(f"(length - 1) div {per_part}")
    last_target_part = F.when(F.col("place") < CONTEXT_TURNS, last_part).otherwise(
        F.least(last_part, F.expr(f"(place + {CONTEXT_TURNS}) div {per_part}"))
    )
    return indexed_turns.withColumn(
        "part", F.explode(F.sequence(own_part, last_target_part))
    )


def _collect_turns(turns: DataFrame, whole: bool) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_ORDER))).alias("turns")
    return (
        turns.groupBy("conv_id", "part")
        .agg(sorted_turns)
        .withColumn("whole", F.lit(whole))
    )


def _format_part(
    template: Template,
    loss_roles: Collection[str],
    part: int,
    roles: list[str],
    texts: list[str],
) -> tuple:
    turns = list(map(Turn, roles, texts))
    output, spans, rewriting_turns = render_with_spans(template, turns)
    n_context = 2 * CONTEXT_TURNS if part else 0
    known_offsets = (
        offset for span in spans[n_context:] for offset in span if offset is not None
    )
    part_start = min(known_offsets, default=len(output)) if part else 0
    if part and not template([*turns[:CONTEXT_TURNS], *turns]).endswith(
        output[part_start:]
    ):
        raise ValueError(
            "the template depends on turns that a short context leaves out"
        )
    span_records = _build_span_records(
        zip(roles[n_context:], spans[n_context:]), part_start, loss_roles
    )
    return (
        output[part_start:],
        span_records,
        any(index >= n_context for index in rewriting_turns),
    )


def _format_and_split(
    template: Template,
    loss_roles: Collection[str],
    per_part: int,
    roles: list[str],
    texts: list[str],
) -> list[tuple]:
    output, spans, rewriting_turns = render_with_spans(
        template, list(map(Turn, roles, texts))
    )
    if rewriting_turns:
        return [
            (
                0,
                True,
                output,
                _build_span_records(zip(roles, spans), 0, loss_roles),
                True,
            )
        ]
    parts = []
    for part, role_spans in enumerate(batched(zip(roles, spans), per_part)):
        start = role_spans[0][1].start
        end = role_spans[-1][1].end
        parts.append(
            (
                part,
                False,
                output[start:end],
                _build_span_records(role_spans, start, loss_roles),
                False,
            )
        )
    return parts


def _build_span_records(
    role_spans: Iterable[tuple[str, Span]], part_start: int, loss_roles: Collection[str]
) -> list[tuple]:
    """Return each turn's role, span offsets relative to `part_start`, and loss flag."""
    return [
        (role, *(None if offset is None else offset - part_start for offset in span))
        + (role in loss_roles and span.text_start is not None,)
        for role, span in role_spans
    ]
