"""Mixing sources to target weights by systematic sampling, with built-in functions only.

Each document's expected copies are laid end to end within its source and shifted by one random
offset, and the document is emitted once for every integer that its stretch crosses. The
stretches are laid in order of size, so a source's words miss its target by less than its
longest document.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealbook.llm.columns import null_to_empty, word_count
from sealbook.llm.documents import (
    DOCUMENT_KEY,
    compute_document_metrics,
    replicate_documents,
)
from sealbook.operators.joins import skew_join
from sealbook.operators.ordered import OrderedGroups
from sealbook.scratch import materialize_with_metric

# Expected copies are summed as decimals, so the sums do not depend on the partitioning.
_COPIES_TYPE = "decimal(18, 12)"
_OFFSET_RESOLUTION = 10**12


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    most_copies: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Per document: `doc_id`, `size`, `source_size`, `target`, `taken`, `source` and `copies`.

    Sizes are in words. The sources share `budget` times the size of the corpus by their
    `weight` in `weights`. A target stops at `most_copies` times its source's size, and the
    excess is shared out again. `taken` is `size` times `copies`. One seed gives one result.

    A null source is a source of its own. One without a positive weight gets nothing, and one
    listed twice gets the sum. A null or empty text has size 0, and long ones are counted whole.
    Equal sizes are ordered by a seeded hash. Rows that agree in id and text are one document,
    of their least source. Other columns are ignored, and no rows give no rows.
    """
    return _sample_copy_counts(docs, weights, budget, most_copies, seed).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    most_copies: int = 1,
    seed: int = 0,
) -> DataFrame:
    """The mixed corpus: each document as often as `plan_mix` says, with all its columns."""
    sampled = _sample_copy_counts(docs, weights, budget, most_copies, seed)
    return replicate_documents(docs, sampled, F.col("copies"), mostly_stay=False)


def assign_round_robin_weights(docs: DataFrame, weights: list[float]) -> DataFrame:
    """Deal the weights out to the sources in turn, in code point order with null last."""
    sources = docs.select("source").distinct().withColumn("unnamed", F.isnull("source"))
    placed = (
        OrderedGroups.of(sources, [], ["unnamed", "source"]).with_place("place").rows
    )
    turn = (F.col("place") % len(weights)).cast("int")
    return placed.select(
        "source", F.lit(list(map(float, weights)))[turn].alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, most_copies: int
) -> DataFrame:
    """Each `source` and its `source_size`, with its `target`.

    Sharing out the excess again and again ends at one level of words per weight. Had the
    sources that fill up before a given one all stopped, the rest would reach some level; the
    true level is the highest of these.
    """
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    sources = skew_join(
        sizes, weights, ["source"], "left", nulls_match=True
    ).selectExpr(
        "source",
        "source_size",
        "coalesce(double(weight), 0) AS weight",
        f"source_size * {most_copies} AS ceiling",
    )
    sources, (all_words, all_weight) = materialize_with_metric(
        sources,
        F.expr("array(coalesce(sum(source_size), 0), coalesce(sum(weight), 0))"),
    )
    weighted = sources.filter("weight > 0").withColumn(
        "full_at", F.expr("ceiling / weight")
    )
    in_turn = OrderedGroups.of(weighted, [], ["full_at", "source"]).with_earlier(
        sums={"full_words": F.col("ceiling"), "full_weight": F.col("weight")}
    )
    words_left = budget * all_words - F.col("full_words")
    weight_left = F.greatest(all_weight - F.col("full_weight"), "weight")
    level = in_turn.rows.agg(F.max(words_left / weight_left)).first()[0] or 0.0
    target = F.least("ceiling", level * F.col("weight"))
    return sources.select("source", "source_size", target.alias("target"))


def _sample_copy_counts(
    docs: DataFrame, weights: DataFrame, budget: float, most_copies: int, seed: int
) -> DataFrame:
    if budget < 0 or most_copies < 1:
        raise ValueError("the budget cannot be negative, and one copy must be allowed")
    sized, _ = compute_document_metrics(
        docs, source=F.col("source"), size=word_count(null_to_empty("text"))
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = compute_source_targets(sizes, weights, budget, most_copies)
    expecting = skew_join(sized, targets, ["source"], nulls_match=True).withColumns(
        {
            "expected": F.expr("coalesce(try_divide(target, source_size), 0)").cast(
                _COPIES_TYPE
            ),
            "draw": F.xxhash64(F.lit(seed), *DOCUMENT_KEY),
        }
    )
    in_line = OrderedGroups.of(expecting, ["source"], ["size", "draw", *DOCUMENT_KEY])
    summed = in_line.with_earlier(sums={"earlier": F.col("expected")}).rows

    offset = (
        F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(_OFFSET_RESOLUTION))
        / _OFFSET_RESOLUTION
    )
    start = F.col("earlier") + offset.cast(_COPIES_TYPE)
    crossed = F.floor(start + F.col("expected")) - F.floor(start)
    return summed.withColumn("copies", crossed.cast("long"))
