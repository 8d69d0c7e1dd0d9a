"""Exact Jaccard set similarity join that avoids comparing all pairs.

Uses prefix filtering (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near
duplicate detection", 2008). With each set's members sorted by ascending frequency, two similar
sets must have overlapping prefixes. Frequent members, such as those of a standard interface,
sort last and so generate no candidates.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealbook.operators.joins import skew_join
from sealbook.scratch import materialize

# A member in more prefixes than this is salted to spread its candidate pairs across tasks.
SETS_PER_LANE = 256


def find_similar_sets(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs `id_a < id_b` whose `jaccard` similarity is at least `threshold`.

    `sets` has a unique `id` and an array of distinct `members`.
    """
    sets = materialize(sets.select("id", "members"))
    pairs = _generate_candidate_pairs(
        materialize(_prefix_members(sets, threshold)), threshold
    )
    for side in "ab":
        members = sets.selectExpr(f"id AS id_{side}", f"members AS {side}")
        pairs = skew_join(pairs, members, [f"id_{side}"])
    sizes = pairs.selectExpr(
        "id_a",
        "id_b",
        "size(a) + size(b) AS both",
        "size(array_intersect(a, b)) AS shared",
    )
    similar_pairs = sizes.filter(
        f"shared * {threshold.denominator} >= (both - shared) * {threshold.numerator}"
    )
    return similar_pairs.selectExpr(
        "id_a", "id_b", "shared / (both - shared) AS jaccard"
    )


def _prefix_members(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix members. Any similar set must contain at least one of them.

    `remaining` is the suffix length, including the current member. It is an upper bound on the
    overlap of two sets if this is their first common member.
    """
    members = sets.selectExpr(
        "id", "size(members) AS size", "explode(members) AS member"
    )
    frequencies = (
        members.groupBy("member").agg(F.count("*").alias("uses")).filter("uses > 1")
    )
    ranked = skew_join(members, frequencies, ["member"]).selectExpr(
        "id",
        "size",
        "xxhash64(member) AS token",
        "row_number() OVER (PARTITION BY id ORDER BY uses DESC, member) AS remaining",
    )
    return ranked.filter(
        f"remaining * {threshold.denominator} >= size * {threshold.numerator}"
    )


def _generate_candidate_pairs(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs that share a prefix token and pass the positional and length filters."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    salt_counts = prefixes.groupBy("token").agg(
        F.ceil(F.count("*") / SETS_PER_LANE).alias("lanes")
    )
    prefixes = skew_join(prefixes, salt_counts, ["token"])
    smaller = prefixes.filter(
        f"remaining * {numerator + denominator} >= size * {2 * numerator}"
    ).selectExpr(
        "token",
        "pmod(xxhash64(id), lanes) AS lane",
        "struct(size, id, remaining) AS small",
    )
    larger = prefixes.selectExpr(
        "token",
        "explode(sequence(0L, lanes - 1)) AS lane",
        "struct(size, id, remaining) AS large",
    )
    candidates = smaller.join(larger, ["token", "lane"]).filter(
        f"""small < large AND small.id != large.id
            AND least(small.remaining, large.remaining) * {numerator + denominator}
                >= (small.size + large.size) * {numerator}"""
    )
    return candidates.selectExpr(
        "least(small.id, large.id) AS id_a", "greatest(small.id, large.id) AS id_b"
    ).distinct()
