"""Merkle trees of documents, with built-in functions only.

A document's root is the digest of its sections, a section's of its paragraphs, and a
paragraph's of its sentences. Equal roots mean equal texts, and where roots differ only the
branches that differ need opening.

A paragraph is a line. A section ends at a blank line, and also after one paragraph in eight,
chosen by its digest. So a text without blank lines has sections too, and an inserted paragraph
does not shift the later ones. A sentence also ends after 200 characters, so a text without
punctuation still has several leaves.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sealbook.llm.columns import let, null_to_empty

# A sentence, or a stretch of an overlong one. Nothing is skipped, so no two texts split alike.
_SENTENCE = r"(?!\z)[^.!?。！？]{0,200}+[.!?。！？]*+ ?"
# Hex digests below this one are an eighth of all.
_SECTION_BOUNDARY_THRESHOLD = "2"


def merkle_tree(text: Column) -> Column:
    """A text's tree: its `root` and `sections`. A null text has the tree of the empty one.

    A section has a `digest`, the number of its `first` paragraph, and its `paragraphs`; each of
    those has a `digest` and the digests of its `sentences`.
    """
    paragraphs = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"), _build_paragraph_node
    )
    return let(
        let(paragraphs, _build_section_nodes),
        lambda sections: F.struct(
            _hash_branch("document", sections["digest"]).alias("root"),
            sections.alias("sections"),
        ),
    )


def tree_similarity(ours: Column, theirs: Column) -> Column:
    """How alike two trees are: 1 for equal roots, else the Jaccard index of their leaves."""

    def shared_share(leaves: Column) -> Column:
        shared = F.size(F.array_intersect(leaves[0], leaves[1]))
        return shared / F.greatest(
            F.size(F.array_union(leaves[0], leaves[1])), F.lit(1)
        )

    by_leaves = let(F.array(_get_leaves(ours), _get_leaves(theirs)), shared_share)
    return F.when(ours["root"] == theirs["root"], 1.0).otherwise(by_leaves)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add each whole text's `tree` and, as `fingerprint`, its root.

    Null is the empty text. Every row gets its tree, repeated ones too. Columns of these two
    names are replaced, and the others stay as they are.
    """
    with_tree = docs.withColumn("tree", merkle_tree(null_to_empty("text")))
    return with_tree.withColumn("fingerprint", F.col("tree.root"))


def locate_edits(
    versions: DataFrame, old: str = "old_tree", new: str = "new_tree"
) -> DataFrame:
    """The paragraphs in which two trees of a row differ: `doc_id`, `change`, `paragraph`.

    A paragraph is `removed` from the old text or `added` in the new, and numbered from 0 in
    that text. Of repeated paragraphs the earliest are matched up. If only the order changed,
    the places that now hold another paragraph are `moved`. A null tree has no paragraphs, equal
    roots give no rows, repeated rows count once, and other columns are ignored.
    """
    pairs = (
        versions.select("doc_id", F.col(old).alias("old"), F.col(new).alias("new"))
        .filter("NOT old.root <=> new.root")
        .selectExpr("*", "xxhash64(old.root, '>', new.root) AS pair")
        .dropDuplicates(["doc_id", "pair"])
    )
    sides = pairs.selectExpr(
        "doc_id", "pair", "stack(2, 'removed', old, 'added', new) AS (change, tree)"
    )
    sections = sides.selectExpr("doc_id", "pair", "change", "inline(tree.sections)")
    paragraphs = (
        _find_unmatched_nodes(sections, "first")
        .selectExpr(
            "doc_id", "pair", "change", "first", "posexplode(paragraphs.digest)"
        )
        .selectExpr(
            "doc_id", "pair", "change", "first + pos AS paragraph", "col AS digest"
        )
    )
    edited = _find_unmatched_nodes(paragraphs, "paragraph").select(
        "doc_id", "change", "paragraph"
    )
    return edited.unionByName(_find_moved_paragraphs(pairs))


def _hash_leaf(sentence: Column) -> Column:
    return F.sha2(F.concat(F.lit("sentence:"), sentence), 256)


def _hash_branch(level: str, digests: Column) -> Column:
    return F.sha2(F.concat_ws("", F.lit(f"{level}:"), digests), 256)


def _build_paragraph_node(line: Column) -> Column:
    return let(
        F.transform(F.regexp_extract_all(line, F.lit(_SENTENCE), 0), _hash_leaf),
        lambda leaves: F.struct(
            _hash_branch("paragraph", leaves).alias("digest"), leaves.alias("sentences")
        ),
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    blank = _hash_branch("paragraph", F.lit(""))

    def ends_section(number: Column) -> Column:
        digest = paragraphs[number - 1]["digest"]
        return (
            (digest < _SECTION_BOUNDARY_THRESHOLD)
            | (digest == blank)
            | (number == F.size(paragraphs))
        )

    def section(first: Column, end: Column) -> Column:
        members = F.slice(paragraphs, first + 1, end - first)
        digest = _hash_branch("section", members["digest"])
        return F.struct(
            digest.alias("digest"), first.alias("first"), members.alias("paragraphs")
        )

    return let(
        F.filter(F.sequence(F.lit(1), F.size(paragraphs)), ends_section),
        lambda ends: F.transform(
            ends,
            lambda end, place: section(
                F.coalesce(F.get(ends, place - 1), F.lit(0)), end
            ),
        ),
    )


def _get_paragraphs(tree: Column) -> Column:
    return F.flatten(tree["sections"]["paragraphs"])


def _get_leaves(tree: Column) -> Column:
    """The digests of all sentences. Blank lines, which any two texts may share, have none."""
    return F.flatten(_get_paragraphs(tree)["sentences"])


def _find_unmatched_nodes(nodes: DataFrame, place: str) -> DataFrame:
    """The nodes that are left when equal digests of the two sides are paired off in order."""
    alike = ["doc_id", "pair", "digest"]
    turn = F.row_number().over(Window.partitionBy(*alike, "change").orderBy(place))
    sides = F.count("*").over(Window.partitionBy(*alike, "turn"))
    return nodes.withColumn("turn", turn).withColumn("sides", sides).filter("sides = 1")


def _find_moved_paragraphs(pairs: DataFrame) -> DataFrame:
    digests = (
        _get_paragraphs(F.col(side))["digest"].alias(side) for side in ("old", "new")
    )
    return (
        pairs.select("doc_id", *digests)
        .filter("sort_array(old) = sort_array(new)")
        .selectExpr("doc_id", "posexplode(zip_with(old, new, (a, b) -> a != b))")
        .filter("col")
        .selectExpr("doc_id", "'moved' AS change", "pos AS paragraph")
    )
