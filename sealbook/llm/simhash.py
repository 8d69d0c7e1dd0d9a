"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

A single tree would prune poorly, because unrelated fingerprints all have a Hamming distance
near 32. Instead, the bits are split into blocks such that any two fingerprints within the
radius must match on some of them (Manku, Jain and Das Sarma, "Detecting near-duplicates for web
crawling", 2007). Fingerprints are sharded once per combination of blocks, and each is searched
only in its own shards' trees.

A shard skewed by near duplicates is salted into sub-partitions called lanes. Their trees are
broadcast to the few fingerprints left unconnected by the search within each lane, so no
connection is missed.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealbook.llm.bk_tree import BKForest
from sealbook.llm.columns import null_to_empty
from sealbook.llm.documents import (
    NARROW_ROW_BYTES,
    broadcast_if_small,
    compute_document_metrics,
    replicate_documents,
)
from sealbook.llm.tasks import apply_udf
from sealbook.operators.graphs import connected_components
from sealbook.operators.joins import skew_join
from sealbook.scratch import materialize, materialize_with_metric

FINGERPRINT_BITS = 64
SHINGLE_BATCH_SIZE = 1 << 15

# Require more matching blocks when unrelated fingerprints alone would exceed this tree size.
FINGERPRINTS_PER_TREE = 128
MAX_MASKS = 128

# A shard holds the trees for many block values. A hot value that exceeds one lane's capacity
# gets a dedicated shard.
FINGERPRINTS_PER_SHARD = 16_384
FINGERPRINTS_PER_LANE = 1_024

_BYTES_PER_NODE = 12
_SHARD_KEY = ["mask", "shard"]


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash fingerprint of a text column as a signed long.

    A bit is set if it is set in the XXH64 hash (seed 42) of over half the shingles. Words are
    split on ASCII whitespace, with A to Z lowercased. Text shorter than `shingle_words` forms
    a single shingle, and text with no words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return apply_udf(partial(_simhash, shingle_words), "bigint", text.cast("binary"))


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return `doc_id`, hex `fingerprint`, `component_id` and `kept` for each document.

    Documents are connected if their fingerprints differ in at most `radius` bits. The minimum
    id in each connected component (nulls last) is the `component_id`, and that document is
    kept. Null or empty text has fingerprint 0, and long text is not truncated. Rows with the
    same id and text are deduplicated. Other columns are ignored, and empty input returns an
    empty result.
    """
    hex_fingerprint = F.lpad(
        F.lower(F.hex("fingerprint")), FINGERPRINT_BITS // 4, "0"
    ).alias("fingerprint")
    return _assign_components(docs, shingle_words, radius).select(
        "doc_id", hex_fingerprint, "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return one row per document kept by `find_near_duplicates`, preserving all columns."""
    return replicate_documents(
        docs, _assign_components(docs, shingle_words, radius), F.col("kept")
    )


def find_fingerprint_roots(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Map each non-root `fingerprint` to its `root`, the minimum of its connected component.

    Fingerprints within `radius` bits are connected. They are deduplicated first, and each search
    returns a spanning forest of its matches, so duplicates never expand into all their pairs.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"the radius must lie between 0 and {FINGERPRINT_BITS - 1}")
    distinct = fingerprints.select("fingerprint").distinct()
    distinct, size = materialize_with_metric(distinct, F.count("*"))
    forests, n_skewed_nodes = materialize_with_metric(
        _build_forests(_in_lanes(distinct, size, radius)),
        F.expr("sum(IF(lanes > 1, size(members), 0))"),
    )
    roots = connected_components(
        _find_edges(forests.withColumn("queries", F.col("members")), radius)
    )
    if n_skewed_nodes:
        skewed_forests = forests.filter("lanes > 1")
        trees = broadcast_if_small(
            skewed_forests.drop("lanes"), n_skewed_nodes * _BYTES_PER_NODE
        )
        cross_lane_edges = _find_edges(
            _queries_outside_largest_component(skewed_forests, roots).join(
                trees, [*_SHARD_KEY, "lane"]
            ),
            radius,
        )
        roots = connected_components(roots.union(cross_lane_edges))
    return roots.toDF("fingerprint", "root")


def block_masks(size: int, radius: int) -> list[int]:
    """Return signed bitmasks such that fingerprints within the radius match under at least one."""
    n_matching = 1
    while (
        size
        > FINGERPRINTS_PER_TREE
        * 2 ** (FINGERPRINT_BITS * n_matching / (radius + n_matching))
        and math.comb(radius + n_matching + 1, radius) <= MAX_MASKS
    ):
        n_matching += 1
    n_blocks = radius + n_matching
    blocks = [
        sum(1 << bit for bit in range(start, FINGERPRINT_BITS, n_blocks))
        for start in range(n_blocks)
    ]
    masks = [sum(selected) for selected in combinations(blocks, n_matching)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _simhash(shingle_words: int, text: bytes | None) -> int:
    words = (text or b"").lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(width))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(42))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, FINGERPRINT_BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(words) - width + 1).view("<i8").item()


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    fingerprints, _ = compute_document_metrics(
        docs, fingerprint=simhash(null_to_empty("text"), shingle_words)
    )
    clustered = materialize(
        _with_root(fingerprints, find_fingerprint_roots(fingerprints, radius))
    )
    canonical_doc = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_hash")).alias(
        "first"
    )
    return skew_join(
        clustered, clustered.groupBy("root").agg(canonical_doc), ["root"]
    ).withColumns(
        {
            "component_id": F.col("first.doc_id"),
            "kept": F.expr("doc_id <=> first.doc_id AND text_hash = first.text_hash"),
        }
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = skew_join(df, roots.toDF("fingerprint", "root"), ["fingerprint"], "left")
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _in_lanes(fingerprints: DataFrame, size: int, radius: int) -> DataFrame:
    """Assign each distinct fingerprint a `shard`, `lane` and lane count (`lanes`) per mask."""
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_shards = max(n_partitions, math.ceil(size / FINGERPRINTS_PER_SHARD))
    masks = F.array(*(F.lit(mask).cast("long") for mask in block_masks(size, radius)))
    members = fingerprints.withColumn("mask", F.explode(masks))
    members = members.withColumn("value", F.expr("fingerprint & mask"))
    n_lanes = F.ceil(F.count("*") / FINGERPRINTS_PER_LANE).alias("lanes")
    hot_keys, n_hot_keys = materialize_with_metric(
        members.groupBy("mask", "value").agg(n_lanes).filter("lanes > 1"), F.count("*")
    )
    hot_keys = broadcast_if_small(hot_keys, n_hot_keys * NARROW_ROW_BYTES)
    return skew_join(members, hot_keys, ["mask", "value"], "left").selectExpr(
        "fingerprint",
        "mask",
        f"IF(lanes IS NULL, pmod(xxhash64(value), {n_shards}), value) AS shard",
        "coalesce(pmod(hash(fingerprint, mask), lanes), 0) AS lane",
        "coalesce(lanes, 1) AS lanes",
    )


def _queries_outside_largest_component(
    skewed_forests: DataFrame, roots: DataFrame
) -> DataFrame:
    """For each lane, batch its shard's fingerprints outside the largest component into `queries`.

    Any edge between two components has an endpoint outside the largest, so members of the
    largest component do not need to be queried again.
    """
    members = skewed_forests.select(
        *_SHARD_KEY, "lanes", F.explode("members").alias("fingerprint")
    )
    members = materialize(_with_root(members, roots))
    largest_components = (
        members.groupBy(*_SHARD_KEY, "root")
        .agg(F.count("*").alias("size"))
        .groupBy(*_SHARD_KEY)
        .agg(
            F.expr("max(struct(size, root)).root AS largest"),
            F.expr(
                f"(sum(size) - max(size)) div {FINGERPRINTS_PER_SHARD} + 1 AS blocks"
            ),
        )
    )
    return (
        skew_join(members, largest_components, _SHARD_KEY)
        .filter("root != largest")
        .groupBy(*_SHARD_KEY, "lanes", F.expr("pmod(hash(fingerprint), blocks)"))
        .agg(F.collect_list("fingerprint").alias("queries"))
        .selectExpr(*_SHARD_KEY, "explode(sequence(0L, lanes - 1)) AS lane", "queries")
        .repartition(*_SHARD_KEY, "lane")
    )


def _build_forests(members: DataFrame) -> DataFrame:
    """Build one BK-forest row per lane, with its sorted `members` and their parent indices."""

    @F.arrow_udf("array<int>")
    def compute_parents(masks: pa.Array, lane_members: pa.Array) -> pa.Array:
        forests = map(BKForest.build, map(_to_numpy, lane_members), masks.to_pylist())
        return pa.array(
            [forest.parents.astype(np.int32) for forest in forests],
            pa.list_(pa.int32()),
        )

    sorted_members = F.sort_array(F.collect_list("fingerprint")).alias("members")
    lanes = (
        members.repartition(*_SHARD_KEY, "lane")
        .groupBy(*_SHARD_KEY, "lane", "lanes")
        .agg(sorted_members)
    )
    return lanes.withColumn("parents", compute_parents("mask", "members"))


def _to_numpy(numbers: pa.ListScalar) -> np.ndarray:
    return numbers.values.to_numpy()


def _find_edges(searches: DataFrame, radius: int) -> DataFrame:
    searches = searches.select("mask", "members", "parents", "queries")
    return searches.mapInArrow(partial(_search, radius), "a bigint, b bigint")


def _search(radius: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for mask, *arrays in zip(*batch.columns):
            members, parents, queries = map(_to_numpy, arrays)
            matches = BKForest(members, parents, mask.as_py()).search(queries, radius)
            nodes, node_indices = np.unique(
                np.concatenate([queries, members]), return_inverse=True
            )
            pairs = (
                (node_indices[query], node_indices[len(queries) + member])
                for query, member in matches
            )
            roots = nodes[_find_component_roots(len(nodes), pairs)]
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )


def _find_component_roots(
    size: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Map each of `size` nodes to its component's minimum, using union-find on batches of edges."""
    roots = np.arange(size)
    for src, dst in pairs:
        while (roots_differ := roots[src] != roots[dst]).any():
            src = roots[src[roots_differ]]
            dst = roots[dst[roots_differ]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    return roots
