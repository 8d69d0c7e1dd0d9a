import random
import re

import numpy as np
import pytest
import xxhash

from sealbook.llm import bk_tree, simhash
from sealbook.llm.bk_tree import BKForest
from sealbook.llm.queries import near_duplicate_groups
from sealbook.llm.simhash import (
    block_masks,
    find_fingerprint_roots,
    find_near_duplicates,
)
from sealbook.operators.frames import from_records
from tests.comparing import collect_rows
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_edge_case_documents,
    records,
)


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def all_pairs_components(values, radius):
    return components(
        values,
        ((a, b) for a in values for b in values if hamming_distance(a, b) <= radius),
    )


def generate_fingerprint_clusters(seed, num_clusters, size, flip_counts):
    """Generate clusters of signed fingerprints by flipping a few bits of earlier members."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64) for _ in range(num_clusters)]
    while len(values) < size:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice(flip_counts))
        )
        values.append(rng.choice(values) ^ flip_mask)
    return sorted({value - 2**63 for value in values})


def expected_rows(rows):
    fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text in dict.fromkeys(rows)
    ]
    groups = all_pairs_components({value for _, value in fingerprints}, 4)

    def min_doc_id(value):
        ids = {doc_id for doc_id, other in fingerprints if other in groups[value]}
        return min(ids - {None}, default=None)

    return {
        (doc_id, f"{value:016x}", min_doc_id(value)) for doc_id, value in fingerprints
    }


@pytest.mark.parametrize("radius", [0, 4, 30, 63])
def test_bk_tree_radius_search_matches_brute_force(monkeypatch, radius):
    monkeypatch.setattr(bk_tree, "STEPS_AT_ONCE", 500)
    values = generate_fingerprint_clusters(radius, 10, 400, [1, 3, 5])
    members, queries = values[::2], values[::3]
    batches = BKForest.build(np.array(members), 0).search(np.array(queries), radius)
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (q, m)
        for q, query in enumerate(queries)
        for m, member in enumerate(members)
        if hamming_distance(query, member) <= radius
    ]


def test_bk_tree_children_have_distinct_distances_to_parent():
    values = generate_fingerprint_clusters(1, 5, 500, [2, 9])
    parents = BKForest.build(np.array(values), 0).parents
    edges = {
        (parent, hamming_distance(value, values[parent]))
        for value, parent in zip(values, parents)
    }
    assert len(edges) == len(values) and (parents < 0).sum() == 1


@pytest.mark.parametrize(
    ("size", "n_masks"), [(10**3, 5), (10**8, 15), (10**10, 35), (10**11, 70)]
)
def test_near_duplicates_share_a_blocking_key_at_every_corpus_size(size, n_masks):
    masks = block_masks(size, 4)
    rng = random.Random(size)
    assert len(masks) == n_masks
    for _ in range(2_000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not differing_bits & mask for mask in masks)


@pytest.mark.parametrize("broadcast", [True, False])
def test_oversized_shards_preserve_connected_components(
    spark, request, monkeypatch, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    monkeypatch.setattr(simhash, "FINGERPRINTS_PER_LANE", 4)
    monkeypatch.setattr(simhash, "FINGERPRINTS_PER_SHARD", 10)
    values = [*generate_fingerprint_clusters(2, 5, 300, [2, 4, 5]), *range(128)]
    df = from_records(
        spark, ({"fingerprint": value} for value in values), "fingerprint bigint"
    )
    groups = all_pairs_components(values, 4)
    expected = sorted(
        (value, min(group)) for value, group in groups.items() if value > min(group)
    )
    assert collect_rows(find_fingerprint_roots(df.union(df), 4)) == expected


def test_groups_match_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in records(sample_dir, "documents")]
    actual = collect_rows(near_duplicate_groups(spark, sample_dir))
    assert {row[:3] for row in actual} == expected_rows(rows) and len(actual) == len(
        rows
    )
    assert all(
        is_kept == (doc_id == component_id)
        for doc_id, _, component_id, is_kept in actual
    )


def test_edge_case_rows_match_brute_force(spark):
    actual = collect_rows(
        find_near_duplicates(make_edge_case_documents(spark)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert set(actual) == expected_rows(row[:2] for row in EDGE_CASE_DOCUMENTS)
    assert len(actual) == len(EDGE_CASE_DOCUMENTS) - 1 and (3, "0" * 16, 1) in actual


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
