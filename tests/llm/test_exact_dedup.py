import hashlib
import random

import pytest
from pyspark.sql import functions as F

from sealbook.llm import digest_index, exact_dedup
from sealbook.llm.cuckoo import MIN_BUCKETS, SLOTS_PER_BUCKET, CuckooFilter
from sealbook.llm.digest_index import Bucket, DigestIndex, Entry
from sealbook.llm.exact_dedup import (
    DigestCollisionError,
    digest_documents,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from sealbook.llm.queries import exact_duplicate_groups
from tests.comparing import assert_same_table, collect_rows
from tests.llm.building import (
    LONG_TEXT,
    documents,
    make_edge_case_documents,
    run_reference_sql,
)

DIGESTS = [hashlib.sha256(str(i).encode()).digest() for i in range(60_000)]


def entry(digest, doc_id=0):
    return Entry(digest, 1, 0, doc_id, 0)


def test_cuckoo_filter_supports_deletes_with_low_false_positive_rate():
    members = DIGESTS[:15_000]
    non_members = DIGESTS[15_000:]
    cuckoo_filter = CuckooFilter(bytes(CuckooFilter.holding(members)))
    assert len(members) / (cuckoo_filter.nests * SLOTS_PER_BUCKET) > 0.9
    assert (
        sum(digest in cuckoo_filter for digest in non_members)
        < len(non_members) / 2_000
    )
    for digest in members[::2]:
        cuckoo_filter.remove(digest)
    assert all(digest in cuckoo_filter for digest in members[1::2])
    assert sum(digest in cuckoo_filter for digest in members[::2]) < 5


def test_bucket_resizes_filter_and_matches_reference_counts():
    rng, bucket, counts = random.Random(0), Bucket(), {}
    for _ in range(20):
        inserts, deletes = rng.choices(DIGESTS[:3_000], k=400), rng.sample(
            DIGESTS[:3_000], 100
        )
        bucket.insert(map(entry, inserts))
        bucket.delete(deletes)
        for digest in inserts:
            counts[digest] = counts.get(digest, 0) + 1
        counts = {
            digest: count for digest, count in counts.items() if digest not in deletes
        }
        bucket = Bucket.from_rows(bucket.to_rows(0))
    assert sorted(entry[:2] for entry in bucket.entries) == sorted(counts.items())
    assert bucket.filter.nests > MIN_BUCKETS and all(
        digest in bucket.filter for digest in counts
    )


def test_false_positive_does_not_merge_or_delete_stored_entry():
    stored_digest = DIGESTS[0]
    colliding_digest = DIGESTS[0][:-1] + b"!"
    bucket = Bucket([entry(stored_digest)])
    assert colliding_digest in bucket.filter
    bucket.delete([colliding_digest])
    assert stored_digest in bucket.filter
    bucket.insert([entry(colliding_digest, 2), entry(colliding_digest, 1)])
    assert bucket.entries == [entry(stored_digest), Entry(colliding_digest, 2, 0, 1, 0)]


def test_index_supports_insert_delete_and_rebucketing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(digest_index, "DIGESTS_PER_BUCKET", 2)
    digests_df = digest_documents(documents(spark, [str(i % 50) for i in range(100)]))
    initial_index = DigestIndex.empty(spark).insert(digests_df.filter("doc_id < 50"))
    initial_index.delete(digests_df.filter("doc_id < 10")).save(str(tmp_path / "index"))
    index = DigestIndex.load(spark, str(tmp_path / "index"))
    assert collect_rows(index.lookup(digests_df), "keep_id") == [
        (doc_id,) for doc_id in range(10, 50)
    ]

    index = index.insert(digests_df.filter("doc_id >= 50"))
    assert index.buckets > initial_index.buckets and index.size == 50
    expected = [(doc_id, 2 if doc_id < 50 else 1) for doc_id in range(10, 60)]
    assert collect_rows(index.lookup(digests_df), "keep_id", "group_size") == expected


def test_duplicate_groups_match_reference_sql(spark, sample_dir):
    actual = exact_duplicate_groups(spark, sample_dir).toArrow()
    assert_same_table(actual, run_reference_sql(sample_dir, "exact_duplicate_groups"))


def test_assigns_duplicate_groups_to_edge_case_rows(spark):
    result_df = find_exact_duplicates(make_edge_case_documents(spark))
    assert collect_rows(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        (None, 4, 3, False),
        (-9, -9, 1, True),
        (1, 3, 3, False),
        (2, 3, 3, False),
        (3, 3, 3, True),
        (4, 4, 3, True),
        (5, 4, 3, False),
        (6, 6, 1, True),
        (7, 7, 1, True),
        (7, 7, 1, True),
        (2**63 - 1, 2**63 - 1, 1, True),
    ]


def test_dedup_handles_skewed_group_and_compares_long_texts_in_full(
    spark, no_broadcasts
):
    texts = [LONG_TEXT + "a", LONG_TEXT + "b", "h\u00a0ot", *["h ot"] * 3_000, "h o t"]
    deduplicated_df = drop_exact_duplicates(documents(spark, texts))
    assert collect_rows(deduplicated_df, "doc_id") == [(0,), (1,), (2,), (3_003,)]


def test_digest_collision_raises_error(spark, monkeypatch):
    def compute_weak_digest(content):
        return F.unhex(F.sha2(F.left(content, F.lit(1)), 256))

    monkeypatch.setattr(exact_dedup, "content_digest", compute_weak_digest)
    with pytest.raises(DigestCollisionError):
        find_exact_duplicates(documents(spark, ["ab", "ac"]))


def test_empty_input_returns_no_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
