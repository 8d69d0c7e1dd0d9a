"""A distributed index of live text digests, with one cuckoo filter per bucket.

Digests are hash-partitioned into buckets of bounded size. Each bucket stores its full digests,
their canonical documents, and a filter over the digests. A filter miss means the digest is new;
a hit is verified against the stored entries. On overflow, the filter is rebuilt from the stored
digests at twice the size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sealbook.llm.cuckoo import CuckooFilter
from sealbook.llm.tasks import iter_rows
from sealbook.operators.frames import empty
from sealbook.scratch import materialize_with_metric

# A task holds one bucket in memory at a time. The index adds buckets before they exceed this size.
DIGESTS_PER_BUCKET = 100_000

_ENTRY_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "group_size": pa.int64(),
        "keep_chars": pa.int64(),
        "keep_id": pa.int64(),
        "keep_hash": pa.int64(),
    }
)
# A stored row is either an entry or a bucket's serialized filter.
_STORED_SCHEMA = pa.schema(
    [*_ENTRY_SCHEMA, ("filter", pa.binary()), ("bucket", pa.int64())]
)


class Entry(NamedTuple):
    """A digest with its document count and the canonical document to keep."""

    digest: bytes
    group_size: int
    keep_chars: int
    keep_id: int | None
    keep_hash: int

    def merged(self, other: Entry | None) -> Entry:
        """Merge two duplicate groups, keeping the longest text and breaking ties by lowest id."""
        if other is None:
            return self
        canonical = min(self, other, key=Entry._rank)
        return canonical._replace(group_size=self.group_size + other.group_size)

    def _rank(self) -> tuple:
        return -self.keep_chars, self.keep_id is None, self.keep_id, self.keep_hash


class Bucket:
    """An index bucket held in memory by the task that updates it."""

    def __init__(
        self, entries: Iterable[Entry] = (), filter_bytes: bytes | None = None
    ):
        self.entries = list(entries)
        self.filter = (
            CuckooFilter(filter_bytes)
            if filter_bytes
            else CuckooFilter.holding(self._digests())
        )

    @classmethod
    def from_rows(cls, stored: pa.Table) -> Bucket:
        """Load a bucket from stored rows, building the filter if it is missing."""
        entries = stored.filter(stored["digest"].is_valid())
        return cls(
            _iter_entries(entries.to_batches()),
            *stored["filter"].drop_null().to_pylist(),
        )

    def to_rows(self, number: int) -> pa.Table:
        """Serialize the entries and filter as rows with the given bucket number."""
        records = [
            *(entry._asdict() for entry in self.entries),
            {"filter": bytes(self.filter)},
        ]
        return pa.Table.from_pylist(
            [record | {"bucket": number} for record in records], _STORED_SCHEMA
        )

    def insert(self, arrivals: Iterable[Entry]) -> None:
        """Upsert entries, adding new digests and merging duplicates into their groups."""
        hits: dict[bytes, Entry] = {}
        for entry in arrivals:
            if entry.digest in self.filter:
                hits[entry.digest] = entry.merged(hits.get(entry.digest))
            else:
                self._store(entry)
        if hits:
            self.entries = [
                entry.merged(hits.pop(entry.digest, None)) for entry in self.entries
            ]
        for false_positive in hits.values():
            self._store(false_positive)

    def delete(self, digests: Iterable[bytes]) -> None:
        """Delete digests, ignoring any that are not stored, including filter false positives."""
        hits = {digest for digest in digests if digest in self.filter}
        for digest in hits.intersection(self._digests()):
            self.filter.remove(digest)
        self.entries = [entry for entry in self.entries if entry.digest not in hits]

    def _store(self, entry: Entry) -> None:
        self.entries.append(entry)
        if not self.filter.add(entry.digest):
            self.filter = CuckooFilter.holding(self._digests(), 2 * self.filter.nests)

    def _digests(self) -> list[bytes]:
        return [entry.digest for entry in self.entries]


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index snapshot. Updates return a new snapshot and leave this one readable."""

    rows: DataFrame
    buckets: int
    size: int

    @classmethod
    def empty(cls, spark: SparkSession) -> DigestIndex:
        """Create an empty index with four buckets per shuffle partition."""
        buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
        return cls(empty(spark, from_arrow_schema(_STORED_SCHEMA)), buckets, 0)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        """Load an index written by `save`."""
        df = spark.read.parquet(path)
        buckets, size = df.agg(F.max("buckets"), F.count("group_size")).first()
        return cls(df.drop("buckets"), buckets, size) if size else cls.empty(spark)

    def save(self, path: str) -> None:
        """Write the index as Parquet to a new directory."""
        self.rows.withColumn("buckets", F.lit(self.buckets)).write.parquet(path)

    @property
    def entries(self) -> DataFrame:
        """One row per live digest, with the fields of `Entry`."""
        return self.rows.where("digest IS NOT NULL").select(*Entry._fields)

    def insert(self, doc_digests: DataFrame) -> DigestIndex:
        """Insert documents with columns `digest`, `n_chars`, `doc_id` and `text_hash`.

        Duplicates are pre-aggregated within each task, so even a huge group shuffles few rows.
        """
        new_entries = doc_digests.selectExpr(
            "digest",
            "1L AS group_size",
            "bigint(n_chars) AS keep_chars",
            "bigint(doc_id) AS keep_id",
            "text_hash AS keep_hash",
        ).mapInArrow(_merge_within_task, from_arrow_schema(_ENTRY_SCHEMA))
        return self._with_room_for(doc_digests.count())._changed(new_entries, _insert)

    def delete(self, digests: DataFrame) -> DigestIndex:
        """Delete each `digest` and its entire group, so it is treated as new if reinserted."""
        return self._changed(_distinct_digests(digests), _delete)

    def lookup(self, digests: DataFrame) -> DataFrame:
        """Return the entries for the given digests. Only filter hits are joined to the entries."""
        filters = (
            self.rows.where("digest IS NULL")
            .select("bucket", "filter")
            .groupBy("bucket")
        )
        probes = self._by_bucket(_distinct_digests(digests))
        hits = probes.cogroup(filters).applyInArrow(_probe, "digest binary")
        return self.entries.join(hits, "digest", "semi")

    def _with_room_for(self, n_new: int) -> DigestIndex:
        required_buckets = math.ceil((self.size + n_new) / DIGESTS_PER_BUCKET)
        if required_buckets <= self.buckets:
            return self
        buckets = max(required_buckets, 2 * self.buckets)
        entries = self.rows.where("digest IS NOT NULL")
        return DigestIndex(_with_bucket(entries, buckets), buckets, self.size)

    def _by_bucket(self, df: DataFrame) -> GroupedData:
        return _with_bucket(df, self.buckets).groupBy("bucket")

    def _changed(
        self, changes: DataFrame, update_fn: Callable[..., pa.Table]
    ) -> DigestIndex:
        cogrouped = self._by_bucket(changes).cogroup(self.rows.groupBy("bucket"))
        updated_df = cogrouped.applyInArrow(
            update_fn, from_arrow_schema(_STORED_SCHEMA)
        )
        updated_df, size = materialize_with_metric(updated_df, F.count("digest"))
        return DigestIndex(updated_df, self.buckets, size)


def _with_bucket(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))


def _distinct_digests(digests: DataFrame) -> DataFrame:
    return digests.select("digest").dropna().distinct()


def _iter_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[Entry]:
    return map(Entry._make, iter_rows(batch.select(Entry._fields) for batch in batches))


def _merge_within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entries in batched(_iter_entries(batches), DIGESTS_PER_BUCKET):
        bucket = Bucket()
        bucket.insert(entries)
        yield pa.record_batch(list(zip(*bucket.entries)), schema=_ENTRY_SCHEMA)


def _insert(key: tuple, arrivals: pa.Table, stored: pa.Table) -> pa.Table:
    bucket = Bucket.from_rows(stored)
    bucket.insert(_iter_entries(arrivals.to_batches()))
    return bucket.to_rows(key[0].as_py())


def _delete(key: tuple, unwanted: pa.Table, stored: pa.Table) -> pa.Table:
    bucket = Bucket.from_rows(stored)
    bucket.delete(unwanted["digest"].to_pylist())
    return bucket.to_rows(key[0].as_py())


def _probe(probes: pa.Table, filters: pa.Table) -> pa.Table:
    cuckoo_filter = Bucket((), *filters["filter"].to_pylist()).filter
    hits = [
        digest for digest in probes["digest"].to_pylist() if digest in cuckoo_filter
    ]
    return pa.table({"digest": pa.array(hits, pa.binary())})
