"""A cuckoo filter over digests.

See Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo filter: practically better than Bloom",
2014. Each digest is stored as a 16-bit fingerprint in one of two buckets, which allows deletion.
"""

from __future__ import annotations

from array import array
from collections.abc import Collection

SLOTS_PER_BUCKET = 4
MIN_BUCKETS = 16
MAX_KICKS = 500

_EMPTY_SLOT = 0


class CuckooFilter:
    """An approximate set with no false negatives and a false positive rate of about 1 in 8,000."""

    def __init__(self, table: bytes):
        self._slots = array("H", table)
        self.nests = len(self._slots) // SLOTS_PER_BUCKET

    @classmethod
    def holding(
        cls, digests: Collection[bytes], n_buckets: int = MIN_BUCKETS
    ) -> CuckooFilter:
        """Build from distinct digests, doubling `n_buckets` (a power of two) until they fit."""
        while True:
            if n_buckets * SLOTS_PER_BUCKET >= len(digests):
                cuckoo_filter = cls(bytes(2 * SLOTS_PER_BUCKET * n_buckets))
                if all(map(cuckoo_filter.add, digests)):
                    return cuckoo_filter
            n_buckets *= 2

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, bucket = self._place(digest)
        return fingerprint in self._tags(bucket) or fingerprint in self._tags(
            self._other(bucket, fingerprint)
        )

    def add(self, digest: bytes) -> bool:
        """Insert a digest and return whether it succeeded.

        False means the filter overflowed and lost a fingerprint, so it must be rebuilt.
        """
        fingerprint, bucket = self._place(digest)
        if self._swap(bucket, _EMPTY_SLOT, fingerprint):
            return True
        for kick in range(MAX_KICKS):
            bucket = self._other(bucket, fingerprint)
            if self._swap(bucket, _EMPTY_SLOT, fingerprint):
                return True
            slot = bucket * SLOTS_PER_BUCKET + (fingerprint + kick) % SLOTS_PER_BUCKET
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
        return False

    def remove(self, digest: bytes) -> None:
        """Remove a digest. If it was never added, this may delete another member's fingerprint."""
        fingerprint, bucket = self._place(digest)
        if not (
            self._swap(bucket, fingerprint, _EMPTY_SLOT)
            or self._swap(self._other(bucket, fingerprint), fingerprint, _EMPTY_SLOT)
        ):
            raise KeyError(digest)

    def _place(self, digest: bytes) -> tuple[int, int]:
        return (
            int.from_bytes(digest[:2]) or 1,
            int.from_bytes(digest[2:10]) % self.nests,
        )

    def _other(self, bucket: int, fingerprint: int) -> int:
        """Return the alternate bucket. The mapping is its own inverse and needs no digest."""
        return (bucket ^ fingerprint * 0x5BD1E995 >> 8) % self.nests

    def _tags(self, bucket: int) -> array:
        return self._slots[bucket * SLOTS_PER_BUCKET : (bucket + 1) * SLOTS_PER_BUCKET]

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        fingerprints = self._tags(bucket)
        if old not in fingerprints:
            return False
        self._slots[bucket * SLOTS_PER_BUCKET + fingerprints.index(old)] = new
        return True
