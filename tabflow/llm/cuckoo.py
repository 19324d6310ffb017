"""A vectorized cuckoo filter (Fan et al., 2014) that operates on batches of 64-bit hashes."""

import numpy as np

from tabflow.segments import mix64

SLOTS_PER_BUCKET = 4
_EMPTY = 0
_MAX_EVICTION_ROUNDS = 500


class FilterFullError(Exception):
    """Raised when no slot is found for a fingerprint. The fingerprint is lost, so the filter must be rebuilt."""


class CuckooFilter:
    """Stores a 16-bit fingerprint of each hash in one of two buckets. The false positive rate is at most 1 in 8,000."""

    def __init__(self, buckets: np.ndarray):
        self._buckets = buckets

    @classmethod
    def of(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter containing the hashes, with a load factor of at most 50%."""
        num_buckets = 2 ** (2 * len(hashes) // SLOTS_PER_BUCKET).bit_length()
        while True:
            cuckoo_filter = cls(np.zeros((num_buckets, SLOTS_PER_BUCKET), "<u2"))
            try:
                cuckoo_filter.insert(hashes)
                return cuckoo_filter
            except FilterFullError:
                num_buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> "CuckooFilter":
        return cls(np.frombuffer(bytearray(data), "<u2").reshape(-1, SLOTS_PER_BUCKET))

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, bucket_ids = self._locate(hashes)
        candidates = np.hstack(
            [
                self._buckets[bucket_ids],
                self._buckets[self._alternate(fingerprints, bucket_ids)],
            ]
        )
        return (candidates == fingerprints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        """Insert the hashes, one per bucket per round. A full bucket evicts a fingerprint to its alternate bucket."""
        fingerprints, bucket_ids = self._locate(hashes)
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTION_ROUNDS):
            if not len(fingerprints):
                return
            buckets, indices = np.unique(bucket_ids, return_index=True)
            empty = self._buckets[buckets] == _EMPTY
            slots = np.where(
                empty.any(axis=1),
                empty.argmax(axis=1),
                rng.integers(SLOTS_PER_BUCKET, size=len(buckets)),
            )
            self._buckets[buckets, slots], fingerprints[indices] = (
                fingerprints[indices],
                self._buckets[buckets, slots],
            )
            pending = fingerprints != _EMPTY
            fingerprints, bucket_ids = fingerprints[pending], self._alternate(
                fingerprints[pending], bucket_ids[pending]
            )
        raise FilterFullError

    def delete(self, hashes: np.ndarray) -> None:
        """Remove one fingerprint per hash. Only previously inserted hashes may be deleted."""
        fingerprints, bucket_ids = self._locate(hashes)
        # Duplicate fingerprints contend for the same slot, so each round removes only one of them.
        for _ in range(2 * SLOTS_PER_BUCKET):
            matches = self._buckets[bucket_ids] == fingerprints[:, None]
            hits = np.flatnonzero(matches.any(axis=1))
            slots, indices = np.unique(
                bucket_ids[hits] * SLOTS_PER_BUCKET + matches[hits].argmax(axis=1),
                return_index=True,
            )
            self._buckets.flat[slots] = _EMPTY
            fingerprints = np.delete(fingerprints, hits[indices])
            bucket_ids = np.delete(bucket_ids, hits[indices])
            bucket_ids = self._alternate(fingerprints, bucket_ids)
        if len(fingerprints):
            raise KeyError(
                f"{len(fingerprints)} of the hashes to delete are not in the filter"
            )

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = mix64(hashes.view(np.uint64))
        return np.maximum(mixed >> 48, 1).astype(np.uint16), (
            mixed % len(self._buckets)
        ).astype(np.int64)

    def _alternate(self, fingerprints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (
            mix64(fingerprints.astype(np.uint64)) % len(self._buckets)
        ).astype(np.int64)
