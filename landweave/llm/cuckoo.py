"""A single cuckoo filter shard (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) with vectorized operations."""

import numpy as np

from landweave.llm.arrays import mix64
from landweave.session import register_pickle_by_value

register_pickle_by_value(__name__)

SLOTS_PER_BUCKET = 4
MAX_KICKS = 500
# Maximum load factor of a new filter, which leaves room for later insertions.
INITIAL_LOAD = 0.6


class CuckooFilter:
    """An approximate set of 64-bit hashes with a false-positive rate of about 1 in 10,000 and no false negatives.

    Each key is stored as a 16-bit fingerprint in one of two buckets. Either bucket can be derived from the
    other and the fingerprint, so fingerprints can be relocated and removed without knowing their keys.
    """

    def __init__(self, content: bytes):
        self.slots = np.frombuffer(content, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()

    @classmethod
    def holding(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter containing ``keys``, doubling its capacity until they all fit."""
        n_buckets = (
            1 << int(len(keys) / (SLOTS_PER_BUCKET * INITIAL_LOAD) + 1).bit_length()
        )
        while not (
            cuckoo_filter := cls(bytes(2 * SLOTS_PER_BUCKET * n_buckets))
        ).insert(keys):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the filter in the format accepted by the constructor."""
        return self.slots.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        fingerprints, buckets = self._address(keys)
        candidate_slots = np.hstack(
            [self.slots[buckets], self.slots[self._other(buckets, fingerprints)]]
        )
        return (candidate_slots == fingerprints[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys not already present. Return False if the filter overflowed, lost entries and must be rebuilt."""
        fingerprints, buckets = self._address(np.sort(keys))
        rng = np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            if not len(fingerprints):
                break
            selected = np.unique(buckets, return_index=True)[1]
            is_free = self.slots[buckets[selected]] == 0
            slot = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(SLOTS_PER_BUCKET, size=len(selected)),
            )
            self.slots[buckets[selected], slot], fingerprints[selected] = (
                fingerprints[selected],
                self.slots[buckets[selected], slot],
            )
            buckets[selected] = self._other(buckets[selected], fingerprints[selected])
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                buckets[fingerprints != 0],
            )
        return not len(fingerprints)

    def delete(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys. Colliding fingerprints occupy separate slots, so other keys are unaffected."""
        while len(keys):
            if not self.contains(keys).all():
                raise KeyError("Only members can be deleted from a cuckoo filter")
            fingerprints, buckets = self._address(keys)
            in_primary = (self.slots[buckets] == fingerprints[:, None]).any(axis=1)
            buckets = np.where(in_primary, buckets, self._other(buckets, fingerprints))
            slot_indices = buckets * SLOTS_PER_BUCKET + (
                self.slots[buckets] == fingerprints[:, None]
            ).argmax(axis=1)
            slot_indices, selected = np.unique(slot_indices, return_index=True)
            self.slots.flat[slot_indices] = 0
            keys = np.delete(keys, selected)

    def _address(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fingerprints = np.maximum(keys >> np.uint64(48), 1).astype(np.uint16)
        return fingerprints, keys.view(np.int64) & (len(self.slots) - 1)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (
            mix64(fingerprints.astype(np.uint64)).view(np.int64) & (len(self.slots) - 1)
        )
