"""Minimal perfect hashing using the hash-and-displace algorithm (Belazzougui et al., ESA 2009).

Maps ``n`` distinct keys to the slots ``0 .. n - 1``. A first hash assigns each key to a small bucket, whose *pilot*
determines the slots of its keys: it is the seed of a second hash or, if negative, the bitwise complement of the slot.

Keys are the rows of a two-column array of unsigned 64-bit integers.
"""

from itertools import count

import numpy as np

from tiffin.llm.batches import lengths_to_offsets

PILOT_TYPE = np.dtype("<i4")

_KEYS_PER_BUCKET = 2
_BUCKET_SEED, _FINGERPRINT_SEED = -1, -2

# SplitMix64 constants: the increment and the (shift, multiplier) pairs.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


def bucket_count(key_count: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``key_count`` keys."""
    return key_count // _KEYS_PER_BUCKET + 1


def compute_buckets(keys: np.ndarray, key_count: int) -> np.ndarray:
    """Return the bucket index of each key."""
    return _hash_to_range(keys, _BUCKET_SEED, bucket_count(key_count))


def compute_slots(keys: np.ndarray, pilots: np.ndarray, key_count: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. An unknown key collides with the slot of a known key."""
    return np.where(pilots < 0, ~pilots, _hash_to_range(keys, pilots, key_count))


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return an independent hash of each key, which is stored in its slot to detect unknown keys."""
    return _hash(keys, _FINGERPRINT_SEED)


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find a pilot for every bucket, largest buckets first. Each seed is tried on all buckets of a size at once."""
    if len(np.unique(keys, axis=0)) < len(keys):
        raise ValueError("keys must differ")
    buckets = compute_buckets(keys, len(keys))
    sizes = np.bincount(buckets, minlength=bucket_count(len(keys)))
    keys_by_bucket = keys[np.argsort(buckets)]
    starts = lengths_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT_TYPE)
    occupied = np.zeros(len(keys), bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        seeds = count()
        while len(pending):
            seed = next(seeds)
            slots = _hash_to_range(
                keys_by_bucket[starts[pending, None] + np.arange(size)], seed, len(keys)
            )
            _, inverse, slot_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            collision_free = (~occupied[slots] & (slot_counts[inverse] == 1)).all(
                axis=1
            )
            pilots[pending[collision_free]], occupied[slots[collision_free]] = (
                seed,
                True,
            )
            pending = pending[~collision_free]
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots


def _hash_to_range(keys: np.ndarray, seeds: np.ndarray | int, limit: int) -> np.ndarray:
    return (_hash(keys, seeds) % np.uint64(limit)).astype(np.int64)


def _hash(keys: np.ndarray, seeds: np.ndarray | int) -> np.ndarray:
    state = np.atleast_1d(seeds).astype(np.uint64) * _INCREMENT
    for word in (keys[..., 0], keys[..., 1]):
        state = state + word
        for shift, multiplier in _MIXING_STEPS:
            state = (state ^ (state >> np.uint64(shift))) * np.uint64(multiplier)
    return state
