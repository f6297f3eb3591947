"""A minimal perfect hash function over 64-bit fingerprints, using hash-and-displace.

Keys are hashed into buckets of two on average. Each bucket has a pilot value that maps its keys to
collision-free slots (Belazzougui, Botelho and Dietzfelbinger, 2009). ``n`` keys fill ``n`` slots,
and a lookup reads one pilot.
"""

import numpy as np

PILOT_TYPE = np.dtype("<i4")


def _seeded_hash(keys: np.ndarray, seeds: np.ndarray, modulus: int) -> np.ndarray:
    """Hash each key and seed into ``[0, modulus)`` with SplitMix64."""
    mixed = keys.view(np.uint64) + seeds.astype(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> 31)) % np.uint64(modulus)).astype(np.int64)


def pilot_count(num_keys: int) -> int:
    return (num_keys + 1) // 2


def compute_buckets(keys: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each key's bucket (its pilot index) in a hash function over ``num_keys`` keys."""
    return _seeded_hash(keys, np.zeros(1), pilot_count(num_keys))


def compute_slots(keys: np.ndarray, pilots: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each key's slot, given its pilot. A negative pilot encodes the slot directly."""
    return np.where(pilots < 0, ~pilots, _seeded_hash(keys, pilots, num_keys))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that map distinct keys to unique slots, placing the largest buckets first."""
    num_keys = len(keys)
    if len(np.unique(keys)) < num_keys:
        raise ValueError("a perfect hash function needs distinct keys")
    buckets = compute_buckets(keys, num_keys)
    order = np.argsort(buckets, kind="stable")
    bucket_sizes = np.bincount(buckets, minlength=pilot_count(num_keys))
    pilots = np.zeros(len(bucket_sizes), PILOT_TYPE)
    occupied = np.zeros(num_keys, bool)
    for bucket_size in range(bucket_sizes.max(initial=0), 1, -1):
        pending_buckets = np.flatnonzero(bucket_sizes == bucket_size)
        bucket_keys = keys[order][bucket_sizes[buckets[order]] == bucket_size].reshape(
            -1, bucket_size
        )
        while len(pending_buckets):
            pilots[pending_buckets] += 1
            slots = compute_slots(bucket_keys, pilots[pending_buckets, None], num_keys)
            can_place = ~occupied[slots].any(axis=1)
            _, slot_idx, slot_counts = np.unique(
                slots[can_place], return_inverse=True, return_counts=True
            )
            can_place[can_place.copy()] = (
                slot_counts[slot_idx].reshape(-1, bucket_size) == 1
            ).all(axis=1)
            occupied[slots[can_place]] = True
            pending_buckets = pending_buckets[~can_place]
            bucket_keys = bucket_keys[~can_place]
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
