"""A minimal perfect hash function for 64-bit keys, using hash and displace (Belazzougui et al., 2009).

Keys are hashed into groups of about two. Each group stores one pilot: either a seed that hashes its keys
to free slots or, for a single key, the bitwise complement of its slot. n keys map to slots 0 to n - 1, and
a lookup reads exactly one pilot.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from wharfline.llm.arrays import hash_to_buckets

PILOT_DTYPE = np.dtype("<i4")

_KEYS_PER_GROUP = 2
# Outside the pilot range, so that grouping is independent of slot assignment.
_GROUPING_SEED = 1 << 32


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Compute the pilots for distinct keys. Larger groups are placed first, while most slots are still free."""
    if len(np.unique(keys)) < len(keys):
        raise ValueError("A perfect hash function needs keys that all differ.")
    pilots = np.zeros(len(keys) // _KEYS_PER_GROUP + 1, PILOT_DTYPE)
    groups = hash_to_buckets(keys, len(pilots), _GROUPING_SEED)
    order = np.argsort(groups)
    keys, groups = keys[order], groups[order]
    sizes = np.bincount(groups)[groups]
    occupied = np.zeros(len(keys), bool)
    for size in range(sizes.max(initial=0), 1, -1):
        pilots[groups[sizes == size][::size]] = _place_groups(
            keys[sizes == size].reshape(-1, size), occupied
        )
    pilots[groups[sizes == 1]] = ~np.flatnonzero(~occupied)
    return pilots


def lookup_slots(keys: np.ndarray, pilots: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each key's slot, given pilots built for `num_keys` keys. Unknown keys map to an arbitrary slot."""
    key_pilots = pilots[hash_to_buckets(keys, len(pilots), _GROUPING_SEED)]
    return np.where(
        key_pilots < 0, ~key_pilots, hash_to_buckets(keys, num_keys, key_pilots)
    )


def _place_groups(groups: np.ndarray, occupied: np.ndarray) -> np.ndarray:
    """Find a seed for each row of keys. All pending rows try the same seed; those that collide retry with the next."""
    seeds = np.empty(len(groups), PILOT_DTYPE)
    pending = np.arange(len(groups))
    for seed in count():
        if not len(pending):
            return seeds
        slots = hash_to_buckets(groups[pending], len(occupied), seed)
        _, inverse, slot_counts = np.unique(
            slots, return_inverse=True, return_counts=True
        )
        collision_free = (~occupied[slots] & (slot_counts[inverse] == 1)).all(axis=1)
        occupied[slots[collision_free]] = True
        seeds[pending[collision_free]] = seed
        pending = pending[~collision_free]
