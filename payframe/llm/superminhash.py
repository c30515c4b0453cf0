"""SuperMinHash signatures of many sets at a time.

Every element draws, from a generator seeded with its hash, one random permutation of the
signature's slots and one fraction per step.  At step ``j`` it offers ``j + fraction`` to
the slot that its permutation names; a slot keeps the smallest offer.  As an element
offers each slot a different step, the slots are negatively correlated, which lowers the
variance against independent hash functions.  A set is finished once its largest slot is
below the next step, so large sets need only a few steps.
"""

from __future__ import annotations

import numpy as np

from payframe.llm.shingles import mix64

_STEP = 0x9E3779B97F4A7C15
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def signatures(hashes: np.ndarray, bounds: np.ndarray, slots: int) -> np.ndarray:
    """One row of ``slots`` values per set; the row of an empty set is all ones."""
    sizes = np.diff(bounds)
    sets = len(sizes)
    best = np.full(sets * slots, np.iinfo(np.uint64).max, dtype=np.uint64)
    owner = np.repeat(np.arange(sets, dtype=np.int64), sizes)
    order = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.uint16), (len(hashes), 1))
    seeds = hashes.astype(np.uint64, copy=True)
    for step in range(slots):
        if not len(seeds):
            break
        drawn = mix64(seeds + np.uint64((_STEP * (step + 1)) & (2**64 - 1)))
        other = step + (((drawn & _LOW) * np.uint64(slots - step)) >> _HALF).astype(np.int64)
        rows = np.arange(len(seeds))
        slot = order[rows, other]
        order[rows, other] = order[:, step]
        offer = (np.uint64(step) << _HALF) | (drawn >> _HALF)
        np.minimum.at(best, owner * slots + slot, offer)
        open_sets = best.reshape(sets, slots).max(axis=1) >= np.uint64((step + 1) << 32)
        keep = open_sets[owner]
        if not keep.all():
            seeds, owner, order = seeds[keep], owner[keep], order[keep]
    return best.reshape(sets, slots)
