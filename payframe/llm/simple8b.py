"""Simple-8b coding of token ids: as many ids per 64-bit word as their widths allow.

The top four bits of a word are its selector, which gives the count and the width of the
ids in the other 60 bits.  Selector 0 is an escape: its word holds a place in a list of
ids too wide for a word.  Ids are coded in blocks of ``BLOCK``; as every block starts a
new word and its place is kept, blocks can be decoded alone.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Ids per word and bits per id, by selector.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], dtype=np.int64)
WIDTHS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], dtype=np.int64)
_TOP = np.uint64(60)
#: Bits of every number below 65536; most ids are.
_BITS = np.maximum(np.frexp(np.arange(1 << 16))[1], 1).astype(np.uint8)


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, first word of each block, escaped ids)."""
    ids = np.asarray(ids, dtype=np.uint64)
    blocks = -(-len(ids) // BLOCK)
    width = np.full(blocks * BLOCK, 255, dtype=np.uint8)
    width[: len(ids)] = _BITS[ids & np.uint64(0xFFFF)]
    large = np.flatnonzero(ids > 0xFFFF)
    width[large] = np.frexp(ids[large].astype(np.float64))[1]
    width = width.reshape(blocks, BLOCK)

    # The widest of the next `count` ids, for ever larger counts; the last that fits wins.
    selector = np.where(width <= 60, len(COUNTS) - 1, 0).astype(np.uint8)
    widest, reach = width, 1
    for chosen in range(len(COUNTS) - 2, 0, -1):
        more = COUNTS[chosen] - reach
        ahead = np.full_like(widest, 255)
        ahead[:, :-more] = widest[:, more:]
        widest, reach = np.maximum(widest, ahead), COUNTS[chosen]
        np.putmask(selector, widest <= WIDTHS[chosen], chosen)

    # Step through all blocks at once, a word at a time.
    starts = np.zeros((blocks, BLOCK), dtype=bool)
    size = np.minimum(BLOCK, len(ids) - np.arange(blocks) * BLOCK)
    block, place = np.arange(blocks), np.zeros(blocks, dtype=np.int64)
    while len(block):
        starts[block, place] = True
        place = place + COUNTS[selector[block, place]]
        going = place < size[block]
        block, place = block[going], place[going]

    at = np.flatnonzero(starts)
    chosen = selector.reshape(-1)[at].astype(np.int64)
    words = chosen.astype(np.uint64) << _TOP
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        if s == 0:
            words[rows] = np.arange(len(rows), dtype=np.uint64)
            continue
        for k in range(COUNTS[s]):
            words[rows] |= ids[at[rows] + k] << np.uint64(k * WIDTHS[s])
    first_words = np.concatenate([[0], np.cumsum(starts.sum(axis=1))])[:-1]
    return words, first_words.astype(np.int64), ids[at[chosen == 0]]


def decode(words: np.ndarray, escaped: np.ndarray) -> np.ndarray:
    """The ids of some words, all at once."""
    words = np.asarray(words, dtype=np.uint64)
    chosen = (words >> _TOP).astype(np.int64)
    counts = COUNTS[chosen]
    at = np.cumsum(counts) - counts
    ids = np.zeros(counts.sum(), dtype=np.uint64)
    for s in np.unique(chosen):
        rows = np.flatnonzero(chosen == s)
        mask = np.uint64((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            ids[at[rows] + k] = (words[rows] >> np.uint64(k * WIDTHS[s])) & mask
        if s == 0:
            ids[at[rows]] = escaped[ids[at[rows]].astype(np.int64)]
    return ids
