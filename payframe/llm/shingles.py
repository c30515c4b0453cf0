"""Word shingles of whole texts as sorted sets of 64-bit hashes, many texts at a time.

Text is lower-cased for A-Z only; a word is a run of bytes other than space, tab, line
feed, vertical tab, form feed and carriage return.  A text's set holds its distinct
``words``-word shingles; a text with fewer words is one shingle; a text without words, an
empty one and a null have the empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_GAP = np.zeros(256, dtype=bool)
_GAP[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
#: Bytes of text handled at once; temporary arrays take about a hundred times as much.
SLICE_BYTES = 1 << 18


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Cut a batch of texts into runs of about ``limit`` bytes; a longer text stays whole."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


class Words:
    """The words of some texts as places in their joined bytes.

    Word ``w`` is ``raw[starts[w]:stops[w]]``, and text ``i`` has the words
    ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(self, raw: np.ndarray, edges: np.ndarray) -> None:
        self.raw = raw
        inside = ~_GAP[raw]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        cuts = edges[1:-1][edges[1:-1] < len(raw)]
        first[cuts] = inside[cuts]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | first[1:]
        self.starts, self.stops = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, edges)
        # A hash is sum(byte[i] * BASE**i) over a word's bytes, read off running totals.
        self._totals = np.zeros(len(raw) + 1, dtype=np.uint64)
        np.cumsum((_LOWER[raw].astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(raw)), out=self._totals[1:])
        self._shift = _powers(_BASE_INVERSE, len(raw))[self.starts]

    def hashes(self, stops: np.ndarray) -> np.ndarray:
        """Hash of each word up to ``stops``, with A-Z lower-cased."""
        return mix64((self._totals[stops] - self._totals[self.starts]) * self._shift)


def words_of(texts: pa.Array) -> Words:
    """Split texts into words; null and empty texts have none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return Words(np.empty(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    raw = np.frombuffer(data, np.uint8, count=size, offset=int(offsets[0])) if size else np.empty(0, np.uint8)
    return Words(raw, offsets - offsets[0])


def shingle_hashes(texts: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text: (hashes, bounds).

    Text ``i`` has the sorted set ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    split = words_of(texts)
    word = split.hashes(split.stops)
    joined = np.zeros(len(word), dtype=np.uint64)
    count = len(word)
    for k in range(words):
        joined[: max(0, count - k)] = mix64(joined[: max(0, count - k)] * np.uint64(31) + word[k:])
    sets, bounds = [], np.zeros(len(texts) + 1, dtype=np.int64)
    for i, (a, b) in enumerate(zip(split.bounds[:-1].tolist(), split.bounds[1:].tolist())):
        if b - a >= words:
            found = np.unique(joined[a : b - words + 1])
        elif b > a:
            short = np.array([b - a], dtype=np.uint64)
            for k in range(a, b):
                short = mix64(short * np.uint64(31) + word[k])
            found = short
        else:
            found = word[:0]
        sets.append(found)
        bounds[i + 1] = bounds[i] + len(found)
    return np.concatenate([word[:0], *sets]), bounds
