"""Token ids of whole texts, from a table of distinct words.

The supported vocabularies never build a piece across the start of a word, that is across
a space that follows another character.  So the ids of a text are the ids of its
space-separated words put together: a worker encodes each distinct word once, remembers
it, and joins the ids back by position.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from payframe.llm.shingles import text_slices

#: Distinct words that a worker remembers, about 200 bytes each; then it starts afresh.
KNOWN_WORDS = 1_200_000
#: Bytes of text encoded at once; the larger, the more memory a worker keeps afterwards.
SLICE_BYTES = 2 << 20


class WordTable:
    """Packed little-endian 32-bit ids of distinct words.

    ``encode`` gives the ids of words, ``encode_first`` those of words that start a text.
    A text that matches ``odd`` is cut by ``split``, any other one at each space.
    ``closing`` lists characters that, at the end of a word, are pieces of their own.
    With ``any_space``, a run of spaces and line breaks means one space; with ``any_case``,
    capitals mean small letters.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[bytes]],
        split: Callable[[str], list[str]],
        odd: str,
        encode_first: Callable[[list[str]], list[bytes]] | None = None,
        closing: str = "",
        any_space: bool = False,
        any_case: bool = False,
    ) -> None:
        self._encode, self._split, self._odd = encode, split, odd
        self._encode_first, self._closing = encode_first, closing
        self._any_space, self._any_case = any_space, any_case
        self._known: dict[str, bytes] = {}

    def _ids(self, words: list[str]) -> list[bytes]:
        if len(self._known) > KNOWN_WORDS:
            self._known.clear()
        packed = list(map(self._known.get, words))
        new = [i for i, ids in enumerate(packed) if ids is None]
        for i, ids in zip(new, self._new_ids([words[i] for i in new])):
            packed[i] = ids
        return packed

    def _new_ids(self, words: list[str]) -> list[bytes]:
        """Encode words that are not known yet, and remember them."""
        known = self._known
        if not self._closing:
            found = self._encode(words)
            known.update(zip(words, found))
            return found
        stems = [word.rstrip(self._closing) for word in words]
        # In small letters, a dotted capital I ends in a mark, which would join what follows.
        stems = [s if s[-1:].lower()[-1:].isalnum() else word for s, word in zip(stems, words)]
        ends = [word[len(stem) :] for stem, word in zip(stems, words)]
        if self._any_case:
            stems = [s.lower() if s.isascii() and s.isalpha() else s for s in stems]
        whole = [stem for stem in set(stems) if stem not in known]
        known.update(zip(whole, self._encode(whole)))
        tails = list(set(ends) - {""})
        tail_ids = dict(zip(tails, self._encode_first(tails))) | {"": b""}
        found = [known[stem] + tail_ids[end] if end else known[stem] for stem, end in zip(stems, ends)]
        known.update(zip(words, found))
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, bounds): text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``; null has none."""
        texts = pc.fill_null(texts, "")
        if self._any_space:
            texts = pc.replace_substring_regex(texts, "[ \n]*\n[ \n]*|  +", " ")
        odd = pc.match_substring_regex(texts, self._odd)
        if pc.any(odd).as_py():
            split = [
                self._split(text) if rare else text.split(" ")
                for text, rare in zip(texts.to_pylist(), odd.to_pylist())
            ]
            lists = pa.array(split, pa.list_(pa.string()))
        else:
            lists = pc.split_pattern(texts, " ")
        edges = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        words = lists.flatten().dictionary_encode()
        place = words.indices.to_numpy().astype(np.int64)
        packed = self._ids(words.dictionary.to_pylist())
        if self._encode_first:
            first = edges[:-1][np.diff(edges) > 0]
            heads = words.take(pa.array(first)).cast(pa.string()).to_pylist()
            place[first] = len(packed) + np.arange(len(heads))
            packed = packed + self._encode_first(heads)
        sizes = np.fromiter(map(len, packed), dtype=np.int64, count=len(packed)) // 4
        pool = np.frombuffer(b"".join(packed), dtype="<u4")
        length = sizes[place]
        stops = np.concatenate([[0], np.cumsum(length)])
        shift = (np.cumsum(sizes) - sizes)[place] - stops[:-1]
        return pool[np.repeat(shift, length) + np.arange(stops[-1])], stops[edges]


def packed_column(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value per text: its ids as little-endian unsigned 32-bit integers."""
    offsets = (bounds * 4).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(pa.binary())


#: A new word starts at each space that another character than white space follows.
_WORD_START = re.compile(r" (?=\S)")


@functools.lru_cache(maxsize=2)
def vocabulary_table(vocabulary: bytes) -> WordTable:
    """The worker's word table for a ``tokenizers`` file, kept from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary)

    def encode_first(words: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    # Pieces that start a word behind a space, or else those that follow an end of word.
    pieces = tokenizer.get_vocab()
    opens, closes = np.zeros((2, max(pieces.values()) + 1), dtype=bool)
    opens[[i for piece, i in pieces.items() if piece.startswith("Ġ")]] = True
    closes[[i for piece, i in pieces.items() if piece.endswith("</w>")]] = True

    def encode(words: list[str]) -> list[bytes]:
        """Words of letters go through the tokenizer as sentences, which costs half as much."""
        plain = [word for word in words if word.isalpha()]
        groups = [plain[i : i + 256] for i in range(0, len(plain), 256)]
        found = {}
        lines = tokenizer.encode_batch_fast([" " + " ".join(g) for g in groups], add_special_tokens=False)
        for group, line in zip(groups, lines):
            ids = np.array(line.ids, dtype="<u4")
            first = np.concatenate([[True], closes[ids[:-1]]]) if closes.any() else opens[ids]
            edges = (np.append(np.flatnonzero(first), len(ids)) * 4).tolist()
            if len(edges) == len(group) + 1:
                packed = ids.tobytes()
                found.update((w, packed[i:j]) for w, i, j in zip(group, edges, edges[1:]))
        rest = [word for word in words if word not in found]
        found.update(zip(rest, encode_first([" " + word for word in rest])))
        return [found[word] for word in words]

    return WordTable(
        encode,
        _WORD_START.split,
        odd="  ",
        encode_first=encode_first,
        closing=",.;:!?$#&*%)",
        any_space=encode_first(["a \n b"]) == encode_first(["a b"]),
        any_case=encode_first(["A"]) == encode_first(["a"]),
    )


def map_text_slices(
    docs: DataFrame,
    file: str,
    table: Callable[[bytes], object],
    make: Callable[[pa.RecordBatch, object], Iterator[pa.RecordBatch]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Run ``make(rows, table(file's bytes))`` over slices of ``docs``, about ``slice_bytes`` of ``text`` each.

    The vocabulary file is read here and sent to the executors; its size is fixed.
    """
    with open(file, "rb") as opened:
        content = docs.sparkSession.sparkContext.broadcast(opened.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = table(content.value)
        for batch in batches:
            start = 0
            for texts in text_slices(batch.column("text"), slice_bytes):
                yield from make(batch.slice(start, len(texts)), ready)
                start += len(texts)

    return docs.mapInArrow(run, schema)
