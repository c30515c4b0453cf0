"""Packing of tokenized documents into sequences of near-equal length.

Documents are cut into pieces, and pieces are dealt into groups of bounded size.  Within a
group, Karmarkar-Karp differencing fills the sequences: every piece starts as a partial
partition of its own, and the two partitions with the largest imbalance are merged over
and over, the fullest window of one onto the emptiest of the other.  If a window exceeds
the capacity, the group is packed again with one window more.
"""

from __future__ import annotations

import bisect
import heapq
import itertools
import math
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from payframe.llm.tokens import WordTable, map_text_slices, packed_column, vocabulary_table
from payframe.session import Scratch
from payframe.sources.tables import table_path

#: Pieces packed together, on average; bounds the memory and time of a task.
GROUP_PIECES = 2000
#: One document in so many has its last piece cut into powers of two, which even out windows.
CHANGE_EVERY = 8


def piece_lengths(tokens: int, capacity: int, change: bool) -> list[int]:
    """Cut a document: whole windows, half a window, then the rest, in small change if asked."""
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    if rest > capacity // 2:
        lengths.append(capacity // 2)
        rest -= capacity // 2
    if change:
        lengths += [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    elif rest:
        lengths.append(rest)
    return lengths


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces of every row of ``docs`` (``doc_id``, ``text``), ready to be packed.

    Returns doc_id, start (ids before the piece), length, doc_tokens and ids (packed as
    little-endian 32-bit integers).  Each document ends with ``end_id``; a null or empty
    text is that id alone.
    """

    def make(rows: pa.RecordBatch, table: WordTable) -> Iterator[pa.RecordBatch]:
        ids, bounds = table.encode(rows.column("text"))
        ids = np.insert(ids, bounds[1:], end_id)
        tokens = np.diff(bounds) + 1
        cuts = [piece_lengths(n, capacity, i % CHANGE_EVERY == 0) for i, n in enumerate(tokens.tolist())]
        owner = np.repeat(np.arange(len(cuts)), [len(c) for c in cuts])
        length = np.fromiter(itertools.chain.from_iterable(cuts), dtype=np.int64, count=len(owner))
        stops = np.concatenate([[0], np.cumsum(length)])
        start = stops[:-1] - (np.cumsum(tokens) - tokens)[owner]
        columns = [rows.column("doc_id").take(pa.array(owner)), start, length, tokens[owner]]
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, columns[:1]), *map(pa.array, columns[1:]), packed_column(ids, stops)],
            ["doc_id", "start", "length", "doc_tokens", "ids"],
        )

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_text_slices(docs.select("doc_id", "text"), vocabulary_path, vocabulary_table, make, schema)


def difference(lengths: Sequence[int], windows: int) -> list[tuple[int, int, tuple]]:
    """Karmarkar-Karp partition of items into ``windows``: (sum, an item, nested pair of items).

    A partial partition lists its windows from the emptiest to the fullest and leaves out
    the empty ones.
    """
    heap = [(-length, i, [(length, i, i)]) for i, length in enumerate(lengths)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, a = heapq.heappop(heap)
        _, _, b = heap[0]
        merged, other = (a, b) if len(a) >= len(b) else (b, a)
        shared = max(0, len(a) + len(b) - windows)
        met = [(x[0] + y[0], x[1], (x[2], y[2])) for x, y in zip(merged, reversed(other[:shared]))]
        if len(other) == 1:
            del merged[:shared]
            bisect.insort(merged, (met or other)[0])
        else:
            merged = sorted(met + merged[shared:] + other[shared:])
        least = merged[0][0] if len(merged) == windows else 0
        heapq.heapreplace(heap, (least - merged[-1][0], i, merged))
    return heap[0][2] if heap else []


def _items(nested) -> Iterator[int]:
    waiting = [nested]
    while waiting:
        x = waiting.pop()
        if isinstance(x, tuple):
            waiting += x
        else:
            yield x


def pack_lengths(lengths: Sequence[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(window, offset) of each item; no item may be longer than ``capacity``."""
    window = np.zeros(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)
    whole = [i for i, length in enumerate(lengths) if length == capacity]
    window[whole] = np.arange(len(whole))
    parts = [i for i, length in enumerate(lengths) if length < capacity]
    sizes = [lengths[i] for i in parts]
    windows = math.ceil(sum(sizes) / capacity)
    packed = difference(sizes, windows)
    while packed and packed[-1][0] > capacity:
        windows += 1
        packed = difference(sizes, windows)
    for number, (_, _, nested) in enumerate(packed, len(whole)):
        filled = 0
        for item in _items(nested):
            window[parts[item]], offset[parts[item]] = number, filled
            filled += sizes[item]
    return window, offset


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset (gapless from 0) to rows with a ``length`` up to ``capacity``.

    Rows are dealt to groups by a row number, so no key can crowd a group.
    """
    numbered = pieces.withColumn("piece_row", F.monotonically_increasing_id())
    saved = Scratch(pieces.sparkSession, "packing").save(numbered)
    groups = max(1, round(saved.count() / GROUP_PIECES))
    dealt = saved.withColumn("piece_group", F.pmod(F.xxhash64("piece_row"), F.lit(groups)))

    def place(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("piece_row")
        window, offset = pack_lengths(rows.column("length").to_pylist(), capacity)
        group = rows.column("piece_group")[0].as_py()
        rows = rows.drop_columns(["piece_row", "piece_group"])
        rows = rows.append_column("sequence_id", pa.array((group << 32) + window))
        return rows.append_column("offset", pa.array(offset))

    added = [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    schema = StructType([*pieces.schema.fields, *added])
    return dealt.groupBy("piece_group").applyInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 1024) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and pack every id; one row per piece.

    Returns doc_id, start, length, ids_crc32 (of the packed ids), doc_tokens, sequence_id
    and offset.
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(docs, vocabulary, capacity, end_id=0)
    checked = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return pack_pieces(checked, capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens."""
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")))
