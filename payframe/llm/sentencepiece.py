"""SentencePiece encoding and decoding of whole texts.

Spaces become markers, and every word is encoded behind its marker.  As no piece of the
model holds a marker behind another character, words can be encoded one by one: each
distinct marked word is segmented once per worker and its ids are joined back by position.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payframe.llm.tokens import WordTable, map_text_slices
from payframe.sources.tables import table_path

MARKER = "▁"
_MARKED_WORD = re.compile(" +[^ ]*")


@functools.lru_cache(maxsize=2)
def _processor(model: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model)


def _split(text: str) -> list[str]:
    """Words without their first marker; text that is only a marker gives an empty word."""
    if not text:
        return []
    return [word[1:] for word in _MARKED_WORD.findall(" " + text.replace(MARKER, " "))]


@functools.lru_cache(maxsize=2)
def marked_word_table(model: bytes) -> WordTable:
    """The worker's table of distinct marked words, kept from task to task."""
    processor = _processor(model)
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    if any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces):
        raise ValueError("the model has pieces that cross the start of a word")
    alone = np.array([processor.piece_to_id(MARKER)], dtype="<u4").tobytes()

    def encode(words: list[str]) -> list[bytes]:
        found = processor.encode(words, num_threads=1)
        return [np.array(ids, dtype="<u4").tobytes() if word else alone for word, ids in zip(words, found)]

    return WordTable(encode, _split, odd=f"  |^ | $|^$|{MARKER}")


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row of ``docs`` (``doc_id``, ``text``).

    The ids are those of the sentencepiece library without begin or end ids.  A null or
    empty text has no ids.  Rows may repeat; other columns are not read.
    """

    def make(rows: pa.RecordBatch, table: WordTable) -> Iterator[pa.RecordBatch]:
        ids, bounds = table.encode(rows.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), lists], ["doc_id", "ids"])

    return map_text_slices(
        docs.select("doc_id", "text"), model_path, marked_word_table, make, "doc_id bigint, ids array<int>"
    )


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """Add ``text``, the model's decoding of column ``ids``; null ids count as none."""
    with open(model_path, "rb") as opened:
        model = encoded.sparkSession.sparkContext.broadcast(opened.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _processor(model.value)
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.slice(start, 500)
                lists = rows.column("ids")
                texts = [processor.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in lists]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), lists, pa.array(texts, pa.string())], ["doc_id", "ids", "text"]
                )

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids array<int>, text string")


def sentencepiece_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; one row of counts and digests per document.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded text).
    """
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return decode_ids(encode_texts(docs, model), model).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
