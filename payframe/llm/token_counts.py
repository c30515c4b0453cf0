"""Token counts of whole texts, to plan budgets and to find documents over a length limit.

Texts are encoded in batches inside Arrow functions, and only the lengths come back.  A
batch holds about the same number of bytes whatever the texts are like: short texts are
taken together, and long ones are cut where no token can cross, at the start of a word.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payframe.llm.tokens import map_text_slices
from payframe.sources.tables import table_path

#: Characters after which a text is cut at the next start of a word, and characters of a batch.
PIECE_CHARS, BATCH_CHARS = 1 << 15, 1 << 17
#: A space between two words; sentencepiece treats "▁" like a space.
_WORD_START = re.compile(r"(?<=[^\s▁]) (?=[^\s▁])")


def cut_text(text: str, length: int, keep_space: bool) -> list[str]:
    """Pieces of at least ``length`` characters, but for the last, each cut at the start of a word.

    The space in between opens the next piece or is left out.  Text without such a space
    stays whole.
    """
    pieces, start = [], 0
    while len(text) - start > length and (space := _WORD_START.search(text, start + length)):
        pieces.append(text[start : space.start()])
        start = space.start() if keep_space else space.end()
    return [*pieces, text[start:]]


@functools.lru_cache(maxsize=2)
def tokenizers_counter(vocabulary: bytes) -> Callable[[list[str]], np.ndarray]:
    """Counts tokens with a ``tokenizers`` file, kept by the worker from task to task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return _balanced(lambda batch: map(len, tokenizer.encode_batch_fast(batch, add_special_tokens=False)), True)


@functools.lru_cache(maxsize=2)
def sentencepiece_counter(model: bytes) -> Callable[[list[str]], np.ndarray]:
    """Counts tokens with a ``sentencepiece`` model, which itself marks the start of a text with a space."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    return _balanced(lambda batch: map(len, processor.encode(batch, num_threads=1)), False)


def _balanced(count: Callable[[list[str]], Iterator[int]], keep_space: bool) -> Callable[[list[str]], np.ndarray]:
    def counts(texts: list[str]) -> np.ndarray:
        totals = np.zeros(len(texts), dtype=np.int64)
        batch, owners, held = [], [], 0
        for i, text in enumerate(texts):
            for piece in cut_text(text, PIECE_CHARS, keep_space):
                batch.append(piece)
                owners.append(i)
                held += len(piece)
                if held >= BATCH_CHARS:
                    np.add.at(totals, owners, list(count(batch)))
                    batch, owners, held = [], [], 0
        if batch:
            np.add.at(totals, owners, list(count(batch)))
        return totals

    return counts


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int) -> DataFrame:
    """Count the tokens of every row of ``docs`` (``doc_id``, ``text``).

    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).
    Tokens are those of the ``tokenizers`` library for a .json file and of the
    ``sentencepiece`` library for a .model file, without begin, end or added special tokens;
    special strings inside a text are treated as the library does by default.  The vocabulary
    must not have tokens that hold a space behind another character.  A null or empty text
    has no tokens.  Rows may repeat, and doc_ids may be null; other columns are not read.
    """

    def make(rows: pa.RecordBatch, counts: Callable[[list[str]], np.ndarray]) -> Iterator[pa.RecordBatch]:
        texts = pc.fill_null(rows.column("text"), "")
        n_bytes = pc.binary_length(texts).cast(pa.int64())
        n_tokens = counts(texts.to_pylist())
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), n_bytes, pa.array(n_tokens)], ["doc_id", "n_bytes", "n_tokens"]
        )

    counter = sentencepiece_counter if vocabulary_path.endswith(".model") else tokenizers_counter
    schema = "doc_id bigint, n_bytes bigint, n_tokens bigint"
    counted = map_text_slices(docs.select("doc_id", "text"), vocabulary_path, counter, make, schema)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the tokens of all documents and mark those of more than 2048."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(spark.read.parquet(table_path(data_dir, "documents")), vocabulary, limit=2048)
