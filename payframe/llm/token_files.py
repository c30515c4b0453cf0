"""Token files: the ids of all documents in ascending document order, coded with Simple-8b.

A token file is a folder of Parquet files.  Each row is a page of consecutive documents:
their doc_ids and token counts, the coded words, the first word of each block of ids, and
the escaped ids.  ``place`` orders the pages.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payframe.llm import simple8b
from payframe.llm.tokens import WordTable, map_text_slices, packed_column, vocabulary_table
from payframe.session import Scratch, scratch_path
from payframe.sources.tables import table_path

#: Bytes of text per page; a file has one row for each.
PAGE_BYTES = 8 << 20
PAGE = (
    "place bigint, n_ids bigint, doc_ids array<bigint>, counts array<bigint>, words binary, "
    "block_words array<bigint>, escaped binary"
)


def write_token_file(docs: DataFrame, path: str, vocabulary_path: str, end_id: int) -> None:
    """Tokenize every row of ``docs`` (``doc_id``, ``text``) and write the ids to ``path``.

    Each document ends with ``end_id``; null texts are empty.  Null doc_ids come first, and
    rows that share a doc_id are ordered by a hash of their text.
    """
    keys = ["doc_id", F.xxhash64("text")]
    ordered = (
        docs.select("doc_id", "text")
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("place", F.monotonically_increasing_id())
    )

    def make(rows: pa.RecordBatch, table: WordTable) -> Iterator[pa.RecordBatch]:
        ids, bounds = table.encode(rows.column("text"))
        ids = np.insert(ids, bounds[1:], end_id)
        words, block_words, escaped = simple8b.encode(ids)
        page = {
            "place": rows.column("place")[0].as_py(),
            "n_ids": len(ids),
            "doc_ids": rows.column("doc_id").to_pylist(),
            "counts": np.diff(bounds) + 1,
            "words": words.astype("<u8").tobytes(),
            "block_words": block_words,
            "escaped": escaped.astype("<u8").tobytes(),
        }
        yield pa.RecordBatch.from_pylist([page])

    pages = map_text_slices(ordered, vocabulary_path, vocabulary_table, make, PAGE, PAGE_BYTES)
    pages.write.parquet(path)


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token file: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` are packed as little-endian unsigned 32-bit integers.
    """
    pages = spark.read.schema(PAGE).parquet(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                words, escaped = (np.frombuffer(page[k], dtype="<u8") for k in ("words", "escaped"))
                ids = simple8b.decode(words, escaped).astype("<u4")
                counts = np.array(page["counts"], dtype=np.int64)
                bounds = np.concatenate([[0], np.cumsum(counts)])
                for i in range(0, len(counts), 1000):
                    edges = bounds[i : i + 1001]
                    columns = [
                        pa.array(page["doc_ids"][i : i + 1000], pa.int64()),
                        pa.array([page["place"]] * (len(edges) - 1), pa.int64()),
                        pa.array(edges[:-1]),
                        pa.array(np.diff(edges)),
                        packed_column(ids[edges[0] : edges[-1]], edges - edges[0]),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "place", "in_page", "n_tokens", "ids"])

    schema = "doc_id bigint, place bigint, in_page bigint, n_tokens bigint, ids binary"
    before = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pages.select("place", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    # Read from a table, the offsets show their small size, so that no ids are shuffled to meet them.
    offsets = Scratch(spark, "token-offsets").save(offsets)
    decoded = pages.select("place", "doc_ids", "counts", "words", "escaped").mapInArrow(run, schema)
    return decoded.join(offsets, "place").select(
        "doc_id", (F.col("before") + F.col("in_page")).alias("start"), "n_tokens", "ids"
    )


def read_documents(spark: SparkSession, path: str, doc_ids: Sequence[int]) -> DataFrame:
    """doc_id and packed ids of a few documents; only the blocks of ids that hold them are decoded.

    Documents that share a doc_id are all returned, unknown doc_ids are ignored.
    """
    wanted = set(doc_ids)
    found = F.arrays_overlap("doc_ids", F.array(*map(F.lit, sorted(wanted))).cast("array<bigint>"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                words, escaped = (np.frombuffer(page[k], dtype="<u8") for k in ("words", "escaped"))
                bounds = np.concatenate([[0], np.cumsum(page["counts"])]).tolist()
                first_words = [*page["block_words"], len(words)]
                for i, doc_id in enumerate(page["doc_ids"]):
                    if doc_id in wanted:
                        first, last = bounds[i] // simple8b.BLOCK, -(-bounds[i + 1] // simple8b.BLOCK)
                        ids = simple8b.decode(words[first_words[first] : first_words[last]], escaped).astype("<u4")
                        start = bounds[i] - first * simple8b.BLOCK
                        ids = ids[start : start + bounds[i + 1] - bounds[i]]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([doc_id]), pa.array([ids.tobytes()], pa.binary())], ["doc_id", "ids"]
                        )

    pages = spark.read.schema(PAGE).parquet(path).where(found)
    return pages.select("doc_ids", "counts", "words", "block_words", "escaped").mapInArrow(run, "doc_id bigint, ids binary")


def token_file_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents to a token file and read it back; one row per document.

    Returns doc_id, start, n_tokens and ids_crc32 (of the packed ids).
    """
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path = scratch_path(spark, "token-file")
    write_token_file(spark.read.parquet(table_path(data_dir, "documents")), path, vocabulary, end_id=1)
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
