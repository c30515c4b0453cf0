"""Sharding of documents by a minimax contiguous partition.

Equal texts form an atomic group.  The groups are ordered by their text's digest, and the
smallest shard capacity is searched for which filling shard after shard, group by group,
places all groups; the order is then cut where that filling starts a new shard.  The
search looks up cuts in the sizes of whole stretches of groups, then in those of the blocks
of one stretch, then in one block.  So the session's driver holds a few short lists, however
many groups there are.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payframe.operators.numbering import number_rows
from payframe.session import Scratch
from payframe.sources.tables import table_path

#: Most stretches that the groups are dealt to, and groups per block of a stretch.
STRETCHES, BLOCK_GROUPS = 4000, 50_000


def smallest_capacity(total: int, largest: int, first_over: Callable[[int], tuple[int, object]], shards: int) -> list:
    """The groups that start a new shard in the best partition.

    ``total`` is the size of all groups and ``largest`` that of the largest one.
    ``first_over(limit)`` gives the first group at whose end the running total is over
    ``limit``, behind the size of all groups before it.
    """

    def cuts(capacity: int) -> list:
        found, filled = [], 0
        while filled + capacity < total:
            filled, group = first_over(filled + capacity)
            found.append(group)
        return found

    low = max(largest, math.ceil(total / shards))
    high = low + largest
    while low < high:
        middle = (low + high) // 2
        if len(cuts(middle)) < shards:
            high = middle
        else:
            low = middle + 1
    return cuts(low)


def _ordered_groups(groups: DataFrame, stretches: int, block_groups: int) -> DataFrame:
    """``groups`` by digest, with the ``stretch`` and the ``block`` each lies in."""
    place = F.monotonically_increasing_id()  # the partition, then 33 bits for the row in it
    blocks = groups.repartitionByRange(stretches, "digest").sortWithinPartitions("digest").withColumn("place", place)
    return blocks.select(
        F.shiftright("place", 33).alias("stretch"),
        F.floor(F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) / block_groups).alias("block"),
        "digest",
        "size",
    )


def assign_shards(
    docs: DataFrame, shards: int = 8, stretches: int = STRETCHES, block_groups: int = BLOCK_GROUPS
) -> DataFrame:
    """Put every row of ``docs`` (``doc_id``, ``text``) into a shard; sizes come out near equal.

    Returns doc_id, size (UTF-8 bytes of the text plus 1), text_crc32, law ('bytes'),
    shard, slot (gapless from 0 within the shard) and grown_shard (null: this law does not
    keep rows in place when shards are added).  A null text counts as empty.  Rows may
    repeat; other columns are not read.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "sharding")
    text = F.coalesce("text", F.lit(""))
    rows = scratch.save(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("bigint").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    groups = scratch.save(rows.groupBy("digest").agg(F.sum("size").alias("size")))
    stretches = min(stretches, 1 + groups.count() // block_groups)
    ordered = scratch.save(_ordered_groups(groups, stretches, block_groups))

    blocks = scratch.save(ordered.groupBy("stretch", "block").agg(F.sum("size").alias("size")).coalesce(1))
    totals = blocks.groupBy("stretch").agg(F.sum("size").alias("size"), F.count("*").alias("blocks")).toArrow()
    undivided = set(totals.filter(pc.equal(totals["blocks"], 1))["stretch"].to_pylist())

    @functools.lru_cache(maxsize=4 * shards)
    def parts(*within: int) -> tuple[pa.ChunkedArray, np.ndarray]:
        """The stretches, the blocks of one, or the groups of one block, and their running totals."""
        key = ["stretch", "block", "digest"][len(within)]
        if key == "stretch":
            found = totals
        elif key == "block":
            found = blocks.where(F.col("stretch") == within[0]).select(key, "size").toArrow()
        else:
            found = ordered.where((F.col("stretch") == within[0]) & (F.col("block") == within[1])).select(key, "size").toArrow()
        found = found.sort_by(key)
        return found[key], np.cumsum(found["size"].to_numpy())

    def first_over(limit: int) -> tuple[int, bytes]:
        before, within = 0, ()
        while len(within) < 3:
            if len(within) == 1 and within[0] in undivided:
                within += (0,)
            keys, ends = parts(*within)
            i = int(np.searchsorted(ends, limit - before, side="right"))
            before += int(ends[i - 1]) if i else 0
            within += (keys[i].as_py(),)
        return before, within[-1]

    shard = F.lit(0)
    total, largest = groups.agg(F.sum("size"), F.max("size")).first()
    if total:
        for first in smallest_capacity(total, largest, first_over, shards):
            shard = shard + (F.col("digest") >= F.lit(bytearray(first))).cast("int")
    placed = number_rows(rows.withColumn("shard", shard), ["digest", "row"], ["shard"], name="slot")
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("slot") - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to 8 shards of near-equal bytes."""
    return assign_shards(spark.read.parquet(table_path(data_dir, "documents")))
