"""Exact deduplication of texts by naming their blocks.

Each text is cut into fixed-size blocks.  The distinct blocks are sorted, and a block's
name is its place in that order; then adjacent names are paired, and the distinct pairs
are named the same way, until each text has a single name.  Two texts of one length share
a name exactly if they are equal: a 64-bit hash only leads the sort key, and blocks that
share a hash are told apart by their bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payframe.session import Scratch
from payframe.sources.tables import table_path

BLOCK_BYTES = 16_384


def _named(parts: DataFrame, keys: list[str], scratch: Scratch) -> DataFrame:
    """Replace ``keys`` by ``name``: the place of their values in sorted order."""
    names = (
        parts.select(*keys)
        .distinct()
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("name", F.monotonically_increasing_id())
    )
    return scratch.save(parts.join(scratch.save(names), keys).drop(*keys))


def _blocks(docs: DataFrame, block_bytes: int, lead: str) -> DataFrame:
    """One row per block: the document's row number, id and digest, and the sort key's lead."""
    content = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    counted = (
        docs.select("doc_id", content.alias("content"))
        .withColumn("row", F.monotonically_increasing_id())
        .withColumn("doc", F.struct("doc_id", F.sha2("content", 256).alias("text_sha256")))
        .withColumn("n_bytes", F.octet_length("content"))
        .withColumn("n_blocks", F.expr(f"greatest(1, cast(ceil(n_bytes / {block_bytes}) as int))"))
    )
    blocks = F.expr(
        f"transform(sequence(0, n_blocks - 1), i -> substring(content, i * {block_bytes} + 1, {block_bytes}))"
    )
    cut = counted.select("row", "doc", "n_bytes", "n_blocks", F.posexplode(blocks).alias("pos", "block"))
    return cut.withColumn("lead", F.expr(lead))


def mark_exact_copies(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, lead: str = "xxhash64(block)"
) -> DataFrame:
    """Find the equal texts among ``docs`` (``doc_id``, ``text``); one row per input row.

    Returns doc_id, keep_id (the largest doc_id of the equal texts), group_size, kept and
    text_sha256.  A null text equals the empty one.  Exactly one row of a group is kept,
    also where rows repeat; a null doc_id ranks below all others.  Other columns are not
    read.  ``lead`` is the SQL expression over ``block`` that leads the sort order.
    """
    scratch = Scratch(docs.sparkSession, "exact-dedup")
    cut = _blocks(docs, block_bytes, lead)

    # Blocks that differ but share their lead are rare; only they are ranked by their bytes.
    distinct = cut.select("lead", "block").distinct()
    shared = distinct.groupBy("lead").count().where("count > 1").select("lead")
    shared = scratch.save(shared)
    parts = cut.drop("block").withColumn("rank", F.lit(0))
    if not shared.isEmpty():
        ranked = distinct.join(shared, "lead", "left_semi").withColumn(
            "rank", F.row_number().over(Window.partitionBy("lead").orderBy("block"))
        )
        parts = cut.join(scratch.save(ranked), ["lead", "block"], "left").drop("block")
        parts = parts.fillna(0, ["rank"])

    named = _named(scratch.save(parts), ["lead", "rank"], scratch)
    most = named.agg(F.max("n_blocks")).first()[0] or 1
    finished, joined = named.where("n_blocks = 1"), 1
    while joined < most:
        joined *= 2
        pairs = (
            named.where(f"n_blocks > {joined // 2}")
            .groupBy("row", "doc", "n_bytes", "n_blocks", F.expr("pos div 2").cast("int").alias("pos"))
            .agg(
                F.max(F.expr("if(pos % 2 = 0, name, null)")).alias("left"),
                F.coalesce(F.max(F.expr("if(pos % 2 = 1, name, null)")), F.lit(-1)).alias("right"),
            )
        )
        named = _named(scratch.save(pairs), ["left", "right"], scratch)
        finished = finished.unionByName(named.where(f"n_blocks <= {joined}"))

    groups = finished.groupBy("n_bytes", "name").agg(
        F.max(F.struct("doc.doc_id", "row")).alias("keep"), F.count("*").alias("group_size")
    )
    return finished.join(scratch.save(groups), ["n_bytes", "name"]).select(
        "doc.doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "doc.text_sha256",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the exact copies among all documents."""
    return mark_exact_copies(spark.read.parquet(table_path(data_dir, "documents")))
