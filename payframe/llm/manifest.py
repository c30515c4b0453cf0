"""A Merkle manifest of a dataset: one digest for all rows, and for each row the proof that it is in.

Rows are the leaves of one tree per part of the dataset, such as a source, and the parts'
roots are the leaves of a last tree.  A node is the SHA-256 of its children, joined as
lowercase hex text.

A tree's leaves are stored in blocks that are whole subtrees.  The blocks learn the rest of
the tree by a butterfly exchange.  In round r the blocks whose numbers differ in digit r
only, to the base of the fanout, swap the roots of their subtrees, and each of them computes
the common parent.  So after the last round every block knows the tree's root and all
siblings on its way there, and no second pass goes down the tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payframe.operators.numbering import number_rows
from payframe.session import Scratch
from payframe.sources.tables import table_path

FANOUT = 3
#: Levels of a block: 3 ** 7 = 2187 leaves.
BLOCK_LEVELS = 7
DOCUMENT_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def record_digest(*fields: Column) -> Column:
    """SHA-256 of some values, each as its length in bytes, a colon and its text; '-' for NULL."""
    texts = [field.cast("string") for field in fields]
    marked = [F.concat(F.octet_length(text).cast("string"), F.lit(":"), text) for text in texts]
    return F.sha2(F.concat(*[F.coalesce(part, F.lit("-")) for part in marked]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``proof``; equals the root if the row is genuine."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf's up to the root's children."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def _height(nodes: Column, fanout: int) -> Column:
    """Levels above so many nodes."""
    reach = [fanout**level for level in range(64) if fanout**level < 1 << 62]
    return F.size(F.filter(F.array(*map(F.lit, reach)), lambda most: most < nodes))


def _run(nodes: Column, first: Column, fanout: int, keep=lambda j: F.lit(True)) -> Column:
    """The digests of one run of siblings put together, but for those left out."""
    return F.concat_ws("", *[F.when(keep(j), F.get(nodes, (first + j).cast("int"))) for j in range(fanout)])


def _subtree(leaves: Column, levels: int, fanout: int) -> Column:
    """All levels of a subtree from its leaves up, each an array of digests."""

    def parents(nodes: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / fanout).cast("int"))
        return F.transform(runs, lambda i: F.sha2(_run(nodes, i * fanout, fanout), 256))

    grown = F.array(*map(F.lit, range(levels)))
    return F.aggregate(grown, F.array(leaves), lambda known, _: F.concat(known, F.array(parents(F.element_at(known, -1)))))


def exchange_roots(nodes: DataFrame, scratch: Scratch, fanout: int = FANOUT) -> DataFrame:
    """Butterfly exchange among the ``nodes`` (``tree``, ``slot`` from 0, ``node``) of each tree.

    Returns tree, slot, top (the root of the node's tree) and upper (its proof from there on:
    an array of left and right siblings).  Slots up to the next power of the fanout take
    part without a node, so that every real one has partners to learn from.
    """
    sizes = nodes.groupBy("tree").agg((F.max("slot") + 1).alias("width")).withColumn("height", _height(F.col("width"), fanout))
    sizes = scratch.save(sizes)
    power = F.pow(F.lit(float(fanout)), "height").cast("bigint")
    seats = sizes.select("tree", "width", "height", F.explode(F.sequence(F.lit(0).cast("bigint"), power - 1)).alias("slot"))
    none = F.array().cast("array<struct<left:string,right:string>>")
    known = seats.join(nodes, ["tree", "slot"], "left").withColumnRenamed("node", "top").withColumn("upper", none)
    for turn in range(sizes.agg(F.max("height")).first()[0] or 0):
        step = fanout**turn
        partners = Window.partitionBy("tree", F.expr(f"slot div {step * fanout}"), F.expr(f"slot % {step}")).orderBy("slot")
        before, after = (Window.unboundedPreceding, -1), (1, Window.unboundedFollowing)
        known = known.select(
            "*",
            F.array_join(F.collect_list("top").over(partners.rowsBetween(*before)), "").alias("left"),
            F.array_join(F.collect_list("top").over(partners.rowsBetween(*after)), "").alias("right"),
        )
        swaps, together = F.col("height") > turn, F.concat_ws("", "left", "top", "right")
        known = known.select(
            "tree", "slot", "width", "height",
            F.when(~swaps, F.col("top")).when(together != "", F.sha2(together, 256)).alias("top"),
            F.when(swaps, F.concat("upper", F.array(F.struct("left", "right")))).otherwise(F.col("upper")).alias("upper"),
        )
    return scratch.save(known.where("slot < width").select("tree", "slot", "top", "upper"))


def merkle_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    part: str = "source",
    carry: Sequence[str] = (),
    fanout: int = FANOUT,
    block_levels: int = BLOCK_LEVELS,
) -> DataFrame:
    """Digests and proofs of all rows of ``docs``; one row each.

    Returns doc_id, leaf, subroot (of the row's part), root (of the dataset), proof and the
    columns to ``carry`` along.  A proof lists, from the leaf up, the siblings to the
    left and to the right of the node on the way; ``folded_root`` checks a row against it.
    Leaves are ordered by doc_id, NULL first, and rows that share one by their digest; parts
    by the bytes of their name, NULL first.  NULLs have digests of their own, a row alone in
    its part is the part's root, and an empty table has no rows.  Other columns are not read.
    """
    scratch = Scratch(docs.sparkSession, "manifest")
    # A struct around the part makes NULL equal to NULL in groups and joins.
    leaves = docs.select(
        F.struct(F.col(part).alias("part")).alias("tree"),
        F.struct("doc_id", *[F.col(c) for c in carry]).alias("row"),
        record_digest(*[F.col(c) for c in fields]).alias("leaf"),
    )
    placed = number_rows(leaves, ["row.doc_id", "leaf"], ["tree"], name="place")
    size = fanout**block_levels
    gathered = placed.groupBy("tree", F.expr(f"(place - 1) div {size}").alias("slot")).agg(
        F.array_sort(F.collect_list(F.struct("place", "leaf", "row")), lambda a, b: (a["place"] - b["place"]).cast("int")).alias("rows")
    )
    blocks = scratch.save(
        gathered.select("tree", "slot", "rows.row", _subtree(F.col("rows.leaf"), block_levels, fanout).alias("levels"))
    )

    # The only block of a tree ends at its root; others go up to the top of the whole block.
    natural = F.size(F.filter("levels", lambda nodes: F.size(nodes) > 1))
    ends = blocks.select("tree", "slot", *[
        F.struct(height.alias("inner"), F.get(F.get("levels", height), F.lit(0)).alias("node")).alias(name)
        for name, height in (("short", natural), ("full", F.lit(block_levels)))
    ])
    last = blocks.groupBy("tree").agg(F.max("slot").alias("last"))
    end = F.when(F.col("last") == 0, F.col("short")).otherwise(F.col("full"))
    nodes = scratch.save(ends.join(last, "tree").select("tree", "slot", end.alias("end")).select("tree", "slot", "end.*"))
    trees = exchange_roots(nodes.drop("inner"), scratch, fanout)
    parts = number_rows(trees.where("slot = 0").select("tree", "top"), ["tree"], name="place")
    parts = scratch.save(parts.select("tree", F.col("top").alias("subroot"), (F.col("place") - 1).alias("part_slot")))
    tops = exchange_roots(parts.select(F.lit(0).alias("tree"), F.col("part_slot").alias("slot"), F.col("subroot").alias("node")), scratch, fanout)
    tops = tops.select(F.col("slot").alias("part_slot"), F.col("top").alias("root"), F.col("upper").alias("last"))

    known = nodes.select("tree", "slot", "inner").join(trees.drop("top"), ["tree", "slot"])
    known = known.join(parts, "tree").join(tops, "part_slot").select(
        "tree", "slot", "inner", "subroot", "root", F.concat("upper", "last").alias("upper")
    )

    def siblings(place: Column, level: Column) -> Column:
        own = F.floor(place / F.pow(F.lit(float(fanout)), level))
        first, row = own - own % fanout, F.get("levels", level)
        return F.struct(
            _run(row, first, fanout, lambda j: own % fanout > j).alias("left"),
            _run(row, first, fanout, lambda j: own % fanout < j).alias("right"),
        )

    inner = F.slice(F.array(*map(F.lit, range(block_levels))), F.lit(1), F.col("inner"))
    proved = F.transform(
        "row",
        lambda row, place: F.struct(
            row.alias("row"),
            F.get(F.get("levels", F.lit(0)), place).alias("leaf"),
            F.concat(F.transform(inner, lambda level: siblings(place, level)), F.col("upper")).alias("proof"),
        ),
    )
    rows = blocks.join(scratch.save(known), ["tree", "slot"]).select("subroot", "root", F.inline(proved))
    return rows.select("row.doc_id", "leaf", "subroot", "root", "proof", *[F.col("row")[c].alias(c) for c in carry])


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, with one tree per source."""
    return merkle_manifest(spark.read.parquet(table_path(data_dir, "documents")))
