"""Near-duplicate documents by SuperMinHash signatures, banding and verified links.

Equal texts are one node.  A node's signature is cut into bands, and nodes that agree in a
whole band meet in a bucket.  Large groups are joined cheaply first: a bucket names one
hub, and only members outside the hub's component are compared with it, on their full
shingle sets.  Confirmed links join components.  Then every bucket that still spans several
components is searched to the end: each member is compared with all others until it has
joined them, so that no link between members of a bucket is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payframe.llm.shingles import mix64, shingle_hashes, text_slices
from payframe.llm.superminhash import signatures
from payframe.session import Scratch
from payframe.sources.tables import table_path

#: 32 bands of 4 slots: two sets at similarity 0.75 miss each other once in 200,000 times.
BANDS, BAND_SLOTS = 32, 4
#: Shingles that a block of a bucket's members holds, where a member counts as MEMBER_COST more.
BLOCK_SHINGLES, MEMBER_COST = 1_000_000, 1000
#: Links that one task joins at once, 16 bytes each.
TASK_LINKS = 1_000_000


def _sketches(rows: DataFrame, words: int) -> DataFrame:
    """Replace ``text`` by n_shingles and the keys of its bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in text_slices(batch.column("text")):
                hashes, bounds = shingle_hashes(texts, words)
                slots = signatures(hashes, bounds, BANDS * BAND_SLOTS).reshape(-1, BANDS, BAND_SLOTS)
                keys = np.arange(BANDS, dtype=np.uint64)[None, :]
                for k in range(BAND_SLOTS):
                    keys = mix64(keys * np.uint64(31) + slots[:, :, k])
                edges = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS)
                part = batch.slice(start, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("digest"),
                        pa.array(np.diff(bounds)),
                        pa.ListArray.from_arrays(edges, pa.array(keys.reshape(-1).view(np.int64))),
                    ],
                    ["doc_id", "digest", "n_shingles", "bands"],
                )
                start += len(texts)

    schema = "doc_id bigint, digest binary, n_shingles bigint, bands array<bigint>"
    return rows.select("doc_id", "digest", "text").mapInArrow(run, schema)


def _shingle_sets(texts: DataFrame, words: int) -> DataFrame:
    """``node`` and its full set of shingle hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in text_slices(batch.column("text")):
                hashes, bounds = shingle_hashes(part, words)
                sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))
                nodes = batch.column("node").slice(start, len(part))
                yield pa.RecordBatch.from_arrays([nodes, sets], ["node", "shingles"])
                start += len(part)

    return texts.select("node", "text").mapInArrow(run, "node bigint, shingles array<bigint>")


def _members(nodes: DataFrame) -> DataFrame:
    """``nodes`` by the keys of their buckets."""
    return nodes.select("node", "label", "n_shingles", F.explode("bands").alias("key"))


def _open_nodes(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """The nodes that share a band with a node of another component."""
    members = _members(nodes)
    shared = members.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    shared = scratch.save(shared.where("low < high").select("key"))
    met = members.join(shared, "key", "left_semi").select("node").distinct()
    return scratch.save(nodes.join(met, "node", "left_semi"))


def _candidates(nodes: DataFrame, order: Column, scratch: Scratch) -> DataFrame:
    """Pairs (a, b) of a bucket's hub, its first member by ``order``, and members outside the hub's component."""
    members = _members(nodes)
    hub = F.min_by(F.struct("node", "label", "n_shingles"), order)
    hubs = (
        members.groupBy("key")
        .agg(F.min("label").alias("low"), F.max("label").alias("high"), hub.alias("hub"))
        .where("low < high")
        .select("key", "hub")
    )
    near = F.least("n_shingles", "hub.n_shingles") * 100 >= F.greatest("n_shingles", "hub.n_shingles") * 75
    pairs = members.join(scratch.save(hubs), "key").where((F.col("label") != F.col("hub.label")) & near)
    return pairs.select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep the pairs whose full sets have a similarity of 0.75 or more."""
    sides = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("node"))
    needed = scratch.save(sides.select("node").distinct())
    both = sides.join(sets.join(needed, "node", "left_semi"), "node").groupBy("a", "b").agg(F.collect_list("shingles").alias("sets"))
    shared = F.size(F.array_intersect(F.col("sets")[0], F.col("sets")[1]))
    union = F.size(F.col("sets")[0]) + F.size(F.col("sets")[1]) - shared
    return both.where(shared * 100 >= union * 75).select("a", "b")


def _linkable(nodes: DataFrame, sets: DataFrame, scratch: Scratch) -> DataFrame:
    """The nodes that can have a link to another component, with the shingles they share with others.

    A link takes three quarters of a node's shingles, all of which the other component holds too.
    """
    held = nodes.select("node", "label").join(sets, "node").select("node", "label", F.explode("shingles").alias("shingle"))
    shared = held.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    shared = scratch.save(shared.where("low < high").select("shingle"))
    kept = held.join(shared, "shingle", "left_semi").groupBy("node").agg(F.collect_list("shingle").alias("shingles"))
    return scratch.save(nodes.join(kept, "node").where(F.size("shingles") * 100 >= F.col("n_shingles") * 75))


def _cell_links(cell: pa.Table) -> pa.Table:
    """Links (a, b) between the components that a cell's nodes belong to.

    Each node, smallest set first, is compared with all others until one component is left.
    """
    sizes, label = cell["n_shingles"].to_numpy(), cell["label"].to_numpy().copy()
    bounds = np.cumsum([0, *pc.list_value_length(cell["shingles"]).to_pylist()])
    distinct, shingles = np.unique(pc.list_flatten(cell["shingles"]).to_numpy(), return_inverse=True)
    held = np.zeros(len(distinct), dtype=np.int32)
    links = []
    for i in np.argsort(sizes, kind="stable"):
        if (label == label[i]).all():
            break
        own = shingles[bounds[i] : bounds[i + 1]]
        held[own] = 1
        shared = np.add.reduceat(held[shingles], bounds[:-1])
        held[own] = 0
        near = (shared * 100 >= (sizes + sizes[i] - shared) * 75) & (label != label[i])
        met = np.unique(label[near])
        links += [(label[i], other) for other in met]
        label[np.isin(label, met)] = label[i]
    a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _remaining_links(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Links (a, b) between components, from all pairs of ``nodes`` that share a bucket.

    The members of a large bucket are dealt to blocks, and every two blocks meet in a cell,
    so that no task holds the whole bucket.
    """
    members = _members(nodes)
    blocks = F.ceil(F.sum(F.col("n_shingles") + MEMBER_COST) / BLOCK_SHINGLES)
    buckets = members.groupBy("key").agg(
        F.min("label").alias("low"), F.max("label").alias("high"), F.least(blocks, F.count("*")).alias("blocks")
    )
    buckets = scratch.save(buckets.where("low < high").select("key", "blocks"))
    dealt = members.join(buckets, "key").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    cells = dealt.where("blocks = 1 or block != other").select(
        "node", "key", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")
    )
    filled = cells.join(nodes.select("node", "label", "n_shingles", "shingles"), "node")
    return filled.groupBy("key", "first", "second").applyInArrow(_cell_links, "a bigint, b bigint")


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over the links (a, b) of one task: each node but the roots, and its root."""
    links = pa.Table.from_batches(batches, pa.schema([("a", pa.int64()), ("b", pa.int64())]))
    nodes, ends = np.unique(np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()]), return_inverse=True)
    a, b = ends[: len(links)], ends[len(links) :]
    root = np.arange(len(nodes))
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    led = np.flatnonzero(root != np.arange(len(nodes)))
    for i in range(0, len(led), 100_000):
        some = led[i : i + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(nodes[some]), pa.array(nodes[root[some]])], ["a", "b"])


def connected_components(links: DataFrame, scratch: Scratch, task_links: int = TASK_LINKS) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node but the roots.

    Each task joins about ``task_links`` links (``a``, ``b``) by union-find.  While nodes
    still have links from several tasks, each pass points the larger neighbours of every
    node, then the smaller ones, to the smallest of them, and the tasks join what results.
    """
    links = scratch.save(links.select("a", "b"))
    ends = F.explode(F.array(*[F.struct(F.col(c).alias("node"), F.lit(up).alias("up")) for c, up in (("a", 1), ("b", 0))]))
    while True:
        tasks = 1 + links.count() // task_links
        links = scratch.save(links.coalesce(tasks).mapInArrow(_joined, "a bigint, b bigint"))
        seen = links.select(ends.alias("end")).groupBy("end.node").agg(F.sum("end.up").alias("up"), F.count("*").alias("n"))
        if tasks == 1 or not seen.where("up > 0 and n > 1").agg(F.count("*")).first()[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        both = links.union(links.select("b", "a"))
        least = scratch.save(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = scratch.save(large.distinct())
        least = scratch.save(large.groupBy("a").agg(F.min("b").alias("least")))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = scratch.save(small.union(least).where("a != b").distinct())


def _relabelled(nodes: DataFrame, links: DataFrame, scratch: Scratch) -> DataFrame:
    """``nodes`` after the components with the labels (a, b) of each link have joined."""
    links = scratch.save(links)
    if links.isEmpty():
        return nodes
    roots = connected_components(links, scratch)
    joined = nodes.join(roots.toDF("label", "root"), "label", "left")
    return scratch.save(joined.withColumn("label", F.coalesce("root", "label")).drop("root"))


def mark_near_duplicates(docs: DataFrame, words: int = 5) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) by links of similarity 0.75 or more on word shingles.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable), kept
    (doc_id = component_id) and text_sha256, one row per input row.  Texts without words, empty or null
    are linked with nothing.  A null doc_id is never a component_id while its component
    holds another.  Other columns are not read.
    """
    scratch = Scratch(docs.sparkSession, "near-dedup")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    rows = scratch.save(_sketches(texts, words))
    nodes = scratch.save(
        rows.where("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.any_value("n_shingles").alias("n_shingles"),
            F.any_value("bands").alias("bands"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )

    # Only nodes that share a bucket can ever be linked; only they need their full sets.
    labelled = opened = _open_nodes(nodes.withColumn("label", F.col("node")), scratch)
    contents = texts.groupBy("digest").agg(F.any_value("text").alias("text"))
    sets = scratch.save(_shingle_sets(contents.join(labelled.select("digest", "node"), "digest"), words))

    # A typical member links most of a group of copies; the smallest set is in reach of
    # members that hold the same long passage but are too far from each other.
    for order in (F.xxhash64("node"), F.struct("n_shingles", F.xxhash64("node"))):
        pairs = scratch.save(_candidates(opened, order, scratch))
        label = labelled.select("node", "label")
        ends = _confirmed(pairs, sets, scratch).join(label.toDF("a", "label_a"), "a").join(label.toDF("b", "label_b"), "b")
        labelled = _relabelled(labelled, ends.select(F.col("label_a").alias("a"), F.col("label_b").alias("b")), scratch)
        opened = _open_nodes(labelled, scratch)
    labelled = _relabelled(labelled, _remaining_links(_linkable(opened, sets, scratch), scratch), scratch)

    placed = nodes.join(labelled.select("node", "label"), "node", "left").select(
        "digest", "first_id", F.coalesce("label", "node").alias("label")
    )
    smallest = scratch.save(placed.groupBy("label").agg(F.min("first_id").alias("component_id")))
    component = scratch.save(placed.join(smallest, "label").select("digest", "component_id"))
    linked = rows.where("n_shingles > 0").join(component, "digest")
    alone = rows.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    return (
        linked.unionByName(alone, allowMissingColumns=True)
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        .withColumn("text_sha256", F.lower(F.hex("digest")))
        .select("doc_id", "n_shingles", "component_id", "kept", "text_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near-duplicates among all documents."""
    return mark_near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
