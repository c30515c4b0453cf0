"""Nearest neighbours by stable projections, a kd-tree and a chi-squared stopping test.

Vectors get one more coordinate that makes the largest inner product the smallest
distance.  A few Gaussian (2-stable) projections index them in a kd-tree.  A query takes its
neighbours among the projections in the order of their distance there and computes their exact
scores.  The squared projected distance over the squared true distance is chi-squared; so the
search stops once a vector nearer than the worst one found would most likely have been met.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payframe.session import Scratch
from payframe.sources.tables import table_path

#: Projections; an even number gives the chi-squared distribution a closed form.
PROJECTIONS = 16
#: Vectors of one kd-tree, queries that search it in one task, and vectors of a leaf.
TREE_VECTORS, TASK_QUERIES, LEAF = 65_536, 2048, 256
#: Chance that a neighbour as far as the worst one found has been met when a search stops.
#: Nearer ones are met with a larger chance, so more than this share of all is found.
CONFIDENCE = 0.85
#: Growth of the squared radius within which projections are looked up.
WIDEN = 1.25


def chi_squared_cdf(x: np.ndarray, freedom: int) -> np.ndarray:
    """Chi-squared distribution function for an even number of degrees of freedom."""
    half = np.minimum(np.asarray(x, dtype=float) / 2, 700.0)
    return 1 - np.exp(-half) * sum(half**i / math.factorial(i) for i in range(freedom // 2))


def stopping_ratio(freedom: int, confidence: float) -> float:
    """Ratio of squared distances at which the stopping test holds."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_squared_cdf(middle, freedom) < confidence else (low, middle)
    return high


def kd_leaves(points: np.ndarray, size: int = LEAF) -> list[np.ndarray]:
    """Rows of each leaf of a kd-tree that halves the widest side at its median."""
    leaves, waiting = [], [np.arange(len(points))]
    while waiting:
        rows = waiting.pop()
        if len(rows) <= size:
            leaves.append(rows)
            continue
        side = np.ptp(points[rows], axis=0).argmax()
        rows = rows[np.argpartition(points[rows, side], len(rows) // 2)]
        waiting += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
    return leaves


def search_tree(
    vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, queries: np.ndarray, own: np.ndarray,
    largest: float, k: int, confidence: float,
) -> tuple[list[tuple[np.ndarray, np.ndarray]], int]:
    """(ids, scores) of each query's ``k`` best vectors, but for the row numbered ``own``, and how many were scored.

    ``largest`` is the largest squared length of all vectors, also of other trees.
    """
    axes = np.random.default_rng(7).standard_normal((vectors.shape[1] + 1, PROJECTIONS))
    rest = np.sqrt(np.maximum(0, largest - (vectors**2).sum(axis=1)))
    points = vectors @ axes[:-1] + rest[:, None] * axes[-1]
    leaves = kd_leaves(points)
    # Rows are stored leaf by leaf.
    order = np.concatenate([np.empty(0, np.int64), *leaves])
    vectors, ids, rows, points = vectors[order], ids[order], rows[order], points[order]
    edges = np.concatenate([[0], np.cumsum([len(leaf) for leaf in leaves])])
    spans = [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]
    low = np.array([points[span].min(axis=0) for span in spans])
    high = np.array([points[span].max(axis=0) for span in spans])
    lengths = (points**2).sum(axis=1)
    ratio = stopping_ratio(PROJECTIONS, confidence)
    found, scored = [], 0
    for query, number, at in zip(queries, own, queries @ axes[:-1]):
        gap = (np.maximum(0, np.maximum(low - at, at - high)) ** 2).sum(axis=1)
        length = float((query**2).sum()) + largest
        best, scores = np.empty(0, np.int64), np.empty(0)
        away, opened, inner = np.full(len(points), math.inf), 0, -1.0
        order = np.argsort(gap, kind="stable")
        reach = gap[order]
        outer = reach[0]
        while True:
            # Look up the leaves that the radius reaches and score the vectors in the new ring.
            last = int(np.searchsorted(reach, outer, side="right"))
            for leaf in order[opened:last]:
                span = spans[leaf]
                away[span] = lengths[span] - 2 * (points[span] @ at) + at @ at
            opened = max(opened, last)
            ring = np.flatnonzero((away > inner) & (away <= outer))
            ring = ring[rows[ring] != number]
            scored += len(ring)
            close = vectors[ring] @ query
            if len(best) == k:
                ring = ring[close >= scores[-1] - 1e-9 * length]
            elif len(ring) > k:
                ring = ring[close >= np.partition(close, -k)[-k] - 1e-9 * length]
            # Summed row by row, equal vectors have equal scores.
            new = (vectors[ring] * query).sum(axis=1)
            best, scores = np.concatenate([best, ring]), np.concatenate([scores, new])
            top = np.lexsort((ids[best], -scores))[:k]
            best, scores, inner = best[top], scores[top], outer
            enough = math.inf
            if len(best) == k:
                enough = ratio * max(length - 2 * scores[-1], 1e-9 * length)
            if inner >= enough or (opened == len(leaves) and inner >= away.max()):
                break
            outer = min(enough, max(inner * WIDEN, ratio * length / 64))
        found.append((ids[best], scores))
    return found, scored


def nearest_neighbours(
    vectors: DataFrame, queries: str = "vec_id % 20 = 0", k: int = 20, confidence: float = CONFIDENCE
) -> DataFrame:
    """The ``k`` rows with the largest inner product with each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` is the SQL condition of the
    query rows.  Every row but the query's own is a candidate.  Rows take no part if their
    vec_id or vector is null, or the vector is zero or holds a null or non-finite number;
    vectors of different lengths are never compared.  Returns query_id, rank (from 1, ties
    to the smaller vec_id), vec_id and score.  Repeated query rows are searched once each
    and give repeated results.
    """
    usable = F.expr(
        "vec_id is not null and exists(embedding, x -> x != 0)"
        " and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
    )
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(usable)
    rows = rows.select("*", F.monotonically_increasing_id().alias("row"), F.size("embedding").alias("width"))
    rows = Scratch(vectors.sparkSession, "neighbours").save(rows)
    asked = rows.where(queries)
    squared = F.expr("aggregate(embedding, 0D, (sum, x) -> sum + x * x)")
    n, largest = rows.agg(F.count("*"), F.max(squared)).first()
    trees, tasks = max(1, math.ceil(n / TREE_VECTORS)), max(1, math.ceil(asked.count() / TASK_QUERIES))

    def part(count: int):
        return F.pmod(F.xxhash64("row"), F.lit(count)).cast("int")

    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    keys = ["width", "tree", "task"]
    indexed = rows.withColumn("tree", part(trees)).withColumn("task", every(tasks))
    # Both sides come from one table; with columns of its own, none of the queries' is taken for unused.
    asked = asked.select(*[F.col(c).alias(c) for c in asked.columns])
    asked = asked.withColumn("task", part(tasks)).withColumn("tree", every(trees))

    def matrix(table: pa.Table) -> np.ndarray:
        flat = table.column("embedding").combine_chunks().flatten().to_numpy()
        return flat.reshape(len(table), -1)

    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(index) and len(queries):
            columns = [index.column(c).to_numpy() for c in ("vec_id", "row")]
            own = queries.column("row").to_numpy()
            found, _ = search_tree(matrix(index), *columns, matrix(queries), own, largest, k, confidence)
        sizes = [len(ids) for ids, _ in found]
        together = functools.partial(np.concatenate, dtype=None)
        return pa.table(
            {
                "query_row": np.repeat(queries.column("row").to_numpy()[: len(found)], sizes),
                "query_id": np.repeat(queries.column("vec_id").to_numpy()[: len(found)], sizes),
                "vec_id": together([np.empty(0, np.int64), *(ids for ids, _ in found)]),
                "score": together([np.empty(0), *(scores for _, scores in found)]),
            }
        )

    schema = "query_row bigint, query_id bigint, vec_id bigint, score double"
    found = indexed.groupBy(keys).cogroup(asked.groupBy(keys)).applyInArrow(search, schema)
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding, among all embeddings."""
    return nearest_neighbours(spark.read.parquet(table_path(data_dir, "embeddings")))
