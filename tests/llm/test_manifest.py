"""Merkle manifests against trees built one node at a time."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from payframe.llm.manifest import folded_root, merkle_manifest, proof_digest

COLUMNS = "doc_id bigint, source string, lang string, n_chars int, text string, leaf string, root int"


def _sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _leaf(row):
    return _sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def _tree(nodes, fanout):
    """(root, proof of each node) of a list of nodes."""
    proofs, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for proof, i in zip(proofs, at):
            start = i - i % fanout
            proof.append(("".join(level[start:i]), "".join(level[i + 1 : start + fanout])))
        level = [_sha(*level[i : i + fanout]) for i in range(0, len(level), fanout)]
        at = [i // fanout for i in at]
    return level[0], proofs


@pytest.mark.parametrize("fanout, block_levels", [(3, 7), (3, 1), (2, 2), (3, 2)])
def test_manifest_equals_trees_built_node_by_node(spark, fanout, block_levels):
    # Made-up rows: parts of very different sizes, NULLs everywhere, repeated rows and doc_ids.
    sizes = {"a": 61, None: 5, "é": 27, "b": 1, "": 4, "B": 10, "zz": 9}
    rows = [(i * 7 % 101, part, "en", i, f"text {i}\n", "x", i) for part, n in sizes.items() for i in range(n)]
    rows += [(None, "a", None, None, None, None, None)] * 2 + [(3, "a", "é", 1, "", None, 1)] * 3
    docs = spark.createDataFrame(rows, COLUMNS)
    parts: dict = {}
    for row in rows:
        parts.setdefault(row[1], []).append(row)
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {}
    for part in order:
        leaves = sorted((r[0] if r[0] is not None else -1, _leaf(r)) for r in parts[part])
        trees[part] = (leaves, *_tree([leaf for _, leaf in leaves], fanout))
    root, tops = _tree([trees[part][1] for part in order], fanout)
    want = sorted(
        (doc_id, leaf, trees[part][1], root, tuple(proof + top))
        for part, top in zip(order, tops)
        for (doc_id, leaf), proof in zip(trees[part][0], trees[part][2])
    )
    found = merkle_manifest(docs, carry=["n_chars"], fanout=fanout, block_levels=block_levels)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof", "n_chars"]
    got = [(-1 if r.doc_id is None else r.doc_id, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in found.collect()]
    assert sorted(got) == want

    checked = found.select("proof", folded_root(F.col("leaf"), F.col("proof")).alias("genuine"), "root",
                           folded_root(F.sha2(F.lit("other"), 256), F.col("proof")).alias("forged"),
                           proof_digest(F.col("proof")).alias("digest")).collect()
    assert all(r.genuine == r.root != r.forged for r in checked)
    assert all(r.digest == _sha(*["".join(level) for level in r.proof]) for r in checked)


def test_manifest_of_one_row_and_of_none(spark):
    row = (1, "a", "en", 3, "abc", None, None)
    docs = spark.createDataFrame([row], COLUMNS)
    found = merkle_manifest(docs).collect()
    assert [tuple(r) for r in found] == [(1, _leaf(row), _leaf(row), _leaf(row), [])]
    assert merkle_manifest(docs.limit(0)).count() == 0
