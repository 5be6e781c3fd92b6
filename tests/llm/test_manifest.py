"""Merkle proofs against a tree that is built in memory."""

from __future__ import annotations

import hashlib
import random
import zlib

from pyspark.sql import functions as F

from steerage.llm import manifest
from tests.conftest import sf_dir


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list]]:
    """The root, and for every node what stands beside its path: (on the right, hash) or None."""
    paths, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, w in enumerate(where):
            paths[i].append((w ^ 1 > w, nodes[w ^ 1]) if w ^ 1 < len(nodes) else None)
            where[i] = w >> 1
        nodes = [sha(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def fold(node: str, path: list) -> str:
    for step in path:
        node = sha(node) if step is None else sha(node, step[1]) if step[0] else sha(step[1], node)
    return node


def leaf(*values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))



def test_documents_match_a_tree_in_memory(spark):
    for sf in ("odd", "sf0.01"):
        rows = [tuple(r) for r in spark.read.parquet(f"{sf_dir(sf)}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()]
        langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
        groups = {x: sorted((r for r in rows if r[2] == x), key=lambda r: r[0]) for x in langs}
        trees = {x: tree([leaf(*r) for r in groups[x]]) for x in langs}
        (root, upper), want = tree([trees[x][0] for x in langs]), []
        for x, above in zip(langs, upper):
            for r, path in zip(groups[x], trees[x][1]):
                changed = r[3] is not None and zlib.crc32(str(r[0]).encode()) % 7 == 0
                folded = fold(leaf(*r[:3], r[3] + changed, r[4]) if changed else leaf(*r), path + above)
                want.append((r[0], leaf(*r), trees[x][0], root, sha(*(s[1] for s in path + above if s)), folded, folded == root))
        assert sorted(tuple(r) for r in manifest.document_proofs(spark, sf_dir(sf)).collect()) == sorted(want)


def test_missing_and_repeated_keys(spark):
    r = random.Random(1)
    keys = [None, None, 5, 6, 7, 63, 64, -3, -1 << 62, (1 << 62) + 1]
    rows = [(r.choice(keys), r.choice([None, "a", "", "b"]), f"{r.randrange(40):064x}", i) for i in range(3000)]
    leaves = spark.createDataFrame(rows, "key long, kind string, leaf string, place int").repartition(7)
    got = manifest.prove_leaves(leaves, "key", "kind", "leaf")
    folded = got.withColumn("folded", manifest.fold_proof(F.col("row.leaf"), F.col("proof"))).select("row.*", "subroot", "root", "folded").collect()
    kinds = sorted({x[1] for x in rows}, key=lambda x: (x is not None, x or ""))
    subroots = {k: tree([x[2] for x in sorted((x for x in rows if x[1] == k), key=lambda x: (x[0] is not None, x[0] or 0, x[2]))])[0] for k in kinds}
    root = tree([subroots[k] for k in kinds])[0]
    assert sorted(x.place for x in folded) == list(range(3000))
    assert all(x.root == x.folded == root and x.subroot == subroots[x.kind] for x in folded)


def test_one_leaf_and_none(spark):
    one = spark.createDataFrame([(1, "a", "f" * 64)], "key long, kind string, leaf string")
    row = manifest.prove_leaves(one, "key", "kind", "leaf").first()
    assert (row.root, row.subroot, row.proof) == ("f" * 64, "f" * 64, [])
    assert manifest.prove_leaves(one.limit(0), "key", "kind", "leaf").count() == 0
