"""The Merkle manifest against a plain recursive version."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cooplens.llm import manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sha(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(values):
    return sha("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def plain_tree(leaves):
    """The root of some digests, and each one's siblings by level as (left, right)."""
    proofs, level = [[] for _ in leaves], [(d, [i]) for i, d in enumerate(leaves)]
    while len(level) > 1:
        above = []
        for at in range(0, len(level), 8):
            run = level[at:at + 8]
            for i, (_, below) in enumerate(run):
                for leaf in below:
                    proofs[leaf].append(("".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1:])))
            above.append((sha(d for d, _ in run), [leaf for _, below in run for leaf in below]))
        level = above
    return level[0][0], proofs


def plain_manifest(rows):
    """``rows``: (doc_id, source, lang, n_chars, text, text that arrived)."""
    groups = defaultdict(list)
    for r in rows:
        groups[r[2]].append((r[0] is not None, r[0] or 0, plain_leaf(r[:5]), plain_leaf((*r[:4], r[5]))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [plain_tree([d for _, _, d, _ in sorted(groups[g])]) for g in names]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    out = []
    for name, (subroot, proofs), top in zip(names, trees, tops):
        for (known, doc_id, leaf, given), proof in zip(sorted(groups[name]), proofs):
            folded = given
            for left, right in proof + top:
                folded = sha((left, folded, right))
            beside = sha(left + right for left, right in proof + top)
            out.append((doc_id if known else None, leaf, subroot, root, beside, folded, folded == root))
    return sorted(out, key=str)


def check(spark, rows):
    docs = spark.createDataFrame([(r[0], r[4], r[2], r[1], r[3], r[5]) for r in rows], DOCS + ", arrived string")
    docs = docs.withColumns({c: F.lit("own") for c in ("leaf", "group", "number", "tree", "key", "path")})
    got = manifest.manifest(docs, received={"text": "arrived"}).drop("proof").collect()
    assert sorted(map(tuple, got), key=str) == plain_manifest(rows)


def test_proofs_equal_plain_trees(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    rows = [(r["doc_id"], r["source"], r["lang"], r["n_chars"], r["text"],
             r["text"].lower() if r["text"] and r["doc_id"] and r["doc_id"] % 3 == 0 else r["text"])
            for r in docs.collect()]
    # Groups of one row, of one run, and with a last run of one; rows without id; repeated rows.
    rows += [(i, None, lang, None, t, t) for lang, n in (("one", 1), ("eight", 8), ("nine", 9), ("é", 65))
             for i, t in zip(range(n), ["", None, "É x", "a" * 100_000] * 20)]
    rows += [(None, "a", "nine", 1, "x", "y"), (5, "b", "nine", 2, "x", None), (5, "b", "nine", 2, "x", "x")] * 2
    check(spark, rows)


@pytest.mark.parametrize("n", [1, 3, 70])
def test_a_single_group(spark, n):
    check(spark, [(i, "s", None, i, f"T {i}", f"T {i % 60}") for i in range(n)])


def test_many_groups_and_none(spark, monkeypatch):
    monkeypatch.setattr(manifest, "MAX_BROADCAST_NODES", 3)
    check(spark, [(i, "s", f"g{i % 150}", i, "t", "t") for i in range(400)])
    empty = spark.createDataFrame([], DOCS)
    assert manifest.manifest(empty).count() == 0
