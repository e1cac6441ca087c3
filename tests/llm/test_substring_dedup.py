"""Repeated passages against a count of all windows."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cooplens.llm import substring_dedup
from cooplens.llm.fm_index import FmIndex, repeated_spans


def plain_repeats(texts, window):
    """(words, removed words, digest of the others) of each text."""
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone)
        out.append((len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    return out


def check(docs, window, **options):
    rows = docs.collect()
    expected = Counter(zip([r["doc_id"] for r in rows], plain_repeats([r["text"] for r in rows], window)))
    got = substring_dedup.repeated_passages(docs, window, **options).collect()
    assert Counter((r["doc_id"], (r["n_words"], r["n_removed"], r["kept_sha256"])) for r in got) == expected
    texts = {(r["doc_id"], r["text"]) for r in rows}
    spans = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in got}
    for doc_id, text in [t for t in texts if t[1]][:50]:
        if sum(i == doc_id for i, _ in texts) == 1:
            assert hashlib.sha256(substring_dedup.kept_words(text, spans[doc_id])[0].encode()).hexdigest() in {
                r["kept_sha256"] for r in got if r["doc_id"] == doc_id}
    return got


def test_documents_equal_a_count_of_all_windows(spark, data_root):
    check(spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")), 35)


@pytest.mark.parametrize("frequent", [1000, 3])
def test_made_up_texts(spark, frequent):
    rng = np.random.default_rng(13)
    draw = lambda n, kinds=5000: " ".join(f"w{i}" for i in rng.integers(0, kinds, n))
    common, short = draw(60), draw(14)
    texts = [f"{draw(30)} {common} {draw(30)}" for _ in range(20)]
    texts += [f"{draw(40)} {short} {draw(40)}" for _ in range(20)]
    texts += [None, "", " ", "a", "a " * 300, "b c " * 100, common, common + "\n", f"\t{common}  ", draw(200, 2), draw(300, 3)]
    texts += [draw(9), "é x " * 50, texts[0], texts[0], " ".join(common.split()[5:40]), draw(5000) + " " + texts[3]]
    rows = [(i if i % 11 else None, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {c: F.lit("own") for c in ("digest", "seeds", "text_id", "of", "spans", "whole")})
    got = check(docs, 20, seed_words=6, frequent=frequent, shard_words=300)
    assert sum(r["n_removed"] > 0 for r in got) > 25
    assert substring_dedup.repeated_passages(docs.limit(0)).count() == 0


def test_backward_search_counts_patterns():
    rng = np.random.default_rng(14)
    for _ in range(30):
        codes = np.append(rng.integers(1, 5, 60), 0)
        index = FmIndex(codes, 16)
        text = "".join(map(str, codes))
        pattern = "".join(map(str, rng.integers(1, 5, rng.integers(1, 5))))
        low, high = np.zeros(1, int), np.full(1, len(codes))
        for c in reversed(pattern):
            low, high = index.extend(low, high, np.array([int(c)]))
        assert high[0] - low[0] == sum(text.startswith(pattern, i) for i in range(len(text)))


def test_matching_finds_all_repeated_windows():
    rng = np.random.default_rng(15)
    for least in (1, 3, 6):
        texts = [rng.integers(1, 4, n) for n in rng.integers(1, 20, 12)]
        codes = np.concatenate([np.append(t, 0) for t in texts])
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        begins = ends - [len(t) for t in texts]
        windows = [i for b, e in zip(begins, ends) for i in range(b, e - least + 1)]
        seen = Counter(tuple(codes[i:i + least]) for i in windows)
        _, first, last = repeated_spans(FmIndex(codes, 32), codes, begins, ends, least)
        assert {i for a, b in zip(first, last) for i in range(a, b - least + 1)} == {
            i for i in windows if seen[tuple(codes[i:i + least])] > 1}
