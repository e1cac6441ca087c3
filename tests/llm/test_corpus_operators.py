"""The corpus operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import re
import textwrap
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cooplens.llm import exact_dedup, licences, mixing, packing, simhash, url_filter, vector_search

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def docs_of(spark, texts, sources=None):
    """Documents numbered from 0."""
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, None, s, None) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def odd_docs(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))


def blank_runs_joined(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


# Exact copies

def check_copies(rows):
    classes = defaultdict(list)
    for r in rows:
        classes[blank_runs_joined(r["text"])].append(r["doc_id"])
    for r in rows:
        ids = classes[blank_runs_joined(r["text"])]
        known = [i for i in ids if i is not None]
        first = min(known) if known else None
        assert (r["keep_id"], r["group_size"], r["kept"]) == (first, len(ids), r["doc_id"] == first)
        assert r["text_sha256"] == hashlib.sha256(blank_runs_joined(r["text"]).encode()).hexdigest()


def test_copies_equal_a_plain_grouping(odd_docs):
    check_copies(exact_dedup.mark_copies(odd_docs).collect())


def test_texts_with_colliding_hashes_stay_apart(spark):
    docs = docs_of(spark, ["a  b", "a b", "a c", "", None, " ", "\u00a0", "a\tb", "x" * 200_000])
    same = lambda body: F.lit("same hash").cast("binary")
    check_copies(exact_dedup.mark_copies(docs, hash_text=same).collect())


def test_one_document_of_each_class_stays(odd_docs):
    kept = exact_dedup.without_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [blank_runs_joined(r["text"]) for r in kept.collect()]
    assert len(texts) == len(set(texts))
    assert set(texts) == {blank_runs_joined(r["text"]) for r in odd_docs.collect()}


def test_repeated_and_missing_ids_leave_one_row_of_each_text(spark):
    texts = ["one two three four five six seven", "another text without any copy of it", None]
    rows = [(i, t) for n, t in enumerate(texts) for i in ([n, n, n + 5, None], [None] * 3)[n % 2]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for left in (exact_dedup.without_copies(docs), simhash.without_near_copies(docs)):
        assert sorted(map(tuple, left.collect()), key=str) == sorted(
            [(0, texts[0]), (None, texts[1]), (2, None)], key=str)


# Near copies

def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, max_bits):
    """Smallest position reachable, by comparing all pairs."""
    label = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_near_copies_equal_a_comparison_of_all_pairs(odd_docs):
    rows = sorted(simhash.near_copies(odd_docs).collect())
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    prints = [plain_fingerprint(texts[r["doc_id"]]) for r in rows]
    assert [r["fingerprint"] for r in rows] == [f"{p:016x}" for p in prints]
    expected = [rows[i]["doc_id"] for i in plain_components(prints, 4)]
    assert [r["component_id"] for r in rows] == expected


@pytest.mark.parametrize("list_part", [simhash.LIST_PART, 5])
def test_links_connect_chains_and_dense_groups(spark, list_part):
    rng = np.random.default_rng(1)
    # A chain in which each value differs from the last in four bits, and values near one centre.
    chain = [0]
    for step in range(15):
        chain.append(chain[-1] ^ (0b1111 << 4 * step))
    centre = int(rng.integers(1 << 62))
    dense = [centre ^ sum(1 << int(b) for b in set(rng.integers(0, 64, 3))) for _ in range(60)]
    prints = sorted(set(chain + dense))
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = simhash.near_links(spark.createDataFrame(signed, "print long"), 4, list_part).collect()
    place = {s[0]: i for i, s in enumerate(signed)}
    label = list(range(len(prints)))
    for link in links:
        low, high = sorted((label[place[link["a"]]], label[place[link["b"]]]))
        assert (prints[place[link["a"]]] ^ prints[place[link["b"]]]).bit_count() <= 4
        label = [low if x == high else x for x in label]
    assert label == plain_components(prints, 4)


def test_a_repeated_id_takes_no_other_text_along(spark):
    near = "one two three four five six seven eight nine ten"
    rows = [(1, near), (5, near.upper()), (5, "quite another text that has no copy"), (5, None), (None, near)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = simhash.without_near_copies(docs).collect()
    # The copy without an id goes as well.
    assert sorted(map(tuple, left), key=str) == sorted((rows[0], rows[2], rows[3]), key=str)


def test_a_long_text_is_hashed_in_blocks(monkeypatch):
    text = " ".join(f"w{i % 97} v{i % 31}" for i in range(500))
    whole = simhash.fingerprint(text, 4)
    monkeypatch.setattr(simhash, "HASH_BLOCK", 7)
    assert simhash.fingerprint(text, 4) == whole
    assert whole & (2 ** 64 - 1) == plain_fingerprint(text)


# Mixing

def plain_targets(sizes):
    """Share out by weight, cut at three times the size, and share the excess again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    capped, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in capped]
        left = total - sum(capped.values())
        share = {s: left * weight[s] / sum(weight[t] for t in free) for s in free}
        over = {s: 3 * sizes[s] for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return {**capped, **share}
        capped.update(over)


def test_mix_meets_the_targets(odd_docs):
    source = {r["doc_id"]: r["source"] for r in odd_docs.collect()}
    rows = mixing.mixed_sizes(odd_docs).collect()
    again = mixing.mixed_sizes(odd_docs.repartition(5)).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))
    assert len(rows) == len(source)
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[source[r["doc_id"]]] += r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    targets = plain_targets(sizes)
    for r in rows:
        name = source[r["doc_id"]]
        assert r["source_size"] == sizes[name]
        assert r["target"] == pytest.approx(targets[name])
        assert abs(taken[name] - targets[name]) <= 1


def test_mixed_documents_repeat_what_the_sizes_say(odd_docs):
    words = lambda text: len((text or "").split())
    taken = {r["doc_id"]: r["taken"] for r in mixing.mixed_sizes(odd_docs).collect()}
    mixed = mixing.mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns
    got = Counter()
    for r in mixed.collect():
        got[r["doc_id"]] += words(r["text"].encode() if r["text"] else b"")
    assert {i: n for i, n in got.items() if n} == {i: n for i, n in taken.items() if n}


def test_targets_next_to_whole_epochs_lose_nothing(spark):
    """Random source sizes, and sizes whose targets are just below, at and above whole epochs."""
    rng = np.random.default_rng(8)
    cases = [(10, 21, 28), (10, 20, 30), (10, 19, 31), (1, 5, 300), (60, 3, 3)]
    cases += [tuple(rng.integers(1, 60, rng.integers(2, 5)).tolist()) for _ in range(6)]
    for case in cases:
        sizes = dict(zip("abcde", case))
        texts, sources = zip(*[("w" if n % 3 else "w #", s) for s, size in sizes.items() for n in range(size)])
        docs = docs_of(spark, list(texts), list(sources))
        words = Counter()
        for text, s in zip(texts, sources):
            words[s] += len(text.split())
        targets = plain_targets(words)
        taken, mixed = Counter(), Counter()
        for r in mixing.mixed_sizes(docs).collect():
            taken[sources[r["doc_id"]]] += r["taken"]
        for r in mixing.mixed_documents(docs).select("source", "text").collect():
            mixed[r["source"]] += len(r["text"].split())
        for s, target in targets.items():
            assert abs(taken[s] - target) <= 2, (case, s)
            assert abs(mixed[s] - target) <= 2, (case, s)


def test_documents_with_the_smallest_keys_are_taken(spark, odd_docs):
    """Against a plain sort by key with running totals."""
    keyed = odd_docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), mixing.sampling_key(
        F.col("doc_id"), mixing.quality_weight("text")).alias("key")).collect()
    sizes = Counter()
    for r in keyed:
        sizes[r["source"]] += r["size"]
    targets, expected = plain_targets(sizes), {}
    for source, target in targets.items():
        epochs, rest = divmod(round(target), max(1, sizes[source]))
        for r in sorted((r for r in keyed if r["source"] == source), key=lambda r: r["key"]):
            part = min(r["size"], rest)
            rest -= part
            expected[r["doc_id"]] = epochs * r["size"] + part
    assert {r["doc_id"]: r["taken"] for r in mixing.mixed_sizes(odd_docs).collect()} == expected


def test_rows_without_id_share_the_end_of_a_budget(spark):
    rows = [(None, "one two three", None, s, None) for s in ("a", "a", "b", "b")]
    mixed = mixing.mixed_sizes(spark.createDataFrame(rows, DOCS)).collect()
    assert sum(r["taken"] for r in mixed) == pytest.approx(12, abs=4)


# Packing

def test_packed_ids_equal_the_tokenizer(spark, odd_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    own = docs_of(spark, [None, "", "Don't stop, it's 12:30!", "<|endoftext|> a", "É e\u0301 ǅ \u212a İ",
                          "a\u00a0b\u2003c\x0bd", "x.y'll '' 's.", "word " * 9000, "a \x01 b\x01c \u0301 \x01\x02"])
    docs = own.withColumn("doc_id", -1 - F.col("doc_id")).unionByName(odd_docs)
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    pieces = defaultdict(list)
    sequences = defaultdict(list)
    for r in packing.pack_documents(docs, group_chars=300_000).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == texts.keys()
    for doc_id, parts in pieces.items():
        parts.sort(key=lambda r: r["start"])
        ids = [int(i) for p in parts for i in np.frombuffer(p["ids"], "<u4")]
        assert ids == tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [1]
        assert [p["start"] for p in parts] == list(np.cumsum([0] + [p["length"] for p in parts])[:-1])
        assert all(p["doc_tokens"] == len(ids) and len(p["ids"]) == 4 * p["length"] for p in parts)
    fill = []
    for parts in sequences.values():
        parts.sort()
        ends = np.cumsum([n for _, n in parts])
        assert [o for o, _ in parts] == [0, *ends[:-1]] and ends[-1] <= 2048
        fill.append(ends[-1])
    assert sum(fill) / (2048 * len(fill)) > 0.95


def test_forgetting_words_does_not_change_ids(monkeypatch):
    import pyarrow as pa
    from cooplens.llm import tokens

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    batches = [pa.array([" ".join(f"w{chr(97 + i % 26)}{chr(97 + (i * k) % 26)}" for i in range(40)), "", None])
               for k in range(12)]
    whole = tokens.WordEncoder(path)
    expected = [whole.encode(b, 1) for b in batches]
    for most in (1, 40, 90):
        monkeypatch.setattr(tokens, "MAX_CACHED_WORDS", most + 40)
        small = tokens.WordEncoder(path)
        for batch, (ids, ends) in zip(batches, expected):
            got = small.encode(batch, 1)
            assert got[0].tolist() == ids.tolist() and got[1].tolist() == ends.tolist()


def test_words_encoded_together_have_their_own_ids():
    from cooplens.llm import tokens

    encoder = tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain = ["don't", "\u0301x", "a\u00a0b", "\u00a0", "12:30", "\x02", "'s", "\u212a", "<|endoftext|>"]
    for words in (plain, [*plain, "b\x01c", "\x01"]):
        ids, counts = encoder._ids_of(words)
        alone = [encoder._tokenizer.encode(w, add_special_tokens=False).ids for w in words]
        assert counts.tolist() == [len(a) for a in alone]
        assert ids.tolist() == [i for a in alone for i in a]


def test_first_fit_finds_the_first_bin_with_room():
    rng = np.random.default_rng(3)
    bins, free = packing.FirstFit(50, 100), [100] * 50
    for size in rng.integers(1, 60, 60).tolist():
        expected = next(i for i, room in enumerate(free) if room >= size)
        assert bins.put(size) == (expected, 100 - free[expected])
        free[expected] -= size


# Licences

def test_notices_and_full_texts(spark):
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
    you may not use this file except in compliance with the License.
    You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software
    distributed under the License is distributed on an "AS IS" BASIS,
    WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
    See the License for the specific language governing permissions and
    limitations under the License."""
    docs = docs_of(spark, [
        None, "", "Some text\nReleased under the MIT License.\nmore", "MIT License is nice.",
        "A. Licensed under CC BY-NC 4.0. B. Released under the MIT License.", apache])
    rows = sorted(licences.scan_licences(docs).collect())
    assert [r["licences"] for r in rows[:5]] == [[], [], ["MIT"], [], ["CC-BY-NC-4.0", "MIT"]]
    assert rows[5]["licences"] == ["Apache-2.0"]


GPL = """This program is free software{mark} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{other} either version {version} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution."""
BSD_NAMES = """
3. Neither the name of Some Firm Inc. nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""


@pytest.mark.parametrize("comment", ["", "# ", " * ", "// ", ";; ", "dnl "])
def test_standard_headers_in_source_files(spark, comment):
    headers = {
        "GPL-3.0-or-later": GPL.format(mark=":", other=",", version=3),
        "GPL-2.0-or-later": GPL.format(mark=";", other=";", version=2),
        "MIT": MIT, "BSD-2-Clause": BSD, "BSD-3-Clause": BSD + BSD_NAMES}
    wide = [re.sub(r"(?<!\n)\n(?!\n)\s*", " ", h) for h in headers.values()]
    narrow = ["\n".join(textwrap.fill(p, 40) + "\n" for p in h.split("\n\n")) for h in wide]
    texts = [f"Copyright (C) 2020 Some Firm\n\n{h}\n\nint main" for h in [*headers.values(), *wide, *narrow]]
    docs = docs_of(spark, ["\n".join(comment + line for line in t.split("\n")) for t in texts])
    rows = sorted(licences.scan_licences(docs).collect())
    assert [r["licences"] for r in rows] == [[name] for name in headers] * 3
    assert len({tuple(r["sentences"]) for r in rows}) == len(headers)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_copies_and_notices_equal_sql(spark, data_root, folder):
    path = os.path.join(data_root, folder, "documents.parquet")
    docs = spark.read.parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    names = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    copies = exact_dedup.mark_copies(docs).select(*names).collect()
    assert sorted(map(tuple, copies)) == sorted(con.execute(exact_dedup.EXACT_COPIES_SQL).fetchall())
    found = licences.scan_licences(docs).select("doc_id", "licences").collect()
    assert sorted(map(tuple, found)) == sorted(con.execute(licences.LICENCE_NOTICES_SQL).fetchall())


# Urls

def plain_page(url, rules):
    after = (url or "").split("://", 1)
    rest = after[1] if len(after) == 2 else ""
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for v, h, p in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_hosts_paths_and_rules(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://A.Example.COM/en/1", "http://www.example.com/en/x?y#z",
            "x://notexample.com/en/", "http://m.www.example.com/en/", "http://a.net/es", "http://a.net/es/",
            "http://net/fr/://b", "http://É.com", "a://b.org#f/x", "a\n://c.com/\n?x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("html", F.lit(None).cast("string"))
    for r in url_filter.judge_pages(pages).collect():
        host, path, rule, verdict = plain_page(urls[r["page_id"]], url_filter.RULES)
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] in ((verdict,) if verdict else ("allow", "block"))


def test_trust_and_distrust_follow_links(spark):
    link = lambda *hosts: "".join(f'<a class="x" href="http://{h}/">.</a>' for h in hosts)
    pages = [
        ("http://good.com/", link("friend.org", "friend.org")),
        ("http://friend.org/", link("second.org")),
        ("http://second.org/", ""),
        ("http://bad.net/es/", link("friend.org")),
        ("http://fan.org/", link("bad.net")),
        ("http://alone.org/", link("alone.org")),
    ]
    # A host with a blocked section is not blocked as a whole, one that is mostly blocked is.
    pages += [("http://part.net/es/", ""), ("http://part.net/en/", ""), ("http://part.net/de/", "")]
    pages += [("http://most.net/es/", ""), ("http://most.net/fr/", ""), ("http://most.net/de/", "")]
    rows = [(i, u, h) for i, (u, h) in enumerate(pages)]
    got = {r["host"]: r for r in
           url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {h: r["verdict"] for h, r in got.items()} == {
        "good.com": "allow", "friend.org": "allow", "second.org": "allow", "bad.net": "block",
        "fan.org": "block", "alone.org": "allow", "part.net": "allow", "most.net": "block"}
    assert got["second.org"]["trust"] == pytest.approx(0.15 * 0.85 ** 2)
    assert got["fan.org"]["distrust"] == pytest.approx(0.15 * 0.85)


def test_ranks_equal_the_exact_solution(spark):
    """A chain of 16 hosts that ends in a blocked one, and a ring with a way in and out."""
    links = [(i, i + 1) for i in range(15)] + [(20, 21), (21, 22), (22, 20), (22, 23), (24, 20)]
    edges = spark.createDataFrame([("distrust", str(b), str(a), 1) for a, b in links],
                                  "kind string, source string, target string, links long")
    seeds = spark.createDataFrame([("distrust", "15", 1.0), ("distrust", "21", 1.0)],
                                  "kind string, host string, rank double")
    moves, restart = np.zeros((25, 25)), np.zeros(25)
    for a, b in links:
        moves[a, b] = 1 / sum(b == other for _, other in links)
    restart[[15, 21]] = 0.15
    exact = np.linalg.solve(np.eye(25) - 0.85 * moves, restart)
    got = {int(r["host"]): r["rank"] for r in url_filter.spread(edges, seeds).collect()}
    assert all(abs(got.get(i, 0) - exact[i]) <= url_filter.TOLERANCE for i in range(25))
    assert got[3] < url_filter.MARGIN


# Vectors

def plain_top(rows, k):
    whole = {i: np.floor(64 * np.array(v, float)) for i, v in rows
             if v and all(x is not None and np.isfinite(x) for x in v)}
    out = []
    for q in (i for i in whole if i % 3 == 0):
        scores = sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:k]
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    return sorted(out)


def test_top_k_equals_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 40)
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.2, (6, 16))
    rows = [(i, (centres[i % 6] + rng.normal(0, 0.05, 16)).tolist()) for i in range(400)]
    rows += [(i, rows[0][1]) for i in range(400, 440)]  # ties
    rows += [(900, None), (903, [None] * 16), (906, [float("nan")] * 16), (909, [float("inf")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = vector_search.top_k(vectors, F.col("vec_id") % 3 == 0, k=7).collect()
    assert sorted(map(tuple, got)) == plain_top(rows, 7)


def test_bounds_drop_candidates_between_chunks(monkeypatch):
    monkeypatch.setattr(vector_search, "CHUNK", 64)
    rng = np.random.default_rng(6)
    postings = np.floor(rng.normal(0, 8, (32, 1000)))
    ids = np.arange(1000)
    for own in range(20):
        query = postings[:, own]
        scores, best = vector_search.max_score(query, own, postings, ids, postings.max(1), postings.min(1), 10)
        every = query @ postings
        expected = [i for i in np.lexsort((ids, -every)) if i != own][:10]
        assert best.tolist() == expected and scores.tolist() == every[expected].tolist()


# All operators: empty tables, and columns whose names clash with results or helpers

def test_empty_tables_and_clashing_columns(spark):
    clash = {c: F.lit("own") for c in ("kept", "_key", "_class", "cell", "source_size", "group", "of", "key")}
    docs = docs_of(spark, ["a b c", "a b c", None, "d e f g h"]).withColumns(clash)
    for rows, n in ((docs, 4), (docs.limit(0), 0)):
        assert exact_dedup.mark_copies(rows).count() == n
        assert exact_dedup.without_copies(rows).columns == docs.columns
        assert simhash.near_copies(rows).count() == n
        left = simhash.without_near_copies(rows)
        assert left.columns == docs.columns and left.count() == min(n, 3)
        assert mixing.mixed_sizes(rows).count() == n
        assert mixing.mixed_documents(rows).columns == docs.columns
        assert mixing.mixed_documents(rows).count() >= min(n, 1)
        assert packing.pack_documents(rows).count() == n
        assert licences.scan_licences(rows).count() == n
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_filter.judge_pages(none).count() == 0
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.top_k(none, F.lit(True)).count() == 0
