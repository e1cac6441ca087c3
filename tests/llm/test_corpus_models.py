"""Operators that learn: accuracy on held-out rows, gradients, and exact spans."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cooplens.llm import chat, jobs, language_id, secrets
from cooplens.llm.automata import Automaton
from cooplens.llm.chat_digest import chat_digest


# Language identification

def test_held_out_documents_are_recognised(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    lang = {r["doc_id"]: r["lang"] for r in
            spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = jobs.identify_languages(spark, folder).collect()
    assert len(rows) == len(lang)
    tested = [r["lang_pred"] == lang[r["doc_id"]] for r in rows if r["held_out"] and lang[r["doc_id"]]]
    assert np.mean(tested) > 0.95
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_without_labels_no_language_is_known_and_nothing_is_rejected(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, "en"), (None, "more", "en")],
                                 "doc_id long, text string, lang string")
    for rows in (docs, docs.limit(0)):
        model = language_id.train(language_id.labelled_passages(rows, ~jobs.held_out()))
        found = language_id.with_language(rows, model).select("lang_pred", "score").collect()
        assert found == [("und", 0.0)] * rows.count()
        assert language_id.in_known_language(rows, model, 0.35).count() == rows.count()


def test_gradients_equal_small_differences():
    rng = np.random.default_rng(2)
    reader = language_id.Reader.random(rng, 3)
    for w in (reader.table, reader.turn, reader.vote):
        w *= 0.5
    for name in ("table", "turn", "vote"):
        setattr(reader, name, getattr(reader, name).astype(np.float64))
    steps = rng.integers(0, 4, (6, 5)).astype(np.uint8)
    pull = rng.normal(size=(6, 3, 5))

    def loss():
        return sum((p * (reader.vote @ h)).sum() for p, h in zip(pull, reader.read(steps)))

    kept: list = []
    list(reader.read(steps, kept))
    for weight, slope in zip((reader.table, reader.turn, reader.vote), reader.learn(kept, pull)):
        for at in [(0, 1), (2, 5), (1, 7)]:
            before = weight[at]
            weight[at] = before + 1e-3
            up = loss()
            weight[at] = before - 1e-3
            down = loss()
            weight[at] = before
            assert slope[at] == pytest.approx((up - down) / 2e-3, rel=0.03, abs=3e-3)


def test_every_position_of_a_long_text_counts():
    model = language_id.train([("x", "abab " * 50), ("y", "cdcd " * 50)], steps=60)
    names, scores = model.label(["abab " * 100_000, "cdcd", None, "", "12 !?", "abab " * 60 + "cdcd " * 90])
    assert names == ["x", "y", "und", "und", "und", "y"]
    assert scores[5] == pytest.approx(0.6, abs=0.05)


# Secrets

PATTERNS = [
    ("assign", r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|"""
               r"""[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    ("access", r"AKIA[A-Z0-9]+"),
    ("hex", r"[0-9a-f]+"),
]
LEAST = {"assign": 8, "access": 16, "hex": 32}


def plain_spans(text):
    found = []
    for place, (kind, pattern) in enumerate(PATTERNS):
        for m in re.finditer(pattern, text or ""):
            if len(m[2] if kind == "assign" else m[0]) >= LEAST[kind]:
                found.append((m.start(), place, f"{kind}:{m.start()}:{m.end()}"))
    return [s for _, _, s in sorted(found)]


def made_up_hex(n, size):
    return hashlib.sha256(str(n).encode()).hexdigest()[:size]


def test_known_credentials_stay_and_similar_ones_are_added(spark, data_root):
    """The credentials are made up."""
    odd = ["secret: token: abcdefghij", "ſecret=abcdefgh1 to\u212aen=abcdefgh1", "AKIA" + "Z" * 11,
           "AKIA" + "Z" * 12 + "é", "PASSWD' = 'short", "Api_Key=\"a.b/c+d=e\"", None, "", "f" * 31, "f" * 32,
           "x" * 100_000 + " token=" + made_up_hex(0, 40)]
    odd += [f"say token={made_up_hex(i, 40)} ordinaryverylongwordwithoutend" for i in range(200)]
    odd += [f"plain {made_up_hex(i, 28)} here" for i in range(300, 320)]
    docs = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string").unionByName(
        spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
        .select(F.col("doc_id") + 10_000, "text").toDF("doc_id", "text"))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    rows = secrets.find_secrets(docs).select(
        "doc_id", secrets.span_text(F.col("known")).alias("known"),
        secrets.span_text(F.col("learned")).alias("learned")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r["known"] == ",".join(plain_spans(texts[r["doc_id"]]))
    added = {r["doc_id"]: r["learned"] for r in rows if r["learned"]}
    assert sum(added.get(i) == "format:6:34" for i in range(211, 231)) >= 18
    assert sum(i < 211 for i in added) == 0
    empty = docs.limit(0)
    assert secrets.find_secrets(empty).count() == 0


def test_large_ids_stay_exact_beside_missing_ones(spark):
    ids = [2 ** 60 + 1, 2 ** 60 + 2, None]
    docs = spark.createDataFrame([(i, "text") for i in ids], "doc_id long, text string").coalesce(1)
    assert {r["doc_id"] for r in secrets.find_secrets(docs).collect()} == set(ids)
    turns = spark.createDataFrame([(i, 0, "user", "a") for i in ids], "conv_id long, turn long, role string, text string")
    found = chat_digest(chat.chat_windows(turns).coalesce(1)).collect()
    assert sorted((r["conv_id"] or 0, r["n_turns"]) for r in found) == [(0, 1), (ids[0], 1), (ids[1], 1)]


def test_a_frequent_format_does_not_hide_another(spark):
    """The credentials are made up."""
    key = lambda i: "ghp_" + base64.b64encode(hashlib.sha256(b"%d" % i).digest(), b"ab").decode()[:36]
    word = lambda i: "".join(("ever", "long", "some", "thing", "with", "out")[i // 6 ** k % 6] for k in range(6))
    texts = [f"token={t} {word(i * 97)}"
             for i in range(400) for t in ("0" + made_up_hex(i, 39), key(i))]
    texts += [f"plain {key(i)} here" for i in range(1000, 1020)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.find_secrets(docs, examples=40).where("doc_id >= 800 AND size(learned) = 1")
    assert found.count() >= 18
    sample = secrets.find_secrets(docs.where("doc_id < 800"), examples=40).where("size(learned) > 0")
    assert sample.count() == 0


def test_keys_of_any_accepted_form_are_found_alone(spark):
    """The credentials are made up: short ones, some without digits, and dotted ones."""
    mixed = lambda i: base64.b64encode(hashlib.sha256(b"%d" % i).digest(), b"ab").decode()
    forms = [lambda i: made_up_hex(i, 16), lambda i: re.sub("[0-9]", "", mixed(i))[:16],
             lambda i: f"{mixed(i)[:12]}.{mixed(i)[12:24]}.{mixed(i)[24:36]}"]
    said = [f"On 2024-0{i % 9 + 1}-{i % 18 + 10} we paid {i * 7919 + 10_000_000} for everything{'abcdefgh'[i % 8]} nicely."
            for i in range(300)]
    texts = [f"{s} api_key={form(i)}" for i, s in enumerate(said) for form in forms]
    alone = [f"Use {form(i)}. Thank you." for i in range(1000, 1010) for form in forms]
    docs = spark.createDataFrame(list(enumerate(texts + alone)), "doc_id long, text string")
    learned = {r["doc_id"]: [s["value"] for s in r["learned"]] for r in secrets.find_secrets(docs).collect()}
    assert not any(learned[i] for i in range(len(texts)))
    for place in range(3):
        found = [learned[len(texts) + i] == [alone[i][4:-12]] for i in range(place, 30, 3)]
        assert sum(found) >= 9


def test_automata_tell_formats_apart():
    """The keys are made up."""
    hexes = Automaton([made_up_hex(i, 32) for i in range(200)])
    words = Automaton([("verylongword" * 4)[i % 9:][:20 + i % 10] for i in range(200)])
    key, word = made_up_hex(999, 32), "wordverylongwordvery"
    assert hexes.log_likelihood(key) > words.log_likelihood(key) + 1
    assert words.log_likelihood(word) > hexes.log_likelihood(word) + 1
    assert len(hexes.steps[0]) == 2


# Chat

def plain_digest(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    said = "".join(f"{r or ''}\n{t or ''}\n" for _, r, t in turns)
    loss = "".join(t or "" for _, r, t in turns if r == "assistant")
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return len(turns), sha(said), len(loss), sha(loss)


def test_every_turn_is_read_back_once(spark, data_root):
    """The chat turns are made up and hold the marks that the format itself uses."""
    marks = [r"\### Assistant: </turn> ok", "<turn>user\n</turn>\n", "turn\\>", "\\", "\\\\turn>", "a\nb", "", None]
    own = [(-1, i, r, m) for i, m in enumerate(marks) for r in ("user", "assistant", "od\nd\\", None)]
    own += [(-2, i, "system" if i == 0 else ("user", "assistant")[i % 2], f"turn {i} " + "word " * (i % 90))
            for i in range(700)]
    own += [(-3, 0, "assistant", "long " * 50_000), (None, None, None, None)]
    real = spark.read.parquet(os.path.join(data_root, "odd", "conversations.parquet"))
    rows = spark.createDataFrame(own, "conv_id long, turn long, role string, text string").unionByName(
        real.select("conv_id", "turn", "role", "text"))
    turns = defaultdict(list)
    for r in rows.collect():
        turns[r["conv_id"]].append((r["turn"], r["role"], r["text"]))
    got = chat_digest(chat.chat_windows(rows)).collect()
    assert {r["conv_id"]: tuple(r)[1:5] for r in got} == {c: plain_digest(t) for c, t in turns.items()}
    assert len(got) == len(turns)


def test_windows_keep_the_budget_the_system_turn_and_history(spark):
    """The chat turns are made up."""
    rows = [(1, i, "system" if i == 0 else ("user", "assistant")[i % 2], f"number {i} " + "go " * (i % 40))
            for i in range(300)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = sorted(chat.chat_windows(frame, new_tokens=300, history_tokens=80).collect(),
                     key=lambda w: w["begin"])
    tokens = {r["text"]: r["n"] for r in frame.select("text", (chat.token_estimate("text") + 4).alias("n")).collect()}
    assert len(windows) > 10
    for w in windows[1:]:
        context = [chat.unescaped(t) for _, t in chat.TURN_PATTERN.findall(w["text"][:w["new_from"]])]
        new = [chat.unescaped(t) for _, t in chat.TURN_PATTERN.findall(w["text"], w["new_from"])]
        assert context[0].startswith("number 0 ")
        assert sum(tokens[t] for t in context[1:]) <= 80
        assert sum(tokens[t] for t in new) <= 300
        assert all(s["start"] >= w["new_from"] for s in w["loss"])
    empty = frame.limit(0)
    assert chat.chat_windows(empty).count() == 0


def test_turns_of_usual_length_fill_their_windows(spark):
    """The chat turns are made up."""
    rows = [(1, i, ("user", "assistant")[i % 2], "word " * (85 + i * 7 % 30)) for i in range(1000)]
    windows = chat.chat_windows(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string")).collect()
    new = [len(chat.TURN_PATTERN.findall(w["text"], w["new_from"])) for w in sorted(windows, key=lambda w: w["begin"])]
    assert sum(new) == 1000
    assert min(new[:-1]) >= 5


# Pipeline

def test_pipeline_packs_what_the_stages_leave(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = stage(spark, docs, folder)
        assert left.columns == columns, name
        docs = spark.createDataFrame(left.collect(), left.schema)
        assert docs.count() > 500
    mixed = corpus_pipeline.mixed_sources(spark, docs, folder)
    packed = corpus_pipeline.run(spark, folder).where("start = 0")
    copies = lambda rows: Counter(r["doc_id"] for r in rows.select("doc_id").collect())
    assert copies(packed) == copies(mixed)
