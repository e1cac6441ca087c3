"""Finding credentials in documents.

Three patterns find credentials that announce themselves.  From what they
find, one probabilistic automaton per kind learns how credentials are
written, and another learns all other runs of credential characters: words,
numbers, dates, paths.  Each of those runs is then scored: it is reported as
``format`` when some kind explains it clearly better than ordinary runs do.

Texts are read twice, first for a small sample to learn from and then for the
spans.  Most words are candidates, so saving them in between would cost more.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cooplens.llm.automata import LEARNED_LENGTH, Automaton, symbols

#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "format")

ASSIGN = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Characters of the shortest credential of each kind.
LEAST = (8, 16, 32)

#: All characters and the least length of a credential; dots around a run belong to the sentence.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-][A-Za-z0-9+/_.=-]{6,}[A-Za-z0-9+/_=-]")

#: Credentials of each kind, and ordinary runs, that automata learn from at most.
EXAMPLES = 1000
#: How much likelier, per character as a natural logarithm, a format must be than an ordinary run.
MARGIN = 0.5
#: Scores that a task remembers, since most words recur.
REMEMBERED = 1 << 17

FOUND = "array<struct<rank:int,start:int,end:int,value:string>>"


def known_spans(text: str) -> list[tuple[int, int, int, str]]:
    """Credentials by the three patterns: place of the kind in ``KINDS``, start, end, value."""
    spans = [(0, m.start(), m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST[0]]
    for rank, pattern in ((1, ACCESS), (2, HEX)):
        spans += [(rank, m.start(), m.end(), m[0]) for m in pattern.finditer(text)]
    return spans


def candidate_spans(text: str, known: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Runs of credential characters that touch no known credential."""
    runs = [(3, m.start(), m.end(), m[0]) for m in CANDIDATE.finditer(text)]
    if not known:
        return runs
    ordered = sorted(known, key=lambda k: k[1])
    starts = [k[1] for k in ordered]
    ends = [0, *accumulate((k[2] for k in ordered), max)]
    return [r for r in runs if ends[bisect_left(starts, r[2])] <= r[1]]


def _sampler(limit: int):
    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The string with the smallest hash of each kind and class within a task."""
        least: dict[tuple[int, int], tuple[int, str]] = {}
        for batch in batches:
            for text in batch["text"]:
                known = known_spans(text or "")
                for rank, _, _, value in known + candidate_spans(text or "", known):
                    value = value.rstrip(".")[:LEARNED_LENGTH]
                    number = xxhash.xxh64_intdigest(value) >> 1
                    place = rank, number % limit
                    if place not in least or number < least[place][0]:
                        least[place] = number, value
        yield pd.DataFrame([(*place, *entry) for place, entry in least.items()],
                           columns=["rank", "class", "number", "value"])
    return sample


def _examples(texts: DataFrame, limit: int) -> dict[int, list[str]]:
    """At most ``limit`` different strings of each kind, chosen by their hash alone, so
    that formats have the same shares in the sample as in the corpus."""
    rows = (texts.select("text").mapInPandas(_sampler(limit), "rank int, class long, number long, value string")
            .groupBy("rank", "class").agg(F.min_by("value", "number").alias("value")).collect())
    return {rank: sorted(r["value"] for r in rows if r["rank"] == rank) for rank in range(len(KINDS))}


def filler_log_likelihood(value: str) -> float:
    """As :meth:`Automaton.log_likelihood`, for lines and padding that repeat a character:
    nine of ten characters repeat the last, and others are any of the 67."""
    repeats = sum(a == b for a, b in zip(value, value[1:])) / len(value)
    return repeats * math.log(0.9) + (1 - repeats) * math.log(0.1 / 67)


class Judge:
    """Tells credentials from ordinary runs by what each kind's examples look like.

    The examples of ordinary runs hold unannounced credentials too.  Those that a format
    explains better, and that have only characters of known credentials, are taken out,
    and the rest is learned again, until none is left.
    """

    def __init__(self, examples: dict[int, list[str]], margin: float) -> None:
        self.margin = margin
        self.formats = [(LEAST[rank], Automaton(examples[rank])) for rank in range(3) if examples[rank]]
        usual = {c for rank in range(3) for e in examples[rank] for c in symbols(e)}
        runs = examples[3]
        self.ordinary = Automaton(runs)
        while len(rest := [r for r in runs if self.gain(r) <= 0
                           or not usual.issuperset(symbols(r))]) < len(runs):
            runs, self.ordinary = rest, Automaton(rest)

    def gain(self, value: str) -> float:
        """How much likelier the best format is than an ordinary run."""
        fits = [f.log_likelihood(value) for least, f in self.formats if len(value) >= least]
        if not fits:
            return -math.inf
        return max(fits) - max(self.ordinary.log_likelihood(value), filler_log_likelihood(value))

    def search(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gain = lru_cache(REMEMBERED)(self.gain)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            known = [known_spans(t) for t in texts]
            learned = [[s for s in candidate_spans(t, k) if gain(s[3]) > self.margin]
                       for t, k in zip(texts, known)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "known": known, "learned": learned})


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start and then kind, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.rank.alias("rank"),
                                                                 s.end.alias("end"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
        ":", F.element_at(names, s.rank + 1), s.start, s.end)), ",")


def find_secrets(docs: DataFrame, examples: int = EXAMPLES, margin: float = MARGIN,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``known`` and ``learned``: the spans of credentials in every document.

    ``known`` holds what the patterns find, ``learned`` what the automata add.  A
    span has ``rank`` (the place of its kind in :data:`KINDS`), ``start`` and
    ``end`` in code points, and ``value``.

    - A NULL text is empty and has no spans.
    - Without any known credential nothing is learned, so nothing is added.
    - Repeated rows are searched alike.  Other columns are ignored, and an empty
      table gives an empty result.
    """
    # Ids pass through pandas as text, which keeps large ones exact beside NULL.
    texts = docs.select(docs[id_col].cast("string").alias("doc_id"), docs[text_col].alias("text"))
    judge = Judge(_examples(texts, examples), margin)
    found = texts.mapInPandas(judge.search, f"doc_id string, known {FOUND}, learned {FOUND}")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))
