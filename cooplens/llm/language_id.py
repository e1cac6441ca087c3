"""Language identification with a small recurrent network over bytes.

A gated recurrent network reads a text's UTF-8 bytes forwards, another one
backwards, and together they give every byte position a probability for
each language.  A document's probabilities are the means over its
positions.

The network is trained here, with numpy, by backpropagation through time
on a bounded sample of labelled passages.  It has a few kilobytes of
weights, which travel to the executors with the function that applies it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cooplens.llm.frames import free_names

UNDETERMINED = "und"

#: Labelled passages that training takes of each language, at most.
PASSAGES = 192
#: Languages that are learned, the most frequent first.
MAX_LANGUAGES = 100
PASSAGE_CHARS = 1500

HIDDEN = 8
#: Byte positions that are read without a break; longer texts are cut into
#: windows, and every position belongs to one.
WINDOW = 128
#: Windows that are read side by side.
LANES = 2048
#: Texts whose bytes are joined at a time.
TEXTS = 1000
PAD = 32

LETTER = re.compile(r"[^\W\d_]")


def _gate(x: np.ndarray) -> np.ndarray:
    """Piecewise linear sigmoid, in place."""
    x *= np.float32(0.25)
    x += np.float32(0.5)
    np.maximum(x, np.float32(0), out=x)
    return np.minimum(x, np.float32(1), out=x)


@dataclass
class Reader:
    """One direction of the network.

    ``table`` (256, 3H) holds what each byte adds to the reset gate, the
    update gate and the candidate state; ``turn`` (3H, H) what the state
    adds; ``vote`` (L, H) the state's votes for the languages.
    """

    table: np.ndarray
    turn: np.ndarray
    vote: np.ndarray

    @classmethod
    def random(cls, rng: np.random.Generator, languages: int) -> Reader:
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        return cls(draw(256, 3 * HIDDEN), draw(3 * HIDDEN, HIDDEN), draw(languages, HIDDEN))

    def read(self, steps: np.ndarray, keep: list | None = None):
        """The state after each row of ``steps`` (T, lanes), as (H, lanes) arrays.

        ``keep`` receives what the backward pass of training needs.
        """
        h = np.zeros((HIDDEN, steps.shape[1]), np.float32)
        for codes in steps:
            seen = self.table.take(codes, axis=0).T
            own = self.turn @ h
            gates = own[:2 * HIDDEN]
            gates += seen[:2 * HIDDEN]
            _gate(gates)
            reset, update = gates[:HIDDEN], gates[HIDDEN:]
            new = own[2 * HIDDEN:] * reset
            new += seen[2 * HIDDEN:]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((codes, h, reset, update, own[2 * HIDDEN:], new))
            h = h - new
            h *= update
            h += new
            yield h

    def learn(self, keep: list, errors: np.ndarray) -> list[np.ndarray]:
        """Gradients of table, turn and vote by backpropagation through time.

        ``errors`` (T, L, lanes) are the gradients of the language scores.
        """
        d_table, d_turn, d_vote = (np.zeros_like(a) for a in (self.table, self.turn, self.vote))
        later = np.zeros_like(keep[0][1])
        for (codes, before, reset, update, own, new), error in zip(reversed(keep), errors[::-1]):
            after = new + update * (before - new)
            d_vote += error @ after.T
            d_h = later + self.vote.T @ error
            d_new = d_h * (1 - update) * (1 - new * new)
            open_gate = lambda g: np.float32(0.25) * ((g > 0) & (g < 1))
            d_update = d_h * (before - new) * open_gate(update)
            d_reset = d_new * own * open_gate(reset)
            seen = np.concatenate((d_reset, d_update, d_new))
            turned = np.concatenate((d_reset, d_update, d_new * reset))
            np.add.at(d_table, codes, seen.T)
            d_turn += turned @ before.T
            later = d_h * update + self.turn.T @ turned
        return [d_table, d_turn, d_vote]


def _probabilities(scores: np.ndarray, axis: int) -> np.ndarray:
    """Softmax, in place."""
    scores -= scores.max(axis=axis, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=axis, keepdims=True)
    return scores


@dataclass
class LanguageModel:
    """Both readers, the languages' own scores and the languages by name."""

    ahead: Reader
    back: Reader
    bias: np.ndarray
    languages: list[str]

    def _window_sums(self, steps: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Sums over each window's positions of the language probabilities (L, lanes)."""
        scores = np.empty((len(steps), len(self.languages), steps.shape[1]), np.float32)
        for t, h in enumerate(self.ahead.read(steps)):
            np.matmul(self.ahead.vote, h, out=scores[t])
        total = np.zeros(scores.shape[1:], np.float32)
        for t, h in zip(range(len(steps) - 1, -1, -1), self.back.read(steps[::-1])):
            position = scores[t]
            position += self.back.vote @ h
            position += self.bias[:, None]
            _probabilities(position, 0)
            position *= t < lengths
            total += position
        return total

    def document_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each language over all byte positions (texts, L)."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        windows = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(texts)), windows)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        start = (np.cumsum(sizes) - sizes)[owner] + number * WINDOW
        length = np.minimum(sizes[owner] - number * WINDOW, WINDOW)
        data = np.frombuffer(b"".join(texts) + bytes([PAD]) * WINDOW, np.uint8)
        sums = np.zeros((len(texts), len(self.languages)))
        for i in range(0, len(owner), LANES):
            part = slice(i, i + LANES)
            steps = data[start[part] + np.arange(WINDOW)[:, None]]
            steps[np.arange(WINDOW)[:, None] >= length[part]] = PAD
            np.add.at(sums, owner[part], self._window_sums(steps, length[part]).T)
        return sums / np.maximum(sizes, 1)[:, None]

    def label(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and probability of each text; ``und`` and 0 without a letter or a
        known language."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        parts = [self._label(texts[i:i + TEXTS]) for i in range(0, len(texts), TEXTS)]
        return ([name for names, _ in parts for name in names],
                np.concatenate([scores for _, scores in parts] or [np.empty(0)]))

    def _label(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        known = np.array([bool(t) and LETTER.search(t) is not None for t in texts], bool)
        found = self.document_probabilities(
            [t.encode("utf-8", "surrogatepass") if k else b"" for t, k in zip(texts, known)])
        best = found.argmax(axis=1)
        names = [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known)]
        return names, np.where(known, np.clip(found.max(axis=1), 0, 1), 0.0)


def train(passages: list[tuple[str, str]], steps: int = 400, lanes: int = 256, length: int = 48,
          rate: float = 0.02, seed: int = 7) -> LanguageModel:
    """Fit a model to (language, text) pairs.

    Each step reads a batch of short windows, as many of every language.  A
    fifth of them end early, so that the model also meets very short texts.
    Updates follow Adam with a falling rate.  Without any passage the model
    knows no language.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({lang for lang, _ in passages})
    texts = [[np.frombuffer(t.encode("utf-8", "surrogatepass"), np.uint8)
              for lang, t in sorted(passages) if lang == name] for name in languages]
    model = LanguageModel(Reader.random(rng, len(languages)), Reader.random(rng, len(languages)),
                          np.zeros(len(languages), np.float32), languages)
    if not languages:
        return model
    weights = [model.ahead.table, model.ahead.turn, model.ahead.vote,
               model.back.table, model.back.turn, model.back.vote, model.bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        truth = np.arange(lanes) % len(languages)
        batch = np.full((length, lanes), PAD, np.uint8)
        sizes = np.where(rng.random(lanes) < 0.2, rng.integers(3, length, lanes), length)
        for lane, (name, size) in enumerate(zip(truth, sizes)):
            text = texts[name][rng.integers(len(texts[name]))]
            at = rng.integers(max(1, len(text) - size + 1))
            part = text[at:at + size]
            batch[:len(part), lane] = part
            sizes[lane] = len(part)
        kept_ahead: list = []
        kept_back: list = []
        ahead = [model.ahead.vote @ h for h in model.ahead.read(batch, kept_ahead)]
        back = [model.back.vote @ h for h in model.back.read(batch[::-1], kept_back)]
        errors = _probabilities(np.stack(ahead) + np.stack(back[::-1]) + model.bias[:, None], 1)
        errors[:, truth, np.arange(lanes)] -= 1
        errors *= (np.arange(length)[:, None] < sizes)[:, None, :] / np.float32(sizes.sum())
        slopes = [*model.ahead.learn(kept_ahead, errors), *model.back.learn(kept_back, errors[::-1]),
                  errors.sum(axis=(0, 2))]
        now = rate * (1 - step / (steps + 1))
        for w, g, m, s in zip(weights, slopes, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= now * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return model


def labelled_passages(docs: DataFrame, usable: Column, passages: int = PASSAGES,
                      max_languages: int = MAX_LANGUAGES, id_col: str = "doc_id",
                      text_col: str = "text", lang_col: str = "lang") -> list[tuple[str, str]]:
    """A bounded sample of (language, passage) pairs from the ``usable`` rows.

    Documents are dealt into ``passages`` classes by a hash of their id, and
    of each class and language the one with the smallest hash gives a
    passage.  At most ``passages * max_languages`` passages come to the driver.
    """
    rows = docs.where(usable & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.xxhash64(F.col(id_col)).alias("hash"),
        F.col(text_col).alias("text"))
    languages = (rows.groupBy("lang").count().orderBy(F.desc("count"), "lang")
                 .limit(max_languages).select("lang"))
    chosen = (rows.join(F.broadcast(languages), "lang")
              .groupBy("lang", F.pmod("hash", F.lit(passages)).alias("class"))
              .agg(F.min("hash").alias("hash")).select("lang", "hash"))
    start = F.pmod("hash", F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(1))) + 1
    passage = F.col("text").substr(start.cast("int"), F.lit(PASSAGE_CHARS))
    # At most passages * max_languages rows, by the grouping above.
    found = (rows.join(F.broadcast(chosen), ["lang", "hash"])
             .groupBy("lang", "hash").agg(F.min(passage).alias("text")).collect())
    return [(r["lang"], r["text"]) for r in found if r["text"] and LETTER.search(r["text"])]


def _predicted(model: LanguageModel, text: Column) -> Column:
    """``lang_pred`` and ``score`` of a text."""
    def label(texts: pd.Series) -> pd.DataFrame:
        names, scores = model.label(texts.tolist())
        return pd.DataFrame({"lang_pred": names, "score": scores})

    return F.pandas_udf(label, "lang_pred string, score double")(text)


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score``, the probability of that language.

    Every byte of a text counts.  A text that is NULL or has no letter gets
    ``und`` with score 0, and so does every text if the model knows no
    language.  Columns of ``docs`` with these two names are replaced.  An empty
    table gives an empty result.
    """
    own = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    found, = free_names(docs, "_found")
    return docs.select(*own, _predicted(model, docs[text_col]).alias(found)).select(
        *own, f"{found}.lang_pred", f"{found}.score")


def in_known_language(docs: DataFrame, model: LanguageModel, min_score: float,
                      text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose language has at least the probability ``min_score``.

    Texts that are NULL or have no letter have score 0.  A model that knows no
    language rejects nothing.
    """
    if not model.languages:
        return docs
    found, = free_names(docs, "_found")
    rated = docs.withColumn(found, _predicted(model, docs[text_col]))
    return rated.where(F.col(f"{found}.score") >= min_score).select(*docs.columns)
