"""Token ids of texts, with every different word encoded once."""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Words kept by an encoder before it forgets the rare ones; a memory bound of about 50 MB.
MAX_CACHED_WORDS = 300_000
#: Words encoded at a time; the tokenizer's own results take far more room than the ids.
LEARNED_AT_ONCE = 4096
#: Stands between words that are encoded together; always one token of its own.
MARK = "\x01"


class WordEncoder:
    """Encodes texts with a tokenizer that splits at white space and ignores case.

    Such a tokenizer gives a text the ids of its words in a row, so a word
    needs to be encoded only when it is new.  Punctuation after a letter is
    parted from it first, which such tokenizers do as well, so that ``end``
    and ``end.`` share their entry.  An apostrophe is left where it is,
    since it may open an ending like ``'s``.
    """

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        # Strings of special tokens inside a text are ordinary text.
        self._tokenizer.encode_special_tokens = True
        self._mark_id, = self._tokenizer.encode(MARK, add_special_tokens=False).ids
        self._forget()

    def _forget(self) -> None:
        self._place: dict[str, int] = {}
        self._ids = np.empty(1 << 16, np.uint32)
        self._ends = np.zeros(1 << 14, np.int64)
        self._again = np.zeros(MAX_CACHED_WORDS, bool)  # came up in a later batch

    def _forget_rare(self) -> None:
        """Keep the words that came up in more than one batch, or none if those are many."""
        words = list(self._place)
        kept = np.flatnonzero(self._again[:len(words)])
        ids, ends = self._ids, self._ends
        self._forget()
        if len(kept) > MAX_CACHED_WORDS // 2:
            return
        runs = ends[kept + 1] - ends[kept]
        own_ends = np.concatenate(([0], np.cumsum(runs)))
        self._ids = ids[np.repeat(ends[kept] - own_ends[:-1], runs) + np.arange(own_ends[-1])]
        self._ids = np.append(self._ids, np.zeros(1, np.uint32))  # never empty, so that it can grow
        self._ends = np.append(own_ends, np.zeros(1, np.int64))
        self._place = {words[k]: i for i, k in enumerate(kept.tolist())}

    def _ids_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in a row, and how many each has.

        One text with marks between the words is encoded much faster than
        many small ones.  Only if some word holds the mark itself, so that
        there are too many of them, is each word encoded alone.
        """
        text = f" {MARK} ".join([*words, ""])
        coded, = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(coded.ids, np.uint32)
        marks = np.flatnonzero(ids == self._mark_id)
        if len(marks) == len(words):
            return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1
        alone = [e.ids for e in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([*chain.from_iterable(alone)], np.uint32), np.array([*map(len, alone)])

    def _learn(self, words: list[str]) -> None:
        ids, counts = self._ids_of(words)
        known = len(self._place)
        used = int(self._ends[known])
        ends = used + np.cumsum(counts)
        while known + len(words) >= len(self._ends):
            self._ends = np.concatenate((self._ends, np.zeros_like(self._ends)))
        while known + len(words) > len(self._again):  # a single batch with more words than are kept
            self._again = np.concatenate((self._again, np.zeros_like(self._again)))
        while ends[-1] > len(self._ids):
            self._ids = np.concatenate((self._ids, np.empty_like(self._ids)))
        self._ids[used:ends[-1]] = ids
        self._ends[known + 1:known + 1 + len(words)] = ends
        self._place.update(zip(words, range(known, known + len(words))))

    def _places(self, words: list[str]) -> np.ndarray:
        """Where each word's entry is, or -1; entries that are found are marked as recurring."""
        place = np.fromiter((self._place.get(w, -1) for w in words), np.int64, len(words))
        self._again[place[place >= 0]] = True
        return place

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and for each text the position after its last id.

        NULL counts as empty.  ``end_id`` is appended to every text.
        """
        texts = pc.ascii_lower(pc.fill_null(texts, "").cast(pa.large_string()))
        texts = pc.replace_substring_regex(texts, r"([a-z])([.,;:!?\"()#$%&*+/=-])", r"\1 \2")
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        different = coded.dictionary.to_pylist()
        place = self._places(different)
        if len(self._place) + np.count_nonzero(place < 0) > MAX_CACHED_WORDS:
            self._forget_rare()
            place = self._places(different)
        new = np.flatnonzero(place < 0)
        place[new] = len(self._place) + np.arange(len(new))
        for i in range(0, len(new), LEARNED_AT_ONCE):
            self._learn([different[w] for w in new[i:i + LEARNED_AT_ONCE]])
        starts, lengths = self._ends[place], self._ends[place + 1] - self._ends[place]
        codes = coded.indices.to_numpy(zero_copy_only=False)
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        if end_id is not None:
            # The end mark is one more "word" after the last word of each text.
            starts = np.append(starts, len(self._ids))
            lengths = np.append(lengths, 1)
            codes = np.insert(codes, bounds[1:], len(different))
            bounds = bounds + np.arange(len(bounds))
            ids = np.append(self._ids, np.uint32(end_id))
        else:
            ids = self._ids
        run = lengths[codes]
        ends = np.concatenate(([0], np.cumsum(run)))
        take = np.repeat(starts[codes] - ends[:-1], run)
        take += np.arange(ends[-1])
        return ids[take], ends[bounds[1:]]
