"""A compressed full-text index over numbered words.

The text is stored as its Burrows-Wheeler transform in a wavelet matrix, one
bit per word and level, with counts for every 64 bits.  Backward search finds
how often a pattern occurs, one word at a time from its end.
"""

from __future__ import annotations

import numpy as np


def suffix_order(codes: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by their first ``depth`` codes or more."""
    n, length = len(codes), 1
    rank = codes.astype(np.int64)
    order = np.argsort(rank)
    while length < min(depth, n):
        key = rank * (n + 2)
        key[:n - length] += rank[length:] + 1
        order = np.argsort(key)
        ordered = key[order]
        rank[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
        length *= 2
    return order


class _Bits:
    """Bits with the number of ones before any place."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        ones = np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        self._before = np.append(0, ones[:-1]).astype(np.int32)
        self.zeros = len(bits) - int(ones[-1])

    def ones(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[word] + np.bitwise_count(self._words[word] & below)


class FmIndex:
    """Counts patterns of at most ``depth`` codes in a text.

    ``codes`` are numbers from 0 below ``len(codes) + 1``.
    """

    def __init__(self, codes: np.ndarray, depth: int) -> None:
        self.size = len(codes)
        kinds = int(codes.max(initial=0)) + 1
        self._first = np.append(0, np.cumsum(np.bincount(codes, minlength=kinds)))
        last = codes[suffix_order(codes, depth) - 1]
        self._levels = []
        for bit in range(kinds.bit_length() - 1, -1, -1):
            bits = last >> bit & 1
            self._levels.append((bit, _Bits(bits)))
            last = np.concatenate((last[bits == 0], last[bits == 1]))
        # Where each code's block begins below the last level.
        self._block = np.zeros(kinds, np.int64)
        begins = np.flatnonzero(np.append(True, last[1:] != last[:-1])) if len(last) else []
        self._block[last[begins]] = begins

    def extend(self, low: np.ndarray, high: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the patterns that put ``codes`` before the patterns of the given ranges.

        A pattern occurs ``high - low`` times; that of the empty pattern is the whole text.
        """
        ends = np.concatenate((low, high))
        both = np.concatenate((codes, codes))
        for bit, bits in self._levels:
            ones = bits.ones(ends)
            ends = np.where(both >> bit & 1, bits.zeros + ones, ends - ones)
        ends += self._first[both] - self._block[both]
        return ends[:len(low)], ends[len(low):]


def repeated_spans(index: FmIndex, codes: np.ndarray, begins: np.ndarray, ends: np.ndarray,
                   least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of at least ``least`` codes that occur twice or more in the index.

    ``codes`` holds texts from ``begins`` to ``ends``.  Returns text, begin and end of
    spans whose windows of ``least`` codes are exactly the repeated ones.

    All texts are matched side by side.  From a text's end, backward search gives
    the longest repeated part that ends there, its matching statistic.  The next
    end is the last one where a window not yet covered can end.
    """
    text = np.flatnonzero(ends - begins >= least)
    end = ends[text].copy()
    at, low, high = end.copy(), np.zeros(len(text), np.int64), np.full(len(text), index.size)
    found: list[tuple[np.ndarray, ...]] = []
    while len(text):
        more = at > begins[text]
        next_low, next_high = index.extend(low, high, codes[np.where(more, at - 1, at)])
        more &= next_high - next_low >= 2
        at, low, high = at - more, np.where(more, next_low, low), np.where(more, next_high, high)
        stopped = np.flatnonzero(~more)
        if len(stopped):
            long = stopped[end[stopped] - at[stopped] >= least]
            found.append((text[long], at[long], end[long]))
            end[stopped] = np.minimum(end[stopped] - 1, at[stopped] - 1 + least)
            at[stopped], low[stopped], high[stopped] = end[stopped], 0, index.size
            open_texts = end - begins[text] >= least
            text, end, at, low, high = (a[open_texts] for a in (text, end, at, low, high))
    parts = zip(*found) if found else [[np.empty(0, np.int64)]] * 3
    return tuple(np.concatenate([*p]) for p in parts)
