"""Packing documents into token sequences of a fixed length.

Documents are dealt at random into groups of about equal size, and each
group is packed by itself in one task.  A document longer than a sequence
fills whole sequences first.  What is left of the documents is packed first
fit decreasing: the longest piece first, each into the first sequence with
room for it, which a tournament tree over the free room finds in
logarithmic time.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooplens.llm.tokens import WordEncoder

#: Characters of text in a group; what one task holds at a time.
GROUP_CHARS = 3_000_000

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")


class FirstFit:
    """Bins of equal capacity, with a tournament tree over their free room."""

    def __init__(self, bins: int, capacity: int) -> None:
        self._leaves = 1 << max(0, bins - 1).bit_length()
        self._free = [capacity] * (2 * self._leaves)
        self._capacity = capacity

    def put(self, size: int) -> tuple[int, int]:
        """Place an item into the first bin that has room: the bin, and its fill before."""
        free, node = self._free, 1
        while node < self._leaves:
            node *= 2
            if free[node] < size:
                node += 1
        before = self._capacity - free[node]
        found = node - self._leaves
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
        return found, before


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Cut and place items of the given lengths.

    Returns for each piece: its item, its start in the item, its length, its
    sequence and its offset there.  Pieces are in the order of the items.
    """
    full, tail = lengths // capacity, lengths % capacity
    pieces = full + (tail > 0)
    item = np.repeat(np.arange(len(lengths)), pieces)
    number = np.arange(len(item)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = number * capacity
    length = np.minimum(lengths[item] - start, capacity)
    sequence, offset = np.zeros(len(item), np.int64), np.zeros(len(item), np.int64)
    whole = length == capacity
    sequence[whole] = np.arange(whole.sum())
    short = np.flatnonzero(~whole)
    short = short[np.argsort(-length[short], kind="stable")]
    bins = FirstFit(len(short), capacity)
    for place, size in zip(short.tolist(), length[short].tolist()):
        sequence[place], offset[place] = bins.put(size)
    sequence[short] += whole.sum()
    return item, start, length, sequence, offset


@cache
def _encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 2048,
                   end_id: int = 1, group_chars: int = GROUP_CHARS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of the documents' token ids, each with its place in a sequence.

    A document's ids are those of its text followed by ``end_id``.  ``ids``
    holds a piece's ids as little-endian unsigned 32-bit integers, ``start``
    the document's ids before the piece and ``doc_tokens`` all of its ids.
    The pieces of a ``sequence_id`` follow each other without gaps from
    ``offset`` 0 and fill at most ``capacity``.  ``tokenizer_file`` defaults
    to ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``.

    - NULL and empty texts are one piece that holds ``end_id`` alone.
    - Repeated rows, and rows without an id, are packed like any other.
    - An empty table gives an empty result.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    chars = docs.agg(F.sum(F.length(text_col) + F.lit(1))).first()[0] or 0
    groups = chars // group_chars + 1

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        texts = pa.concat_arrays(table["text"].chunks) if table.num_rows else pa.array([], pa.string())
        ids, ends = _encoder(path).encode(texts, end_id)
        lengths = np.diff(ends, prepend=0)
        item, start, length, sequence, offset = pack_lengths(lengths, capacity)
        cuts = np.append((ends - lengths)[item] + start, len(ids)).astype(np.int32) * 4
        data = pa.Array.from_buffers(pa.binary(), len(item), [
            None, pa.py_buffer(cuts), pa.py_buffer(ids.astype("<u4"))])
        group = table["group"][0].as_py()
        # The worker stays; what Arrow holds for it would count against the executor.
        pa.default_memory_pool().release_unused()
        return pa.table({
            "doc_id": table["doc_id"].take(pa.array(item)), "start": start, "length": length,
            "ids": data, "doc_tokens": lengths[item],
            "sequence_id": (np.int64(group) << 32) + sequence, "offset": offset})

    dealt = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"),
                        F.pmod(F.xxhash64(docs[id_col], docs[text_col]), F.lit(groups)).alias("group"))
    return dealt.groupBy("group").applyInArrow(pack, PIECES)
