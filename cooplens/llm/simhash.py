"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits.  Each shingle of a text votes on every bit with
its own hash, so texts that share most shingles differ in few bits.

Two fingerprints that differ in at most ``max_bits`` bits share at least
``8 - max_bits`` of their 8 bytes at the same positions.  The index uses
this count as its key: for every choice of that many positions a
fingerprint joins the posting list of its bytes there.  A pair's tally of
shared positional bytes reaches the guaranteed minimum exactly when the two
meet in some list, so no pair below it is ever formed.  Each list is then
verified by bit distance.

Only different fingerprints enter the index, and a list reports a spanning
forest of its links rather than all pairs, so large groups of near copies
cost no more rows than they have members.  A long list is cut into parts, and
every two parts are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooplens.llm.frames import free_names, saved, sized
from cooplens.operators.graph import connected_components

HASH_SEED = 42
#: Fingerprints in a part of a posting list; a task compares two parts at a time.
LIST_PART = 10_000
#: Links that a task gathers before it hands them on.
LINKS_AT_ONCE = 1 << 16
#: Shingles hashed at a time, so that a very long text needs little memory.
HASH_BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text.

    Shingles are ``shingle_words`` words in a row, joined by blanks, with A-Z
    in lower case; a shorter text is one shingle.  A bit is 1 if more than
    half of the shingle hashes have it.  A text without words has 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(shingle_words, len(words)) - 1
    starts, ends = starts[:len(words) - last], ends[last:]
    votes = np.zeros(64, np.int64)
    hash_of = xxhash.xxh64_intdigest
    for i in range(0, len(starts), HASH_BLOCK):
        spans = zip(starts[i:i + HASH_BLOCK].tolist(), ends[i:i + HASH_BLOCK].tolist())
        hashes = np.array([hash_of(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<i8")[0])


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within ``max_bits`` bits that connect what any such links connect.

    A breadth-first search that takes each value out of the rest when it is
    reached: one link for each value but the first of its group.
    """
    rest = np.unique(values)
    links: list[tuple[int, int]] = []
    while rest.size > 1:
        open_values, rest = [rest[0]], rest[1:]
        while open_values and rest.size:
            value = open_values.pop()
            near = np.bitwise_count(rest.view(np.uint64) ^ value.view(np.uint64)) <= max_bits
            open_values.extend(rest[near])
            links.extend((int(value), int(other)) for other in rest[near])
            rest = rest[~near]
    return links


def _list_links(max_bits: int):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = lambda found: pd.DataFrame(found, columns=["a", "b"], dtype="int64")
        found: list[tuple[int, int]] = []
        for batch in batches:
            for values in batch["prints"]:
                found += spanning_links(np.asarray(values, np.int64), max_bits)
                if len(found) >= LINKS_AT_ONCE:
                    yield frame(found)
                    found = []
        yield frame(found)
    return links


def near_links(prints: DataFrame, max_bits: int, list_part: int = LIST_PART) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``max_bits`` bits.

    ``prints`` has different fingerprints in its long column ``print``.  Posting
    lists of more than ``list_part`` fingerprints are compared in parts.
    """
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must leave at least one of the 8 bytes equal")
    masks = [sum(0xFF << (8 * place) for place in places)
             for places in combinations(range(8), 8 - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.transform(F.array(*map(F.lit, signed)),
                       lambda m: F.struct(m.alias("places"), m.bitwiseAND(F.col("print")).alias("bytes")))
    # Fingerprints are small but each becomes many rows, so they are spread first.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index = (prints.repartition(tasks, "print").select("print", F.explode(keys).alias("key"))
             .select("print", "key.places", "key.bytes"))
    long_lists = saved(index.groupBy("places", "bytes").agg(F.count(F.lit(1)).alias("size"))
                       .where(F.col("size") > list_part)
                       .select("places", "bytes", F.ceil(F.col("size") / list_part).alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("print"), parts)
    # A fingerprint meets every part of its list, its own included.
    meetings = F.transform(F.sequence(F.lit(0).cast("bigint"), parts - 1),
                           lambda other: F.least(own, other) * parts + F.greatest(own, other))
    lists = (index.join(sized(long_lists), ["places", "bytes"], "left")
             .select("print", "places", "bytes", F.explode(meetings).alias("meeting"))
             .groupBy("places", "bytes", "meeting")
             .agg(F.collect_list("print").alias("prints"))
             .where(F.size("prints") > 1))
    return lists.select("prints").mapInPandas(_list_links(max_bits), "a long, b long").distinct()


def near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id that can be
    reached over links, the row's own included.

    - NULL and wordless texts have fingerprint 0 and link like any other.
    - Rows without an id belong to their component but never name it; a
      component without any id has NULL.
    - Repeated rows are kept as they are.  An empty table gives an empty result.
    """
    def prints_of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    to_print = F.pandas_udf(prints_of, "long")
    rows = saved(docs.select(docs[id_col].alias("doc_id"), to_print(docs[text_col]).alias("print")))
    prints = saved(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(near_links(prints, max_bits))
    linked = prints.join(groups, prints["print"] == groups["node"])
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("smallest"))
    named = groups.join(smallest, "component").select("node", "smallest")
    as_text = lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))
    components = (prints.join(named, prints["print"] == named["node"], "left")
                  .select(as_text("print").alias("of"),
                          F.when(F.col("node").isNull(), F.col("first_id"))
                          .otherwise(F.col("smallest")).alias("component_id")))
    return (rows.select("doc_id", as_text("print").alias("fingerprint"))
            .join(components, F.col("fingerprint") == F.col("of"))
            .select("doc_id", "fingerprint", "component_id"))


def without_near_copies(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near copies, with the columns of ``docs``.

    It is a row with the smallest id of its group, or any row if none has an id.

    - Different texts under one id are documents of their own, so a text goes
      only for a copy of itself.
    - Of rows that repeat id and text, one stays.
    """
    own, dropped = free_names(docs, "_own", "_dropped")
    identity = F.struct(docs[id_col].isNull().alias("unnamed"), docs[id_col].alias("id"),
                        F.xxhash64(docs[text_col]).alias("text"))
    marked = docs.withColumn(own, identity)
    others = (near_copies(marked, shingle_words, max_bits, own, text_col)
              .where("doc_id <> component_id").select(F.col("doc_id").alias(dropped)).distinct())
    return marked.join(others, F.col(own) == F.col(dropped), "left_anti").dropDuplicates([own]).drop(own)
