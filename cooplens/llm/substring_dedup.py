"""Passages that repeat within or across documents.

A window of some words repeats if the same words in a row start anywhere else.
Shards of the corpus are indexed as compressed full-text indexes, and the texts
are matched against them by backward search, which reports every part that
occurs twice and is long enough.

Texts are not sent to all shards.  A window's smallest seed, by the hash of a
few words in a row, depends on the window alone, so equal windows have equal
seeds.  Neighbouring windows mostly share their smallest seed and travel as one
piece of text to the shard of that seed.  A seed that occurs once belongs to no
repeated window, so its piece stays at home.

Around a very frequent seed equal pieces are reduced to one before they reach
a shard.  Those that are left may still be many, since they differ in what
stands around the frequent words.  So they are cut into their windows, which
travel by all of their words: equal ones become one, and the others are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cooplens.llm.exact_dedup import content_hash, normalised
from cooplens.llm.fm_index import FmIndex, repeated_spans
from cooplens.llm.frames import saved, sized, word_count

WINDOW = 35
#: Words of a seed.
SEED_WORDS = 12
#: A seed that occurs more often is frequent.
FREQUENT = 1000
#: Words in a shard.
SHARD_WORDS = 1_000_000
#: Low bits of a hash that give way to the word's place, so that the first of equal seeds counts.
PLACE_BITS = 28
#: Bytes of text that a task works on at a time, beyond a single text.
SLICE_BYTES = 4_000_000


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads what 64-bit numbers differ in over all their bits."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _smallest(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` numbers in a row."""
    reach = 1
    while 2 * reach <= width:
        x = np.minimum(x[:-reach], x[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def smallest_seeds(hashes: np.ndarray, bounds: np.ndarray, window: int,
                   seed_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that share their smallest seed.

    ``hashes`` are those of all words, ``bounds`` where texts begin and end.
    Returns the seed, the first window and the text of every run.
    """
    if len(hashes) < window:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    seeds = np.zeros(len(hashes) - seed_words + 1, np.uint64)
    for i in range(seed_words):
        seeds = seeds * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(seeds)]
    seeds = _mixed(seeds)
    mask = np.uint64((1 << PLACE_BITS) - 1)
    ranked = (seeds & ~mask) | np.arange(len(seeds), dtype=np.uint64)
    place = (_smallest(ranked, window - seed_words + 1) & mask).astype(np.int64)
    text = np.searchsorted(bounds, np.arange(len(place)), side="right") - 1
    whole = np.flatnonzero(np.arange(len(place)) + window <= bounds[text + 1])
    text, place = text[whole], place[whole]
    new = np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1]))[:len(place)]
    return seeds[place[new]], whole[new], text[new]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in parts of a bounded size of text."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)) // SLICE_BYTES
        cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else []
        for begin, end in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(begin, end - begin)


def _seeds(window: int, seed_words: int):
    def seeds_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            words = pc.ascii_split_whitespace(batch["text"].cast(pa.large_string()))
            coded = words.flatten().dictionary_encode()
            # Text that begins or ends with white space has an empty word there.
            kinds = coded.dictionary.to_pylist()
            known = np.array([xxhash.xxh64_intdigest(k) for k in kinds], np.uint64)
            codes = coded.indices.to_numpy(zero_copy_only=False)
            real = np.append(0, np.cumsum(np.array([bool(k) for k in kinds], bool)[codes])) if len(codes) else np.zeros(1, int)
            bounds = real[words.offsets.to_numpy() - words.offsets[0].as_py()]
            hashes = known[codes[np.diff(real) > 0]] if len(codes) else np.empty(0, np.uint64)
            seeds, first, text = smallest_seeds(hashes, bounds, window, seed_words)
            # One more start after a text's last run: where its windows end.
            runs = np.bincount(text, minlength=len(words))
            long = np.flatnonzero(runs)
            ends = np.cumsum(runs[long])
            starts = np.insert(first - bounds[text], ends, np.diff(bounds)[long] - window + 1)
            offsets = lambda extra: pa.array(np.append(0, ends + extra * np.arange(1, len(ends) + 1)), pa.int32())
            yield pa.record_batch({
                "doc_id": batch["doc_id"].take(pa.array(long)), "digest": batch["digest"].take(pa.array(long)),
                "seeds": pa.ListArray.from_arrays(offsets(0), pa.array(seeds.view(np.int64))),
                "starts": pa.ListArray.from_arrays(offsets(1), pa.array(starts, pa.int32()))})
            pa.default_memory_pool().release_unused()
    return seeds_of


def _pieces(texts: DataFrame, window: int, frequent: bool) -> DataFrame:
    """The words of every run of windows whose seed is frequent, or is not.

    ``texts`` has ``text_id``, ``text``, ``copies`` and ``runs``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            runs, sizes = batch["runs"].flatten(), pc.list_value_length(batch["runs"]).to_numpy()
            starts, stops = (runs.field(c).to_pylist() for c in ("start", "stop"))
            found, done = [], 0
            for text, end in zip(batch["text"].to_pylist(), np.cumsum(sizes).tolist()):
                words = text.encode("utf-8", "surrogatepass").split()
                found += [b" ".join(words[i:j + window - 1]) for i, j in zip(starts[done:end], stops[done:end])]
                done = end
            owner = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            yield pa.record_batch({
                "text_id": batch["text_id"].take(owner), "start": runs.field("start"), "seed": runs.field("seed"),
                "words": pa.array(found, pa.binary()).cast(pa.string()), "copies": batch["copies"].take(owner)})

    runs = F.filter("runs", lambda run: run.frequent == frequent)
    return (texts.select("text_id", "text", "copies", runs.alias("runs")).where(F.size("runs") > 0)
            .mapInArrow(cut, "text_id long, start int, seed long, words string, copies long"))


def _match(window: int, seed_words: int):
    def match(table: pa.Table) -> pa.Table:
        """The repeated parts of all pieces; equal pieces are indexed twice, since more change nothing."""
        table = table.combine_chunks()
        pieces = pa.concat_arrays(table["words"].chunks).dictionary_encode()
        kind = pieces.indices.to_numpy(zero_copy_only=False)
        times = np.bincount(kind, table["copies"].to_numpy())
        texts = pieces.dictionary.cast(pa.large_string())
        texts = pa.concat_arrays([texts, texts.take(pa.array(np.flatnonzero(times > 1)))])
        words = pc.split_pattern(texts, " ")
        offsets = words.offsets.to_numpy()
        # Code 0 ends every piece.
        codes = np.insert(words.flatten().dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64) + 1,
                          offsets[1:], 0)
        begins, ends = offsets[:-1] + np.arange(len(texts)), offsets[1:] + np.arange(len(texts))
        own = slice(0, len(times))
        part, begin, end = repeated_spans(FmIndex(codes, 2 * window - seed_words), codes, begins[own], ends[own], window)
        # Every piece takes over the parts of its kind.
        order = np.argsort(part, kind="stable")
        many = np.bincount(part, minlength=len(times))
        row = np.repeat(np.arange(len(kind)), many[kind])
        first = np.cumsum(many) - many
        at = np.arange(len(row)) - np.repeat(np.cumsum(many[kind]) - many[kind], many[kind])
        of = order[first[kind[row]] + at]
        start = table["start"].to_numpy()[row] - begins[part[of]]
        found = pa.table({"key": table["key"].take(pa.array(row)), "begin": pa.array(start + begin[of], pa.int32()),
                          "end": pa.array(start + end[of], pa.int32())})
        pa.default_memory_pool().release_unused()
        return found
    return match


def _joined_windows(starts: Column, window: int) -> Column:
    """The spans that windows starting at ``starts`` cover, neighbours joined."""
    whole = F.array_sort(starts)
    first = F.filter(whole, lambda i: ~F.array_contains(whole, i - 1))
    last = F.filter(whole, lambda i: ~F.array_contains(whole, i + 1))
    return F.zip_with(first, last, lambda i, j: F.struct(i.alias("begin"), (j + window).alias("end")))


def kept_words(text: str, spans: list[tuple[int, int]]) -> tuple[str, int]:
    """The words of a text outside of ``spans``, joined by blanks, and how many are inside."""
    words = text.encode("utf-8", "surrogatepass").split()
    kept, done = [], 0
    for begin, end in sorted(spans):
        kept += words[done:begin]
        done = max(done, end)
    kept += words[done:]
    return b" ".join(kept).decode("utf-8", "surrogatepass"), len(words) - len(kept)


def repeated_passages(docs: DataFrame, window: int = WINDOW, seed_words: int = SEED_WORDS,
                      frequent: int = FREQUENT, shard_words: int = SHARD_WORDS,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``spans`` and ``kept_sha256`` of every row.

    ``spans`` lists the parts (``begin``, ``end`` in words; they may overlap) whose
    windows of ``window`` words also start elsewhere, in another row or the same.
    ``n_removed`` counts the words in them, and ``kept_sha256`` is the digest of the
    others, joined by blanks.  :func:`kept_words` cuts a text by its spans.

    - Words are parted by white space and compared as they are.
    - A NULL text has no words.  Texts shorter than a window repeat nothing.
    - Repeated rows repeat each other.  Rows without an id count like any other.
    - Other columns are ignored, and an empty table gives an empty result.
    """
    body = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].alias("doc_id"), body.alias("text"), content_hash(body).alias("digest"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    seeds = rows.mapInArrow(_seeds(window, seed_words),
                            f"doc_id {id_type}, digest binary, seeds array<long>, starts array<int>")
    texts = saved(seeds.groupBy("digest").agg(F.first("seeds").alias("seeds"), F.first("starts").alias("starts"),
                                              F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_id"))
                  .withColumn("text_id", F.monotonically_increasing_id()))
    runs = texts.select("text_id", "copies", "starts", F.posexplode("seeds").alias("at", "seed")).select(
        "text_id", "copies", "seed", F.col("starts")[F.col("at")].alias("start"),
        F.col("starts")[F.col("at") + 1].alias("stop"))
    repeated = saved(runs.groupBy("seed").agg(F.sum("copies").alias("times")).where("times > 1")
                     .select(F.col("seed").alias("of"), (F.col("times") > frequent).alias("frequent")))
    wanted = (runs.join(sized(repeated), F.col("seed") == F.col("of")).groupBy("text_id")
              .agg(F.collect_list(F.struct("start", "stop", "seed", "frequent")).alias("runs")))
    wanted = texts.select("text_id", "copies", "first_id", F.col("digest").alias("of")).join(wanted, "text_id")
    # One row of each text is enough to look at; where rows repeat their ids too, their texts are alike.
    looked_at = F.col("doc_id").eqNullSafe(F.col("first_id")) & F.col("text_id").isNotNull()
    marked = saved(rows.join(wanted, F.col("digest") == F.col("of"), "left").select(
        "doc_id", "text_id", "copies", word_count("text").alias("n_words"),
        F.when(looked_at, F.col("runs")).alias("runs"), F.when(looked_at, F.col("text")).alias("text"),
        F.when(F.col("text_id").isNull(), F.sha2(F.trim(normalised("text")), 256)).alias("whole")))
    texts = marked.where("runs IS NOT NULL").select("text_id", "text", "copies", "runs")

    size = texts.agg(F.sum(F.aggregate("runs", F.lit(0).cast("long"), lambda n, run: (
        n + run.stop - run.start + F.lit(window))))).first()[0] or 0
    shard_of = lambda route: F.pmod(route, F.lit(size // shard_words + 1)).alias("shard")
    match = _match(window, seed_words)
    usual = (_pieces(texts, window, False)
             .select(F.col("text_id").alias("key"), "start", "words", "copies", shard_of(F.col("seed")))
             .groupBy("shard").applyInArrow(match, "key long, begin int, end int"))

    # Around frequent seeds, equal pieces become one and then equal windows do.
    reduced = lambda rows: rows.groupBy("key").agg(F.first("words").alias("words"), F.sum("copies").alias("copies"))
    pieces = _pieces(texts, window, True).withColumn("key", F.unhex(F.md5("words")))
    cut = F.transform(F.sequence(F.lit(1), F.size("all") - window + 1),
                      lambda i: F.array_join(F.slice("all", i, F.lit(window)), " "))
    windows = (reduced(pieces).select("key", "copies", F.split("words", " ").alias("all"))
               .select(F.col("key").alias("piece"), "copies", F.posexplode(cut).alias("at", "words"))
               .withColumn("key", F.unhex(F.md5("words"))))
    alone = (reduced(windows)
             .select("key", F.lit(0).alias("start"), "words", "copies", shard_of(F.xxhash64("words")))
             .groupBy("shard").applyInArrow(match, "key binary, begin int, end int"))
    # Saved, so that a piece found in very many texts can be split among tasks.
    inside = saved(windows.select("piece", "at", "key").join(alone.select("key"), "key")
                   .groupBy("piece").agg(F.collect_list("at").alias("found")))
    again = (pieces.select("text_id", "start", F.col("key").alias("piece")).join(sized(inside), "piece")
             .select("text_id", "start", F.explode(_joined_windows(F.col("found"), window)).alias("s"))
             .select(F.col("text_id").alias("key"), (F.col("start") + F.col("s.begin")).alias("begin"),
                     (F.col("start") + F.col("s.end")).alias("end")))
    spans = (usual.unionByName(again).groupBy(F.col("key").alias("of"))
             .agg(F.collect_set(F.struct("begin", "end")).alias("spans")))

    def rest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        cut = [kept_words(t, [(x["begin"], x["end"]) for x in s]) for t, s in zip(texts, spans)]
        return pd.DataFrame(cut, columns=["kept", "n_removed"])

    none = F.array().cast("array<struct<begin:int,end:int>>")
    cut = texts.join(spans, F.col("text_id") == F.col("of"), "left").select(
        "text_id", "text", F.coalesce("spans", none).alias("spans"))
    left = F.pandas_udf(rest, "kept string, n_removed long")("text", "spans")
    results = (cut.select(F.col("text_id").alias("of"), "spans", left.alias("left"))
               .select("of", "spans", "left.n_removed", F.sha2("left.kept", 256).alias("kept"))
               .dropDuplicates(["of"]))
    shared = marked.where("text_id IS NOT NULL").select("doc_id", "text_id", "n_words").join(
        results, F.col("text_id") == F.col("of")).select("doc_id", "n_words", "n_removed", "spans", F.col("kept").alias("kept_sha256"))
    return marked.where("text_id IS NULL").select(
        "doc_id", "n_words", F.lit(0).cast("long").alias("n_removed"), none.alias("spans"),
        F.col("whole").alias("kept_sha256")).unionByName(shared)
