"""Mining hard negatives for training retrieval models.

Every anchor has some positives, its best matches of the same label.  Rows of
another label are hard negatives for a positive when their score lies in a
window below that of the positive: high enough to be confusing, low enough
to be no unlabelled positive.

The windows of an anchor's positives overlap, so they are answered together.
Their upper limits cut the scores into disjoint slots.  Each task keeps the
best few rows of every slot, and so does the merge of the tasks' results.  A
window then reads its own slot and those below it, best first, until it has
enough.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cooplens.llm.frames import saved
from cooplens.llm.vector_search import in_blocks, matrix, usable_vectors

SCALE = 256
#: A negative's score lies between these hundredths of the positive's.
LOW, HIGH = 50, 95
#: Scores that a task holds at a time.
SCORES_AT_ONCE = 4_000_000

FOUND = "anchor_id long, slot int, vec_id long, score long"


def first_places(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores in order, ties to the earlier place."""
    places = np.arange(len(scores))
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return places[np.argsort(-scores[places], kind="stable")][:k]


def _scored(anchors: pa.Table, candidates: pa.Table):
    """For every anchor: its row, and ids, labels' equality and scores of all candidates by id."""
    width = max(max(t["vector"].combine_chunks().value_lengths().to_pylist()) for t in (anchors, candidates))
    candidates = candidates.sort_by("vec_id")
    postings, wanted = matrix(candidates["vector"], width), matrix(anchors["vector"], width).T
    ids, own_ids = candidates["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
    labels = pa.chunked_array([*anchors["label"].chunks, *candidates["label"].chunks]).combine_chunks()
    labels = labels.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    own_labels, labels = labels[:len(own_ids)], labels[len(own_ids):]
    step = max(1, SCORES_AT_ONCE // len(ids))
    for at in range(0, len(own_ids), step):
        for i, scores in enumerate(wanted[at:at + step] @ postings, at):
            yield i, ids, labels == own_labels[i], np.where(ids == own_ids[i], -np.inf, scores)


def _table(found: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.Table:
    """Rows of ``FOUND`` from (anchor, slot, ids, scores)."""
    sizes = [len(ids) for _, _, ids, _ in found]
    joined = lambda parts: np.concatenate([np.empty(0, np.int64), *parts]).astype(np.int64)
    return pa.table({
        "anchor_id": np.repeat(np.array([f[0] for f in found], np.int64), sizes),
        "slot": np.repeat(np.array([f[1] for f in found], np.int32), sizes),
        "vec_id": joined(f[2] for f in found), "score": joined(f[3] for f in found)})


def _positives(k: int):
    def search(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and candidates.num_rows:
            own_ids = anchors["vec_id"].to_numpy()
            for i, ids, alike, scores in _scored(anchors, candidates):
                alike &= scores > -np.inf
                ids, scores = ids[alike], scores[alike]
                best = first_places(scores, k)
                found.append((own_ids[i], 0, ids[best], scores[best]))
        return _table(found)
    return search


def _negatives(k: int):
    def search(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and candidates.num_rows:
            own_ids, limits = anchors["vec_id"].to_numpy(), anchors["limits"].to_pylist()
            for i, ids, alike, scores in _scored(anchors, candidates):
                near = ~alike & (scores >= limits[i][-1]) & (scores <= limits[i][0])
                ids, scores = ids[near], scores[near]
                # The last limit is where the lowest window ends; it opens no slot.
                for slot, upper in enumerate(limits[i][:-1]):
                    inside = scores <= upper
                    if slot + 2 < len(limits[i]):
                        inside &= scores > limits[i][slot + 1]
                    best = first_places(scores[inside], k)
                    found.append((own_ids[i], slot, ids[inside][best], scores[inside][best]))
        return _table(found)
    return search


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of every anchor and slot."""
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = LOW, high: int = HIGH, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", scale: int = SCALE) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Scores are inner products of the vectors after ``floor(scale * x)``; higher ones
    come first, ties to the smaller id.  An anchor's positives are its best rows of
    the same label.  Each gets the best rows of other labels whose score is between
    ``low`` and ``high`` hundredths of its own.

    - Rows without an id or label take no part, nor do vectors that are NULL, or
      hold NULL or non-finite components.
    - Missing components of shorter vectors count as 0.
    - A positive with a negative score has an empty window, so no negatives.
    - A repeated row is found once for each copy; of a repeated anchor id, the
      smallest label and vector are used.  A row never finds its own id.
    - Other columns are ignored, and an empty table gives an empty result.
    """
    rows = usable_vectors(vectors, vectors[label_col].cast("string").alias("label"),
                          F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
                          id_col=id_col, vector_col=vector_col, scale=scale).where("label IS NOT NULL")
    candidates = rows.select("vec_id", "label", "vector")
    anchors = saved(rows.where("is_anchor").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
                    .select("vec_id", "row.label", "row.vector"))
    alike = _best(in_blocks(anchors, candidates, _positives(positives), FOUND), positives)
    window = F.struct("place", F.col("vec_id").alias("id"), "score",
                      F.ceil(F.col("score") * low / 100).alias("lower"), F.expr(f"score * {high} div 100").alias("upper"))
    wanted = saved(alike.where("score >= 0").groupBy("anchor_id")
                   .agg(F.sort_array(F.collect_list(window)).alias("windows")))
    # Upper limits from the top, each once, and the end of the lowest window.
    uppers = F.sort_array(F.array_distinct("windows.upper"), asc=False)
    limits = F.concat(uppers, F.array(F.array_min("windows.lower"))).alias("limits")
    limited = (anchors.join(wanted.select("anchor_id", limits), F.col("vec_id") == F.col("anchor_id"))
               .select("vec_id", "label", "vector", "limits"))
    slots = _best(in_blocks(limited, candidates, _negatives(negatives), FOUND), negatives)
    near = F.struct("slot", F.col("place"), F.col("vec_id").alias("id"), "score")
    # At most ``negatives`` rows of each slot, so a list is short; slots from the top down are best first.
    listed = slots.groupBy(F.col("anchor_id").alias("of")).agg(F.sort_array(F.collect_list(near)).alias("near"))
    merged = (wanted.join(listed, F.col("anchor_id") == F.col("of"))
              .select("anchor_id", uppers.alias("uppers"), "near", F.explode("windows").alias("w")))
    below = F.filter("near", lambda n: n.slot >= F.array_position("uppers", F.col("w.upper")) - 1)
    inside = F.filter(F.slice(below, 1, negatives), lambda n: n.score >= F.col("w.lower"))
    return (merged.select("anchor_id", "w", F.posexplode(inside).alias("at", "n"))
            .select("anchor_id", F.col("w.id").alias("positive_id"), (F.col("at") + 1).alias("rank"),
                    F.col("n.id").alias("negative_id"), F.col("w.score").alias("positive_score"),
                    F.col("n.score").alias("negative_score")))
