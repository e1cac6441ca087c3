"""Exact top-k search by inner product over integer vectors.

Each dimension is a term whose posting list holds the candidates' values.
The search follows MaxScore.  A query's largest possible contribution per
term bounds what the term can add.  Once k results are known, the terms
with the smallest bounds that together cannot reach the k-th score are
non-essential: the others, the essential ones, are traversed for all
candidates, and the non-essential terms are probed only for candidates
whose partial score and remaining bounds still compete.  Bounds are never
below the true contributions, so the result is exact.

Queries and candidates meet in blocks: every block of queries is searched
in every shard of candidates, and the shards' results are merged per query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 64
#: Candidates and queries that meet in a task.  Both are copied for each other's blocks,
#: so large blocks keep the copies few.
SHARD_ROWS = 16_384
BLOCK_QUERIES = 16_384
#: Queries that are worth a task of their own when cores are idle.
LEAST_QUERIES = 256
#: Candidates whose scores are built up together; the bounds follow the results in between.
CHUNK = 4096
#: Non-essential terms probed before candidates are dropped again.
PROBES = 8


def quantised(vector: str | Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of every component; NULL if a component or the vector
    is NULL or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return F.when(vector.isNotNull() & ~F.exists(vector, odd), whole)


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as columns (width, rows); shorter ones end in zeros."""
    lists = vectors.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(out.T)


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, ties to the smaller id, in order."""
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def max_score(query: np.ndarray, own_id: int, postings: np.ndarray, ids: np.ndarray,
              highs: np.ndarray, lows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The query's k best candidates of a shard: scores and ids.

    ``postings`` (terms, candidates) holds the values, ``highs`` and ``lows``
    their extremes per term.
    """
    bounds = np.maximum(query * highs, query * lows)
    order = np.argsort(-bounds, kind="stable")
    # after[i]: what the terms from place i on can add at most
    after = np.append(np.cumsum(bounds[order][::-1])[::-1], 0.0)
    # reach[i]: the same where a term may also add nothing
    reach = np.append(np.cumsum(np.maximum(bounds[order], 0)[::-1])[::-1], 0.0)
    top, top_ids = np.empty(0), np.empty(0, np.int64)
    for at in range(0, len(ids), CHUNK):
        part, part_ids = postings[:, at:at + CHUNK], ids[at:at + CHUNK]
        least = top[-1] if len(top) == k else -np.inf
        essential = int(np.count_nonzero(reach[:-1] >= least))
        terms = order[:essential]
        scores = query[terms] @ part[terms]
        alive = np.flatnonzero((scores + after[essential] >= least) & (part_ids != own_id))
        scores = scores[alive]
        for place in range(essential, len(order), PROBES):
            if not len(alive):
                break
            terms = order[place:place + PROBES]
            scores = scores + query[terms] @ part[np.ix_(terms, alive)]
            compete = scores + after[min(place + PROBES, len(order))] >= least
            scores, alive = scores[compete], alive[compete]
        if len(alive):
            top, top_ids = best_of(np.concatenate((top, scores)),
                                   np.concatenate((top_ids, part_ids[alive])), k)
    return top, top_ids


def _search(k: int):
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and candidates.num_rows:
            width = max(max(t["vector"].combine_chunks().value_lengths().to_pylist())
                        for t in (queries, candidates))
            postings, wanted = matrix(candidates["vector"], width), matrix(queries["vector"], width).T
            ids = candidates["vec_id"].to_numpy()
            highs, lows = postings.max(axis=1), postings.min(axis=1)
            for own_id, query in zip(queries["vec_id"].to_numpy(), wanted):
                scores, best = max_score(query, own_id, postings, ids, highs, lows, k)
                found["query_id"].append(np.full(len(best), own_id))
                found["vec_id"].append(best)
                found["score"].append(scores.astype(np.int64))
        return pa.table({n: pa.array(np.concatenate(v) if v else [], pa.int64()) for n, v in found.items()})
    return search


def in_blocks(queries: DataFrame, candidates: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table],
              schema: str) -> DataFrame:
    """``search`` applied to every block of queries with every shard of candidates.

    Both DataFrames are dealt by their ``vec_id``.  ``search`` gets a block and a
    shard, of which either may be empty.
    """
    shards = candidates.count() // SHARD_ROWS + 1
    wanted = queries.count()
    idle = queries.sparkSession.sparkContext.defaultParallelism // shards
    blocks = max(wanted // BLOCK_QUERIES, min(idle, wanted // LEAST_QUERIES)) + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    dealt = queries.withColumn("block", part(blocks)).withColumn("shard", every(shards))
    met = candidates.withColumn("shard", part(shards)).withColumn("block", every(blocks))
    return (dealt.groupBy("block", "shard").cogroup(met.groupBy("block", "shard"))
            .applyInArrow(search, schema))


def usable_vectors(vectors: DataFrame, *others: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   scale: int = SCALE) -> DataFrame:
    """``vec_id``, quantised ``vector`` and ``others`` of the rows that take part in a search."""
    rows = vectors.select(vectors[id_col].cast("long").alias("vec_id"),
                          quantised(vectors[vector_col], scale).alias("vector"), *others)
    return rows.where("vec_id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0")


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
          vector_col: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the k best rows for every query row.

    Scores are inner products of the vectors after ``floor(scale * x)``; ties go
    to the smaller id, and a row never finds itself.

    - Vectors that are NULL, or hold NULL or non-finite components, take no part,
      nor do rows without an id.
    - Missing components of shorter vectors count as 0.
    - A repeated candidate is found once for each of its rows; of a repeated
      query id, the smallest vector is searched.
    - Other columns are ignored.  With fewer than k candidates all are returned,
      and an empty table gives an empty result.
    """
    rows = usable_vectors(vectors, F.coalesce(is_query, F.lit(False)).alias("is_query"),
                          id_col=id_col, vector_col=vector_col, scale=scale)
    queries = rows.where("is_query").groupBy("vec_id").agg(F.min("vector").alias("vector"))
    found = in_blocks(queries, rows.select("vec_id", "vector"), _search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
