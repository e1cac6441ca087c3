"""Finding out which columns identify a row of a table.

Column sets are tried by size.  A set is no key once two different rows share its
values, and for nearly all sets a small part of the table has such rows.  Only
sets that no part disproves are checked over all rows.  If few rows share
the values of such a set, larger sets with its columns need to be checked on those
rows only.  Rows are told apart by hashes of all their values.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations
from math import prod
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cooplens.session import scratch_path

#: Size of a sketch as a power of two, which puts estimates within 2% most of the time,
#: and the share of the distinct values that an estimate reaches for certain.
SKETCH_BITS = 12
REACHED = 0.8

#: Rows of a part of the table, and of what counts as few rows.
PART_ROWS = 100_000


def _identity(columns: Sequence[str], hashed=F.xxhash64, seed: int = 0) -> Column:
    """A hash of the values that also tells which of them are NULL."""
    return hashed(F.lit(seed), *columns, *[F.col(c).isNull() for c in columns])


def estimates(rows: DataFrame) -> tuple[int, dict[str, int]]:
    """Estimated number of distinct rows, and of distinct values of each column."""
    total, *values = rows.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(_identity(s), SKETCH_BITS))
                                for s in (rows.columns, *[[c] for c in rows.columns])]).first()
    return total, dict(zip(rows.columns, values))


def hashed(rows: DataFrame) -> DataFrame:
    """Two hashes of each value, and one of the row, as a scratch table."""
    each = lambda f: F.array(*[_identity([c], f, i) for i, c in enumerate(rows.columns)])
    path = scratch_path(rows.sparkSession, f"hashed_rows_{uuid.uuid4().hex[:8]}")
    (rows.select(each(F.xxhash64).alias("h"), each(F.hash).alias("g"), _identity(rows.columns).alias("r"))
     .write.parquet(path))
    return rows.sparkSession.read.parquet(path)


def shared(rows: DataFrame, sets: Mapping[tuple[int, ...], int], parts: int = 1) -> set[tuple[int, ...]]:
    """The sets of column numbers, all of one size, whose values two different ``rows``
    of :func:`hashed` share.  Each set is checked on one of ``parts`` by the column given for it."""
    if not sets:
        return set()
    tried = rows.sparkSession.createDataFrame([(list(s), c) for s, c in sets.items()], "s array<int>, c int")
    places = range(len(next(iter(sets))))
    together = lambda a: reduce(Column.bitwiseXOR, [F.col(a)[F.col("s")[p]] for p in places])
    found = (rows.join(F.broadcast(tried), F.pmod(F.col("h")[F.col("c")], F.lit(parts)) == 0)
             .groupBy("s", together("h").alias("x"), together("g").alias("y"))
             .agg(F.min("r").alias("a"), F.max("r").alias("b")).where("a <> b").select("s").distinct())
    return {tuple(r[0]) for r in found.collect()}


def candidate_keys(df: DataFrame, largest: int = 3) -> list[tuple[str, ...]]:
    """All minimal sets of at most ``largest`` columns that identify a row.

    Exact repeated rows count once, and NULL is a value like any other.  In a
    table with fewer than two rows every column is a key.  ``df`` is read several times.
    """
    names = df.columns
    total, values = estimates(df)
    distinct = [values[c] for c in names]
    # All rows with some of a column's values: rows that share a value stay together.
    # Columns with fewer values than there are parts may have none or most rows in one.
    parts = total // PART_ROWS + 1
    diverse = [i for i, n in enumerate(distinct) if n >= parts]
    some = hashed(df.where(reduce(or_, [F.pmod(_identity([names[i]], seed=i), F.lit(parts)) == 0
                                        for i in diverse], F.lit(False))))

    keys: list[tuple[int, ...]] = []
    few: dict[tuple[int, ...], DataFrame] = {}
    for size in range(1, largest + 1):
        # Columns can't tell more rows apart than their values have combinations.
        sets = [s for s in combinations(range(len(names)), size)
                if not any(set(key) <= set(s) for key in keys)
                and prod(distinct[i] / REACHED for i in s) >= REACHED * total]
        # Rows that share the values of some of a set's columns are all it needs.
        within = {s: next((t for t in few if set(t) < set(s)), None) for s in sets}
        widest = {s: max(s, key=distinct.__getitem__) for s in sets if within[s] is None}
        failed = shared(some, {s: i for s, i in widest.items() if i in diverse}, parts)
        for t, rest in few.items():
            failed |= shared(rest, {s: s[0] for s in sets if within[s] == t})
        for s in sets:
            if s in failed:
                continue
            if within[s] is None:
                columns = [names[i] for i in s]
                again = (df.select(*columns, _identity(names).alias("_fila")).repartition(*columns)
                         .groupBy(*columns).agg(F.min("_fila").alias("_a"), F.max("_fila").alias("_b"),
                                                F.count("_fila").alias("_n"))
                         .where("_a <> _b").checkpoint())
                count = again.agg(F.sum("_n")).first()[0]
                if count:
                    if count <= PART_ROWS:
                        same = [df[c].eqNullSafe(again[c]) for c in columns]
                        few[s] = hashed(df.join(F.broadcast(again), same, "left_semi"))
                    continue
            keys.append(s)
    return [tuple(names[i] for i in key) for key in keys]
