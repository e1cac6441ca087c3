"""Finding the rows in which two copies of a table differ.

The search goes down a tree of digests.  Each load of either copy is reduced to
its number of rows and the sums of two hashes of them.  Only loads with different
digests are read again, in parts of about a thousand keys, and only the rows
of parts that differ are compared one by one.  So a repair of one load costs a
scan of the table and a look at that load, and equal rows are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cooplens.session import ensure_checkpoint_dir

#: Keys of a part of a load.
PART_ROWS = 1000
#: Most parts that are sent to every executor; beyond it the rows are joined by a shuffle.
MAX_BROADCAST_PARTS = 100_000


def _digest(columns: list[str]) -> list[Column]:
    """Rows and two hash sums.  Hashes skip NULL, so the places of NULL are hashed as well."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    hashes = [F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(38,0)") for seed in (1, 2)]
    return [F.count(F.lit(1)).alias("_filas"), *[F.sum(h).alias(f"_suma{i}") for i, h in enumerate(hashes)]]


def _different(left: DataFrame, right: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """``keys`` whose digests differ, with the rows (``_filas``) of the larger side."""
    grouped = [df.groupBy(*keys).agg(*_digest(columns)) for df in (left, right)]
    both = reduce(DataFrame.unionByName, grouped).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_copias"), F.max("_filas").alias("_filas"),
        *[(F.min(c) != F.max(c)).alias(f"_otra_{c}") for c in ("_filas", "_suma0", "_suma1")])
    found = both.where("_copias = 1 OR _otra__filas OR _otra__suma0 OR _otra__suma1").select(*keys, "_filas")
    ensure_checkpoint_dir(found.sparkSession)
    return found.checkpoint(eager=True)


def differing_rows(origin: DataFrame, other: DataFrame, key: str, load_col: str,
                   part_rows: int = PART_ROWS) -> tuple[DataFrame, DataFrame]:
    """The rows of both copies that lie in differing parts of differing loads."""
    columns = sorted(origin.columns)
    loads = _different(origin, other, [load_col], columns)
    # One row per load.
    sizes = {r[load_col]: r["_filas"] for r in loads.collect()}
    known = [day for day in sizes if day is not None]
    here = F.col(load_col).isin(known)
    if None in sizes:
        here |= F.col(load_col).isNull()
    parts = F.broadcast(loads.select(F.col(load_col).alias("_carga"), F.ceil(F.col("_filas") / part_rows).alias("_partes")))
    split = [df.where(here).join(parts, F.col(load_col).eqNullSafe(F.col("_carga")))
             .withColumn("_parte", F.pmod(F.xxhash64(key), F.col("_partes"))) for df in (origin, other)]
    wanted = _different(*split, [load_col, "_parte"], columns).select(
        F.struct(load_col, "_parte").alias("_lugar"))
    if wanted.limit(MAX_BROADCAST_PARTS + 1).count() <= MAX_BROADCAST_PARTS:
        wanted = F.broadcast(wanted)
    left, right = (df.join(wanted, F.struct(load_col, "_parte").eqNullSafe(F.col("_lugar")), "left_semi")
                   .select(*origin.columns) for df in split)
    return left, right


def locate_load_differences(origin: DataFrame, other: DataFrame, key: str = "numerocaja",
                            load_col: str = "dw_fechacarga", part_rows: int = PART_ROWS) -> DataFrame:
    """Keys that ``other`` lacks (``FALTA``), has in excess (``SOBRA``) or has changed (``CAMBIA``).

    ``Columnas`` lists a changed row's differing columns.  NULL equals only NULL, and
    text is compared exactly.  Rows that repeat a key are copies and count once.
    """
    left, right = (df.dropDuplicates([key]).select(F.struct(*origin.columns).alias(name))
                   for df, name in zip(differing_rows(origin, other, key, load_col, part_rows), ("_a", "_b")))
    pairs = left.join(right, F.col(f"_a.{key}") == F.col(f"_b.{key}"), "full")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"_a.{c}").eqNullSafe(F.col(f"_b.{c}")), c) for c in sorted(origin.columns) if c != key]))
    kind = F.when(F.col("_b").isNull(), "FALTA").when(F.col("_a").isNull(), "SOBRA").otherwise("CAMBIA")
    either = lambda c: F.coalesce(f"_a.{c}", f"_b.{c}").alias(c)
    found = pairs.select(either(key), either(load_col), kind.alias("Diferencia"), changed.alias("_columnas"))
    return found.where("Diferencia <> 'CAMBIA' OR size(_columnas) > 0").select(
        key, load_col, "Diferencia",
        F.when(F.col("Diferencia") == "CAMBIA", F.array_join("_columnas", ", ")).alias("Columnas"))
