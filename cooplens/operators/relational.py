"""Relational building blocks shared by the pipelines.

Each helper returns a lazy DataFrame plan.  Only :func:`latest_snapshot`,
which fetches one value, and :func:`sequential_ids` run a job on their own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SNAPSHOT_COLUMN = "dw_fechacarga"


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date``, ISO text (``2024-06-30``) or day-first text
    (``30/06/2024``, as the core banking system writes dates) for date
    parameters."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    if "/" in text:
        return dt.datetime.strptime(text, "%d/%m/%Y").date()
    return dt.date.fromisoformat(text)


def snapshot(
    df: DataFrame,
    as_of: dt.date | str,
    grain: Sequence[str] | None = None,
    column: str = SNAPSHOT_COLUMN,
) -> DataFrame:
    """Rows of one weekly snapshot, identical rows counted once.

    ``grain`` names the entity key of the snapshot table.  The warehouse
    delivers rows that agree on (key, load date) as exact copies, so
    removing duplicates on the key alone equals removing identical rows,
    and it leaves the result hash-partitioned on the key: a following
    join on that key needs no second shuffle.  Without ``grain`` every
    column is compared.
    """
    rows = df.where(F.col(column) == F.lit(as_date(as_of)))
    return rows.dropDuplicates(list(grain)) if grain else rows.distinct()


def latest_snapshot(df: DataFrame, on_or_before: dt.date | str | None = None,
                    column: str = SNAPSHOT_COLUMN) -> dt.date | None:
    """Latest load date of a snapshot table (on or before a day, if given).

    One aggregate over the load-date column only; on a table partitioned
    by load date it touches no data files' columns.
    """
    rows = df.select(column)
    if on_or_before is not None:
        rows = rows.where(F.col(column) <= F.lit(as_date(on_or_before)))
    return rows.agg(F.max(column)).first()[0]


def with_code_text(df: DataFrame, codes: DataFrame, table: int, code_col: str, out_col: str,
                   rstrip: bool = False) -> DataFrame:
    """``df`` plus ``out_col``, the dictionary text of ``code_col`` in code table
    ``table`` (NULL for unknown codes; trailing spaces removed with ``rstrip``).

    The code table is reduced to one text per code, the smallest if a code is
    listed twice, and left-joined; the planner decides from its measured
    size whether to broadcast it.
    """
    text = F.min("tbldescri")
    texts = (codes.where(F.col("tblcodtab") == table)
             .groupBy(F.col("tblcodarg").alias("_code"))
             .agg((F.rtrim(text) if rstrip else text).alias(out_col)))
    return df.join(texts, df[code_col] == texts["_code"], "left").drop("_code")


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    payload: Sequence[str]) -> DataFrame:
    """The row with the smallest ``order`` tuple of each group.

    Computed as ``min(struct(order..., payload...))``, an aggregate with a
    map-side partial step, so a group holding a large share of all rows
    is reduced before the shuffle instead of being sorted in one task.
    """
    fields = list(order) + [p for p in payload if p not in order]
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_best")
    grouped = df.groupBy(*keys).agg(best)
    return grouped.select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload])


def rows_not_in(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is ``NOT IN`` the one-column table ``keys``.

    As in SQL, a NULL key removes every row, and a NULL value stays only if there
    are no keys.  Two counts settle those cases, which leaves a plain anti join
    that the planner may run without a broadcast, however long the list.
    """
    keys = keys.toDF("_clave")
    rows, filled = keys.agg(F.count(F.lit(1)), F.count("_clave")).first()
    if not rows:
        return df
    if filled < rows:
        return df.where(F.lit(False))
    kept = df.where(F.col(column).isNotNull())
    return kept.join(keys.distinct(), F.col(column) == F.col("_clave"), "left_anti")


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows that ``DELETE ... WHERE predicate`` would keep: a NULL test keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def update_where(df: DataFrame, values: Mapping[str, object],
                 predicate: Column | None = None) -> DataFrame:
    """Rows as ``UPDATE ... SET col = value [WHERE predicate]`` leaves them.

    ``values`` maps column names to new values (Columns or literals, cast
    to the column's type).  Without ``predicate`` every row changes; with
    one, only rows where it is true do (a NULL test leaves the row as it
    was).  The result is a new DataFrame to publish as the table's next
    version.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    unknown = set(values) - set(types)
    if unknown:
        raise ValueError(f"columns not in the table: {sorted(unknown)}")
    hit = F.coalesce(predicate, F.lit(False)) if predicate is not None else F.lit(True)
    return df.withColumns({
        name: F.when(hit, (v if isinstance(v, Column) else F.lit(v)).cast(types[name]))
               .otherwise(F.col(name))
        for name, v in values.items()})


def stamped(df: DataFrame, **constants: object) -> DataFrame:
    """A copy of ``df`` with constant columns added, such as a load status or
    the report date (``SELECT *, constant AS name``)."""
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


def unpivot_non_null(df: DataFrame, ids: Sequence[str], values: Sequence[str],
                     name_col: str, value_col: str) -> DataFrame:
    """Columns to rows, dropping NULL values as SQL ``UNPIVOT`` does."""
    long = df.unpivot(list(ids), list(values), name_col, value_col)
    return long.where(F.col(value_col).isNotNull())


def distinct_rows(df: DataFrame) -> DataFrame:
    """The distinct rows of a table whose rows seldom repeat.

    They are shuffled before they are compared: combining them first would hold all rows
    of a task in memory and leave out hardly any.
    """
    return df.repartition(*df.columns).distinct()


def keys_repeated(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur on more than one row, with their row count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("Filas"))
            .where(F.col("Filas") > 1))


def sequential_ids(df: DataFrame, order: Sequence[Column | str], id_col: str = "id",
                   start: int = 0) -> DataFrame:
    """Number rows ``start+1 .. start+n`` without gaps in a total ``order``,
    as an identity column would, without funnelling the data into one task.

    The rows are range-partitioned and sorted on ``order`` and the result
    is checkpointed to the session's reliable checkpoint folder, so the
    partition layout is fixed even if executors are lost.  Each row's id
    is then its partition's offset (the running count of the earlier
    partitions, a table with one row per partition) plus its position
    inside the partition, read from ``monotonically_increasing_id``.
    """
    from cooplens.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    fixed = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    fixed = (fixed.withColumn("_part", F.shiftright(F.col("_mid"), 33))
             .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    counts = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql import Window

    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition: a size bounded by the partition count.
    numbered = fixed.join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.lit(start) + F.col("_offset") + F.col("_pos") + F.lit(1)).cast("bigint").alias(id_col),
        *[c for c in df.columns],
    )
