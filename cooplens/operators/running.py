"""Running totals and look-ahead along ordered rows, however many share a key.

A window over all rows of a key runs in one task, which a key with a third of
all rows would stop.  Here the rows of the whole table are numbered in their
order and cut into blocks of equal size.  Windows run inside the blocks, and
a small table with one row per key and block carries what the blocks before
or after contribute.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cooplens.operators.relational import sequential_ids

#: Rows of a block.
BLOCK_ROWS = 50_000


def in_blocks(df: DataFrame, key: str, order: Sequence[str], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``df`` in the order of ``key`` and ``order``, with ``_n`` (place in the whole
    table) and ``_bloque``.  The rows are saved to the checkpoint folder."""
    numbered = sequential_ids(df, [key, *order], "_n")
    return numbered.withColumn("_bloque", F.floor(F.col("_n") / block_rows))


def with_earlier_blocks(rows: DataFrame, key: str, per_block: Mapping[str, Column],
                        over_blocks: Mapping[str, Column], later: bool = False) -> DataFrame:
    """``rows`` joined with what the other blocks of their key before them add up to.

    ``per_block`` are aggregates of a block's rows, ``over_blocks`` expressions on
    those, which are aggregated over the key's earlier (or ``later``) blocks, the
    nearest one last.
    """
    order = Window.partitionBy(key).orderBy(F.desc("_bloque") if later else "_bloque")
    others = order.rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(key, "_bloque").agg(*[c.alias(name) for name, c in per_block.items()])
    return rows.join(blocks.select(key, "_bloque", *[c.over(others).alias(name) for name, c in over_blocks.items()]),
                     [key, "_bloque"])


def inside_block(key: str, backwards: bool = False) -> Window:
    """The rows of a key's block up to the current one; ``backwards``, from the last row
    back to it.  Either way a running aggregate costs one step a row."""
    order = F.desc("_n") if backwards else F.col("_n")
    return Window.partitionBy(key, "_bloque").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
