"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cooplens.session import ensure_checkpoint_dir

#: The white space that separates words: the blank and U+0009 to U+000D.
BLANKS = r"\x20\x09-\x0D"
WORD = f"[^{BLANKS}]+"

#: Most rows of a lookup that is sent to every executor.
MAX_BROADCAST_ROWS = 50_000


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder.

    Later jobs read it from there, also after executors are lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def sized(lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``lookup`` with a broadcast hint if it has at most ``max_rows`` rows.

    The rows are counted, so pass a saved DataFrame.  A larger lookup comes
    back without a hint and is joined by a shuffle.
    """
    few = lookup.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(lookup) if few else lookup


def word_count(text: str | Column) -> Column:
    """Number of words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def unit_hash(*parts: str | Column) -> Column:
    """A repeatable pseudo-random number above 0 and below 1 for each row's ``parts``."""
    bits = F.shiftrightunsigned(F.xxhash64(*parts), 12).cast("double")
    return (bits + F.lit(0.5)) / F.lit(float(1 << 52))


def free_names(df: DataFrame, *wanted: str) -> list[str]:
    """The ``wanted`` column names, each lengthened until ``df`` has none like it."""
    taken = {c.lower() for c in df.columns}
    names = []
    for name in wanted:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        names.append(name)
    return names
