"""Exact deduplication of documents.

Texts are equal when they are identical after every run of white space
became one blank.  Equal texts form a class, and the row with the smallest
id stays.

The classes come from one aggregate on a 128-bit content hash together with
the text, so the grouping compares bytes wherever hashes agree and two
texts with colliding hashes stay apart.  Each task reduces its own copies
before the shuffle, and a class that holds a third of all rows arrives as a
few rows.  Every row then finds its class by digests alone: that join moves
no text unless the caller asks for it, and Spark can split its hot keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cooplens.llm.frames import free_names

#: What the exact deduplication returns for each document.
EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER same AS kept,
       sha256(body) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY body)
"""


def normalised(text: str | Column) -> Column:
    """The text with each run of white space as one blank; NULL is empty.

    Replacing single characters is far cheaper than a pattern, which only the
    few texts with adjacent blanks need.
    """
    body = F.coalesce(text, F.lit(""))
    for blank in "\t\n\x0b\f\r":
        body = F.replace(body, F.lit(blank), F.lit(" "))
    runs = F.contains(body, F.lit("  "))
    return F.when(runs, F.regexp_replace(body, " {2,}", " ")).otherwise(body)


def content_hash(body: Column) -> Column:
    """128-bit hash of a text."""
    return F.unhex(F.md5(body))


def _with_class(docs: DataFrame, id_col: str, text_col: str,
                hash_text: Callable[[Column], Column]) -> tuple[DataFrame, Column, Column, Column]:
    """``docs`` joined with the class of each row; the class's smallest id, its
    number of rows, and the digest of the row's text."""
    key, digest, of, first, rows = free_names(docs, "_key", "_digest", "_class", "_first", "_rows")
    body = normalised(docs[text_col])
    classes = (docs.select(docs[id_col].alias("id"), body.alias("body"))
               .groupBy(hash_text(F.col("body")).alias("hash"), "body")
               .agg(F.min("id").alias(first), F.count(F.lit(1)).alias(rows))
               .select(F.concat("hash", F.unhex(F.sha2("body", 256))).alias(of), first, rows))
    keyed = (docs.withColumn(digest, F.unhex(F.sha2(body, 256)))
             .withColumn(key, F.concat(hash_text(body), F.col(digest))))
    joined = keyed.join(classes, F.col(key) == F.col(of))
    return joined, F.col(first), F.col(rows), F.col(digest)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                hash_text: Callable[[Column], Column] = content_hash) -> DataFrame:
    """``docs`` plus ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep_id`` is the smallest id of the row's class, ``group_size`` the
    number of rows in the class, ``kept`` whether the row is the one that
    stays, and ``text_sha256`` the digest of the normalised text.

    - NULL and empty texts are one class.
    - A row without an id stays only if its whole class has none.
    - Rows that repeat id and text are one document and share the verdict.
    - Columns of ``docs`` with the names of the four results are replaced.
    - An empty table gives an empty result.
    """
    results = {"keep_id", "group_size", "kept", "text_sha256"}
    joined, first, rows, digest = _with_class(docs, id_col, text_col, hash_text)
    own = [F.col(c) for c in docs.columns if c.lower() not in results]
    return joined.select(
        *own, first.alias("keep_id"), rows.alias("group_size"),
        F.col(id_col).eqNullSafe(first).alias("kept"),
        F.lower(F.hex(digest)).alias("text_sha256"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class of equal texts, with the columns of ``docs``.

    It is a row with the smallest id of its class, or any row if none has an id.
    Rows are reduced before the shuffle, so frequent texts cost no more than others.
    """
    body = normalised(docs[text_col])
    order = F.struct(docs[id_col].isNull(), docs[id_col])
    return (docs.select(F.concat(content_hash(body), F.unhex(F.sha2(body, 256))).alias("class"),
                        order.alias("order"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
            .groupBy("class").agg(F.min_by("row", "order").alias("row")).select("row.*"))
