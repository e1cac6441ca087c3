"""Mixing document sources to target weights.

Every source gets a share of all words by its weight, up to a multiple of
what it has.  A source below its target is repeated: complete epochs come
first, then a weighted random part of it.  That part follows Efraimidis
and Spirakis: each document draws an exponential key scaled by its quality
weight, and the documents with the smallest keys are taken until the
running total of their words reaches the budget.

The running total is never computed over a whole source.  Keys fall into
cells of about equal share, the cells' word counts show in which cell the
budget ends, and only that cell is ordered.  The result is one row per
source: how many epochs, and the key at which the last one stops.  Each
document then decides for itself from its own key, so no text is shuffled
and a source that holds a third of all documents is no bottleneck.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cooplens.llm.frames import BLANKS, WORD, free_names, saved, sized, unit_hash, word_count

#: Weights of the sources in the order of their names, repeated as needed.
SOURCE_WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
LEAST_QUALITY = 0.1
#: Cells into which a source's keys are divided.
CELLS = 4096
SEED = "mix"
#: Runs of marks that hardly occur in prose.
SYMBOLS = r"[#$%&*+<=>@\\^_|~{}\[\]]+"


def quality_weight(text: str | Column) -> Column:
    """Between 0.1 and 1: the share of a text's words that carry no stray symbols."""
    stray = F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0))
    return F.greatest(F.lit(LEAST_QUALITY), F.lit(1.0) - stray / F.greatest(word_count(text), F.lit(1)))


def sampling_key(id_col: Column, weight: Column) -> Column:
    """The exponential key of a document; small keys are taken first."""
    return -F.log(unit_hash(id_col, F.lit(SEED))) / weight


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from one row per source.

    A target is the source's weighted share of all words, or ``max_repeats``
    times its size if that is less; what the limit cuts off goes to the
    others by weight.  All targets lie on one level: ``target = min(limit,
    level * weight)``.  With the sources ordered by limit per weight, the
    level is the largest of the shares left when the sources before have
    taken their limits.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.select(
        "source", "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1).alias("weight"),
        (F.col("source_size") * F.lit(float(max_repeats))).alias("limit"))
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    shares = weighted.withColumn("share", left / F.sum("weight").over(after))
    level = F.max("share").over(everything)
    return shares.select("source", "source_size",
                         F.least("limit", level * F.col("weight")).alias("target"))


def _keyed(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return docs.select(docs[id_col].alias("doc_id"), docs[source_col].alias("source"),
                       word_count(docs[text_col]).alias("size"),
                       sampling_key(docs[id_col], quality_weight(docs[text_col])).alias("key"))


def _plan(keyed: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """One row per source: ``source_size``, ``target``, ``epochs``, and where the
    last part ends: documents with a key below ``cut_key`` are taken whole, and
    of those at it the share ``cut_share`` of their words.

    Keys are denser the higher the quality.  Cells even for the lowest quality hold
    at most ``1 / LEAST_QUALITY`` times the average for any other.
    """
    cell = F.floor((F.lit(1.0) - F.exp(-F.col("key") * LEAST_QUALITY)) * CELLS).alias("cell")
    cells = saved(keyed.groupBy("source", cell).agg(F.sum("size").alias("words")))
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")),
                             weights, max_repeats)
    size = F.greatest("source_size", F.lit(1))
    # Whole words first: a target just below full epochs is full epochs, not a part that never ends.
    words = F.round("target").cast("bigint")
    plan = saved(targets.withColumn("epochs", F.floor(words / size))
                 .withColumn("rest", words - F.col("epochs") * size))
    order = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    last = (cells.withColumn("before", F.coalesce(F.sum("words").over(order), F.lit(0))).alias("c")
            .join(sized(plan.select("source", "rest")).alias("p"),
                  F.col("c.source").eqNullSafe(F.col("p.source")))
            .where("before <= rest AND rest < before + words")
            .select("c.source", "cell", "before", "rest"))
    last = saved(last)
    near = (keyed.withColumn("cell", cell).alias("k")
            .join(sized(last).alias("l"), F.col("k.source").eqNullSafe(F.col("l.source"))
                  & (F.col("k.cell") == F.col("l.cell")))
            .groupBy("k.source", "key", "before", "rest").agg(F.sum("size").alias("words")))
    upto = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    done = F.col("before") + F.coalesce(F.sum("words").over(upto), F.lit(0))
    cut = (near.withColumn("done", done).where("done <= rest AND rest < done + words")
           .select(F.col("source").alias("of"), F.col("key").alias("cut_key"),
                   ((F.col("rest") - F.col("done")) / F.col("words")).alias("cut_share")))
    return saved(plan.join(cut, plan["source"].eqNullSafe(cut["of"]), "left")
                 .select("source", "source_size", "target", "epochs", "cut_key", "cut_share"))


def mixed_sizes(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                max_repeats: int = MAX_REPEATS, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` of every row.

    Sizes are in words.  ``taken`` counts the words that the mix takes of the
    row, repeats included; the last document of a source may be taken in part.

    - A NULL text has size 0.  A NULL source is a source of its own, after all others.
    - Rows with equal ids share a key; those at the end of a budget are taken
      in equal parts.
    - An empty table gives an empty result.
    """
    keyed = saved(_keyed(docs, id_col, text_col, source_col))
    plan = _plan(keyed, weights, max_repeats)
    part = (F.when(F.col("key") < F.col("cut_key"), F.col("size"))
            .when(F.col("key") == F.col("cut_key"), F.round(F.col("size") * F.col("cut_share")))
            .otherwise(0))
    return (keyed.alias("k").join(sized(plan).alias("p"), F.col("k.source").eqNullSafe(F.col("p.source")))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + part).cast("bigint").alias("taken")))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                    max_repeats: int = MAX_REPEATS, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken.

    The last document of a source's budget may end early, after a whole word.
    Odd rows are treated as :func:`mixed_sizes` states.
    """
    plan = _plan(saved(_keyed(docs, id_col, text_col, source_col)), weights, max_repeats)
    of, epochs, cut_key, cut_share, key, copy = free_names(
        docs, "_of", "_epochs", "_cut_key", "_cut_share", "_key", "_copy")
    plan = saved(plan.select(F.col("source").alias(of), F.col("epochs").alias(epochs),
                             F.col("cut_key").alias(cut_key), F.col("cut_share").alias(cut_share)))
    text = F.col(text_col)
    keyed = docs.withColumn(key, sampling_key(docs[id_col], quality_weight(docs[text_col])))
    whole = F.col(epochs) + F.when(F.col(key) < F.col(cut_key), 1).otherwise(0)
    partly = F.coalesce((F.col(key) == F.col(cut_key)) & (F.col(cut_share) > 0), F.lit(False))
    copies = F.sequence(F.lit(1).cast("bigint"), whole + partly.cast("int"))
    rows = (keyed.join(sized(plan), docs[source_col].eqNullSafe(F.col(of)))
            .withColumn(copy, F.explode(F.when(whole + partly.cast("int") > 0, copies))))
    words = F.regexp_extract_all(text, F.lit(f"{WORD}[{BLANKS}]*"), F.lit(0))
    start = F.array_join(F.slice(words, 1, F.round(F.size(words) * F.col(cut_share)).cast("int")), "")
    cut = F.when(partly & (F.col(copy) > whole), start).otherwise(text)
    return rows.withColumn(text_col, cut).select(*docs.columns)
