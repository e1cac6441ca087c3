"""Formatting conversations as training text in budgeted windows.

A conversation that is longer than a model can read becomes several
windows.  Prefix sums of the turns' tokens choose them: they divide the
conversation into cells of three quarters of ``new_tokens``, and the turns that
end within a cell form a span.  Its first turn may begin in the cell before, as
long as it has at most the quarter that is left; a longer turn that crosses a
border is a span of its own.  So no span cuts a turn, and none exceeds
``new_tokens`` unless a single turn does.

A window shows the conversation's system turn, then limited history (the
last turns of the span before, up to ``history_tokens``), then its own
span.  The loss mask covers the assistant texts of the span alone, so a
repeated text is never a target twice.

All of it is expressed on columns.  The prefix sums first add up blocks of
turns, so a conversation of any length is spread over many tasks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cooplens.llm.frames import saved

TURN = "<turn>"
END = "</turn>\n"
#: Parses what ``turn_text`` writes: role and text, both escaped.
TURN_PATTERN = re.compile(r"<turn>((?:[^\\\n]|\\.)*)\n(.*?)</turn>\n", re.DOTALL)

NEW_TOKENS = 1024
HISTORY_TOKENS = 256
#: Turn numbers that are added up together before the prefix sums.
BLOCK_TURNS = 256


def escaped(text: Column) -> Column:
    """The text without turn marks: a backslash goes before ``>`` in ``turn>``
    and before every backslash."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("turn>"), F.lit("turn\\>"))


def unescaped(text: str) -> str:
    """The text that :func:`escaped` was given."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def token_estimate(text: Column) -> Column:
    """Words, numbers and marks of a text, a fair estimate of its tokens."""
    return F.regexp_count(text, F.lit(r"\p{L}{1,6}|\p{N}{1,3}|[^\s\p{L}\p{N}]"))


def _placed(turns: DataFrame) -> DataFrame:
    """``turns`` plus ``begin``, the tokens of the conversation before each turn."""
    block = F.floor(F.col("turn") / BLOCK_TURNS).alias("block")
    turns = turns.withColumn("block", block)
    blocks = turns.groupBy("conv_id", "block").agg(F.sum("tokens").alias("sum"))
    before = (Window.partitionBy("conv_id").orderBy("block")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select(F.struct("conv_id", "block").alias("at"),
                            F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("offset"))
    inside = (Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = turns.withColumn("inside", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
    return (rows.join(offsets, F.struct("conv_id", "block").eqNullSafe(F.col("at")))
            .withColumn("begin", F.col("offset") + F.col("inside"))
            .drop("block", "inside", "offset", "at"))


def chat_windows(conversations: DataFrame, new_tokens: int = NEW_TOKENS,
                 history_tokens: int = HISTORY_TOKENS) -> DataFrame:
    """One row per window of every conversation (``conv_id``, ``turn``, ``role``, ``text``).

    - ``conv_id`` and ``begin``: the tokens of the conversation before the window
    - ``text``: the formatted window
    - ``new_from``: code points of ``text`` that repeat earlier turns, at its start
    - ``loss``: the spans (``start``, ``end`` in code points) of the target texts

    Turns are in the order of ``turn``, NULL first, then of role and text.
    NULL roles and texts are empty.  Repeated rows are turns of their own, and
    rows with a NULL ``conv_id`` form one conversation.  Other columns are
    ignored.  An empty table gives an empty result.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    shown = F.concat(F.lit(TURN), F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("\\\n")),
                     F.lit("\n"))
    turns = (conversations.select("conv_id", "turn", role, text)
             .withColumn("tokens", token_estimate("text") + F.lit(4)))
    placed = (_placed(turns).withColumn("head", shown).withColumn("body", escaped(F.col("text")))
              .withColumn("end", F.col("begin") + F.col("tokens")))
    spare = new_tokens // 4
    cell_at = lambda place: F.floor(place / (new_tokens - spare))
    cell = cell_at(F.col("end") - 1)
    crosses = (cell_at(F.col("begin")) != cell) & (F.col("tokens") > spare)
    span = Window.partitionBy("conv_id", "cell", "crosses")
    spans = saved(placed.withColumns({"cell": cell, "crosses": crosses}).select(
        "conv_id", "begin", "role", "head", "body",
        F.min("begin").over(span).alias("first"), F.max("end").over(span).alias("next")))
    kind = lambda k, window: F.struct(F.lit(k).alias("kind"), window.alias("window"))
    # A turn belongs to its own span, and to the next one as history if it is near its start.
    history = F.col("begin") >= F.col("next") - history_tokens
    shares = spans.withColumn("share", F.explode(F.array_compact(F.array(
        kind(2, F.col("first")), F.when(history, kind(1, F.col("next")))))))
    turn = F.struct("share.kind", "begin", "role", "head", "body")
    windows = (shares.groupBy("conv_id", F.col("share.window").alias("window"))
               .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
               .where(F.exists("turns", lambda t: t.kind == 2)))
    system = (spans.where("role = 'system'").groupBy("conv_id")
              .agg(F.min(F.struct("begin", "role", "head", "body")).alias("system"))
              .select(F.struct("conv_id").alias("of"), "system"))
    windows = windows.join(system, F.struct("conv_id").eqNullSafe(F.col("of")), "left")
    missing = F.col("system").isNotNull() & (F.col("system.begin") < F.col("turns")[0].begin)
    lead = F.array(F.struct(F.lit(0).alias("kind"), F.col("system.begin"), F.col("system.role"),
                            F.col("system.head"), F.col("system.body")))
    turns = F.when(missing, F.concat(lead, F.col("turns"))).otherwise(F.col("turns"))
    return windows.select("conv_id", "window", turns.alias("turns")).select(
        "conv_id", F.col("window").alias("begin"), *_rendered(F.col("turns")))


def _rendered(turns: Column) -> list[Column]:
    """Text, length of the repeated part, and loss spans of a window's turns."""
    written = lambda t: F.concat(t.head, t.body, F.lit(END))
    text = F.array_join(F.transform(turns, written), "")
    start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("new_from"),
                     F.array().cast("array<struct<start:int,end:int>>").alias("loss"))

    def add(state: Column, t: Column) -> Column:
        head, size = F.length(t.head), F.length(t.body)
        begin = state.at + head
        end = begin + size + F.lit(len(END))
        target = (t.kind == 2) & (t.role == "assistant")
        spans = F.array(F.struct(begin.alias("start"), (begin + size).alias("end")))
        return F.struct(end.alias("at"), F.when(t.kind < 2, end).otherwise(state.new_from).alias("new_from"),
                        F.when(target, F.concat(state.loss, spans)).otherwise(state.loss).alias("loss"))

    marks = F.aggregate(turns, start, add)
    return [text.alias("text"), marks.new_from.alias("new_from"), marks.loss.alias("loss")]
