"""Reading formatted chat windows back, to verify that nothing was lost."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cooplens.llm.chat import TURN_PATTERN, unescaped

#: Ids pass through pandas as text, which keeps large ones exact beside NULL.
DIGEST = ("conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
          "formatted_chars long, n_windows long")


class _Conversation:
    """What has been read so far of one conversation."""

    def __init__(self, conv_id) -> None:
        self.conv_id = conv_id
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = self.windows = 0

    def read(self, text: str, new_from: int, loss) -> None:
        self.windows += 1
        self.chars += len(text)
        for role, said in TURN_PATTERN.findall(text, new_from):
            self.n_turns += 1
            self.turns.update(f"{unescaped(role)}\n{unescaped(said)}\n".encode("utf-8", "surrogatepass"))
        for span in loss:
            target = unescaped(text[span["start"]:span["end"]])
            self.loss_chars += len(target)
            self.loss.update(target.encode("utf-8", "surrogatepass"))

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars,
                self.loss.hexdigest(), self.chars, self.windows)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in DIGEST.split(", ")]
    current: _Conversation | None = None
    for batch in batches:
        done = []
        for conv_id, text, new_from, loss in zip(batch["conv_id"], batch["text"], batch["new_from"], batch["loss"]):
            if current is None or current.conv_id != conv_id:
                if current is not None:
                    done.append(current.row())
                current = _Conversation(conv_id)
            current.read(text, new_from, loss)
        yield pd.DataFrame(done, columns=columns)
    if current is not None:
        yield pd.DataFrame([current.row()], columns=columns)


def chat_digest(windows: DataFrame) -> DataFrame:
    """One row per conversation, parsed from its formatted windows alone.

    ``turns_sha256`` covers role and text of every turn once, ``loss_sha256``
    the unescaped target texts.  A conversation's windows are read as a
    stream in their order, so memory does not grow with its length.
    """
    ordered = windows.repartition(F.col("conv_id")).sortWithinPartitions("conv_id", "begin")
    read = (ordered.select(F.col("conv_id").cast("string"), "text", "new_from", "loss")
            .mapInPandas(_digests, DIGEST))
    return read.withColumn("conv_id", F.col("conv_id").cast("long"))
