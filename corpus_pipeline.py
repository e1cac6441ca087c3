"""From raw documents to packed training sequences.

``STAGES`` lists the steps in their order.  Each takes the session, the
documents that the step before has left, and the folder of the tables, and
returns the documents it leaves; the last returns the packed pieces.
``run`` writes every step's result to the shared checkpoint folder and reads
it again for the next, so a lost executor costs one step at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cooplens.llm import exact_dedup, language_id, mixing, packing, simhash
from cooplens.llm.jobs import held_out
from cooplens.session import scratch_path
from cooplens.sources.tables import read_table

#: A document stays if its language has at least this probability.  Even a text in
#: several languages is above it; a text without letters has 0.
MIN_LANGUAGE_SCORE = 0.35


def identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no known language."""
    model = language_id.train(language_id.labelled_passages(docs, ~held_out()))
    return language_id.in_known_language(docs, model, MIN_LANGUAGE_SCORE)


def unique_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of equal texts."""
    return exact_dedup.without_copies(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.without_near_copies(docs, shingle_words=4, max_bits=4)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents so that sources meet their target weights."""
    return mixing.mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", identified_language),
    ("exact deduplication", unique_texts),
    ("near deduplication", distinct_documents),
    ("source mixing", mixed_sources),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    folder = scratch_path(spark, f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
