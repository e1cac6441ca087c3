"""The corpus operators applied to the tables of a folder.

Every job reads a whole table and returns a row for each of its documents,
pages, conversations or queries, with digests that allow a result to be
compared without its texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cooplens.llm import (
    exact_dedup,
    language_id,
    licences,
    mixing,
    packing,
    secrets,
    simhash,
    substring_dedup,
    url_filter,
    vector_search,
)
from cooplens.sources.tables import read_table

#: One document in so many is kept out of training, by the CRC-32 of its id.
HELD_OUT = 5
#: One vector in so many is a query.
QUERY_EVERY = 20


def scan_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences stated in each document."""
    return licences.scan_licences(read_table(spark, tables_dir, "documents"))


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each crawled page by its url and its host's standing."""
    return url_filter.judge_pages(read_table(spark, tables_dir, "pages"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of each class of equal texts stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return (exact_dedup.mark_copies(docs)
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix by source weights takes of each document."""
    return mixing.mixed_sizes(read_table(spark, tables_dir, "documents"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of each piece of a document in the training sequences."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept out of training."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % HELD_OUT == 0


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from those that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.train(language_id.labelled_passages(docs, ~held_out()))
    found = language_id.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of each document."""
    return simhash.near_copies(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty best matches of every twentieth vector among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return vector_search.top_k(vectors, F.col("vec_id") % QUERY_EVERY == 0)


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: how many of each kind, and where."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    count = lambda rank: F.size(F.filter("known", lambda s: s.rank == rank)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secrets.span_text(F.col("known")), 256).alias("base_sha256"),
        secrets.span_text(F.concat("known", "learned")).alias("spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that belong to passages found elsewhere, and a digest of the rest."""
    found = substring_dedup.repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")
