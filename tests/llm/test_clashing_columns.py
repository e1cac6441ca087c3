"""Extra columns, named like results or helpers, change nothing (made-up rows)."""

from __future__ import annotations

from cooplens.llm import chat, language_id, secrets, url_filter, vector_search
from pyspark.sql import functions as F


def same_with(df, names, job):
    """The job gives the same rows when ``df`` has more columns of these names."""
    plain = job(df)
    more = job(df.withColumns({n: F.lit("own") for n in names}))
    assert more.columns == plain.columns
    assert sorted(map(str, more.collect())) == sorted(map(str, plain.collect()))
    assert plain.count() > 0


def test_pages(spark):
    pages = spark.createDataFrame([(1, "http://bad.net/es/", '<a href="http://b.org/">'), (2, "http://b.org/", None)],
                                  "page_id long, url string, html string")
    same_with(pages, ("host", "path", "fit", "rule", "verdict", "trust", "of", "kind", "rank"), url_filter.judge_pages)


def test_vectors(spark):
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(9)], "vec_id long, embedding array<double>")
    same_with(vectors, ("vector", "is_query", "block", "shard", "score", "rank", "query_id"),
              lambda df: vector_search.top_k(df, F.col("vec_id") % 3 == 0, k=2))


def test_credentials_and_chats(spark):
    docs = spark.createDataFrame([(i, f"token=abcdefgh{i}") for i in range(5)], "doc_id long, text string")
    same_with(docs, ("known", "learned", "rank", "value"), secrets.find_secrets)
    turns = spark.createDataFrame([(1, i, "user", "a b") for i in range(5)], "conv_id long, turn long, role string, text string")
    same_with(turns, ("tokens", "begin", "end", "block", "cell", "head", "body", "system", "of"), chat.chat_windows)


def test_languages(spark):
    model = language_id.train([("x", "abab " * 50), ("y", "cdcd " * 50)], steps=20)
    docs = spark.createDataFrame([(1, "abab abab"), (2, None)], "doc_id long, text string")
    same_with(docs, ("lang_pred", "_found"),
              lambda df: language_id.with_language(df, model).select("doc_id", "lang_pred", "score"))
