"""Preparation of text corpora for training language models.

Each module is one operator on DataFrames; ``cooplens.llm.jobs`` applies
them to the tables of a folder, and ``corpus_pipeline`` chains five of
them.  Nothing outside this subpackage depends on it.
"""
