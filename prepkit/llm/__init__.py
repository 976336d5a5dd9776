"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface (DataFrames and column
names in, DataFrames out) and, at its end, the job that runs it over the corpus
tables in a folder (``documents``, ``pages``, ``embeddings``, ``benchmark``,
``labels``).
"""
