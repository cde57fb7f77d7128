"""Corpus operators for preparing language-model training data.

Each module holds one operator on DataFrames and the query that applies it to
a folder of tables. Nothing outside this package imports it.
"""
