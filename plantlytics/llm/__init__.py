"""Operators that prepare text corpora for training language models.

Each module holds one operator (DataFrames in, DataFrames out) and the query that
applies it to a folder of tables.  Nothing else in the library imports this package.
"""
