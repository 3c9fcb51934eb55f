"""Operators that turn a text corpus into training data for language models.

Input DataFrames have an integer ``doc_id`` column and a ``text`` column. Spark handles partitioning
and shuffling; numpy and Arrow process one bounded chunk or shard at a time.
"""
