"""Operators that prepare text for language-model training: scoring, filtering, deduplication,
tokenizing and packing of document tables.

Every operator takes a DataFrame with an id and a text column and returns a new DataFrame keyed
by that id, so other columns of the input never clash with its own.
"""
