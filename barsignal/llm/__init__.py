"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator on DataFrames with its own general interface; ``jobs`` applies them
to the tables of a data folder.
"""
