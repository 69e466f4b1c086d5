"""Preparing text corpora, embeddings and conversations for training language models.

Each module holds one operator over DataFrames; ``queries`` applies them to a
folder of tables.  Nothing else in the library depends on this package.
"""
