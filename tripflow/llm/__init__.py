"""Operators that prepare text and embeddings for training language models.

Each module holds one operator with its general interface and a thin ``(spark, folder)``
query over the tables of a folder. Nothing else in the library imports this package.
"""
