"""Operators that prepare text and embeddings for training language models.

Each module holds one operator with its own interface; ``jobs`` applies them
to the tables of a data folder. Nothing else in the package imports this one.
"""
