"""Operators that prepare text and embeddings for training language models.

Each module holds one operator as functions over DataFrames; ``queries``
applies them to the tables of a data folder.  Nothing outside this
subpackage imports it.
"""
