"""Operators that prepare text corpora for training language models.

Each module holds one operator: a general function over DataFrames, and a
query function ``(spark, folder)`` that applies it to the tables of a folder.
Nothing outside this subpackage imports it.
"""
