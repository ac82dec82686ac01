"""Preparation of text corpora for language-model training.

Each module holds one operator as a DataFrame -> DataFrame function plus a
``(spark, folder) -> DataFrame`` query that applies it to a whole table.
"""
