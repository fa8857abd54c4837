"""Preparation of training text for language models.

Each module holds one operation on a table of documents (or of conversations or
web pages): a general function on DataFrames, and a job that takes
``(spark, root)``, applies it to the whole table under ``root`` and returns one
row per document. Texts are always processed whole.
"""
