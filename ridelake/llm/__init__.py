"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents: a general function
on DataFrames, and a ``*_report`` function of ``(spark, folder)`` that applies
it to the whole ``documents`` table of a folder.
"""
