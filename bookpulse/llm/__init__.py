"""Preparing text corpora for language-model training.

Every module holds one operation on a table of documents (``doc_id``,
``text`` and any other columns) and takes and returns DataFrames;
``queries`` applies each to a whole stored corpus.
"""
