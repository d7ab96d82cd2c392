"""Preparation of text corpora for language-model training.

Each module holds one operation on a table of documents (``doc_id``, ``text``,
``lang``, ``source``, ...).  Operations take DataFrames and return DataFrames;
the functions named ``run_*`` apply them to a folder of Parquet tables.
Nothing else in the library imports this package.
"""
