"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents or pages, and `jobs` applies them to
the tables of a data folder. Nothing else in the library depends on this package.
"""
