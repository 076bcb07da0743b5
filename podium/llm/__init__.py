"""Operators for preparing text corpora that train language models.

Every operator takes a DataFrame of documents, an id column and a text column,
and returns the id with its own columns, so other columns of the input never
clash with a result. ``README.md`` beside this file lists them.
"""
