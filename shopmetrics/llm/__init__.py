"""Preparation of text corpora for training language models.

Every operator takes a DataFrame of documents (``doc_id``, ``text``, ``source`` and any further
columns) and works on whole texts. :mod:`jobs` applies each of them to the tables of a data folder.

Shared rules: a null text counts as an empty one, a word is a run of characters other than ASCII
white space (space and U+0009 to U+000D), and a word n-gram never crosses from one text to another.
"""
