"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (a key column and a
text column); ``jobs`` applies them to the tables of a folder.
"""
