"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents (an id and a text
column).  ``corpus`` has the entry functions that read a stored table.
"""
