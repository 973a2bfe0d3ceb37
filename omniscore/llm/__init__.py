"""Preparation of text corpora for language-model training: deduplication, language
identification, mixing, scoring, filtering and packing of a table of documents.

A table of documents has a unique, non-null ``doc_id`` and a ``text``; other columns are
carried along by the filtering jobs and ignored by the reports. A null text counts as an
empty one. Rows that repeat a ``doc_id`` are copies of one document and share its result.
"""
