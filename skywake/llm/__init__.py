"""Prepare text corpora for language-model training: filter, deduplicate, mix and tokenize.

Operators take DataFrames with an integer `doc_id` column and a `text` column. Operators that add
columns overwrite any existing column of the same name and preserve all others.
"""
