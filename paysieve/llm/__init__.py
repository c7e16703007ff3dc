"""Operators that turn a corpus of documents into training data for language models.

Each operator takes a DataFrame of documents, by default with the columns `doc_id` and `text`. Unless documented
otherwise, it returns one row per input row, including duplicates and null ids, and no rows for empty input. Null text
is treated as empty, text is never truncated, and output columns overwrite input columns with the same name.
"""
