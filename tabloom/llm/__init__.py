"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- a null ``doc_id`` is a valid id and sorts last;
- each input row produces one output row, so duplicates are preserved and empty input produces empty output;
- other columns are ignored or passed through, and a result column replaces an input column of the same name.
"""
