"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, an operator takes a DataFrame with an integer `doc_id` and a `text`
column, and returns one row per input row with new columns added. Null text is treated as empty,
duplicate rows are separate documents, and empty input yields empty output. New columns overwrite
input columns of the same name; all other columns pass through unchanged.
"""
