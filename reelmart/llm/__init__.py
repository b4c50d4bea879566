"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, an
operator returns every input row with its output columns added; these overwrite input columns of the same
name, and all other columns pass through. Empty input produces an empty result.
"""
