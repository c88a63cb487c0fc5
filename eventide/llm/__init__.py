"""Operators for preparing text corpora: deduplication, scoring, tokens, scans.

Nothing else in the library imports this package. Every operator takes DataFrames and
returns DataFrames; a null text counts as an empty one unless an operator says otherwise.
"""
