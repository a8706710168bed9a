"""Preparing text corpora for language-model training: cleaning, deduplication, scoring, mixing, token files.

Every operator takes and returns DataFrames. A word is a run of characters other than the space and
the control characters tab to carriage return (``WORD``); a null text counts as an empty one.
"""

WORD = r"[^\x20\x09-\x0D]+"
