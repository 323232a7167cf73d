"""Operators that turn raw text into training data: filtering, deduplication, packing, archiving and sharding.

Documents are rows with an integer `doc_id` and a `text` column. Unless documented otherwise, each operator:

- returns one row per input row, including duplicate rows and null ids, and no rows for empty input;
- treats null text as an empty string, and reads every text without truncation;
- passes other columns through, except that a result column replaces an input column of the same name.
"""
