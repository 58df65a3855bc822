"""Operators that turn a raw text corpus into training data for language models.

`documents` defines their shared input contract, and `jobs` applies each of them to a directory of
Parquet tables. Nothing else in the library depends on this package.
"""
