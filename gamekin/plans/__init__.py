"""Batch jobs over the game catalogue.

Functions that take `(spark, data_dir)` run a job on a directory with one Parquet table per source.
They are thin wrappers around the DataFrame transformations defined alongside them.
"""
