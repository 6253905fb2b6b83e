"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries run the library's operators and jobs on the tables in `txnscreen.sources.tables` with default
settings. The data directory is read-only: jobs that write get a new store in the shared scratch directory.
"""
