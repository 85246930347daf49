"""Predefined queries over a directory of tables (see `sources.tables`).

Each query is a function of `(spark, data_dir)` that returns a DataFrame. Unless documented otherwise, it reads
the rows of `ratings` that have a valid rating, including duplicates. Queries that write tables take an optional
`out_dir`; by default they write to a temporary directory that is kept until the application exits.
"""
