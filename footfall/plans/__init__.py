"""Predefined queries over a directory of Parquet tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries
that run a job write its outputs to a new scratch directory and read them back.
The ``*_SQL`` constant next to each query is its DuckDB SQL equivalent, and the
tests compare the two results.
"""
