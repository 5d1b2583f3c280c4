"""Predefined queries over a data directory that stores each table as ``<name>.parquet``.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that wrap a job run it with a new
scratch directory and return its output. Each query module has a matching ``*_sql`` module with equivalent
DuckDB SQL, which the tests use as a reference.
"""
