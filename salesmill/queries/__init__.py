"""Predefined queries over a dataset directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A dataset directory contains ``raw_sales``, ``stored_sales``, ``csv_lines``, ``file_offsets`` and ``sales_messages`` as
``<name>.parquet``. It is treated as read-only: queries that write output use their own scratch folder and return the
data read back from it.

Each query module has a matching ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""
