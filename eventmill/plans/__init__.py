"""Batch jobs and reports.

Each module provides DataFrame transformations and *queries*: functions that take ``(spark, data_dir)`` and
apply those transformations to the Parquet tables in ``data_dir``. A ``..._SQL`` constant next to a query is its
reference implementation in DuckDB SQL, which the tests compare it against.
"""
