"""Batch jobs and reports.

Functions that take ``(spark, data_dir)`` run on a directory of input tables. The ``sql`` directory
contains equivalent DuckDB queries, which the tests use as reference implementations.
"""
