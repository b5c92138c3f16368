"""Structured Streaming jobs.

Each ``start_*`` function takes an input, a target and a checkpoint directory and returns the
running query. Functions that take ``(spark, data_dir)`` replay recorded tables through a job and
return its output. The ``sql`` directory holds the DuckDB reference queries used by the tests.
"""
