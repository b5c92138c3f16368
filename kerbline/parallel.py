"""Run independent Spark actions concurrently."""

import contextvars
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run a few actions concurrently, so that the cluster is not idle between small jobs.

    Waits for all actions to finish before returning their results or raising. They inherit the
    caller's job group, so stopping a streaming query also cancels the actions of its micro-batch.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]
