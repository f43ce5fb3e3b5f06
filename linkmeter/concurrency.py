"""Run a job's independent writes concurrently."""

from __future__ import annotations

import contextvars
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run the steps as concurrent Spark jobs to improve cluster utilization.

    Results are returned in input order. Exceptions are raised only after all steps have finished.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(contextvars.copy_context().run, inherit_job_group(step))
            for step in steps
        ]
    return [future.result() for future in futures]
