"""Run independent Spark jobs concurrently, so that small jobs don't block each other."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run steps in threads that inherit the caller's job properties and scratch scope, and return results in order."""
    with ThreadPoolExecutor() as pool:
        # Wrap each step separately, since threads must not share one copy of the job properties.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
