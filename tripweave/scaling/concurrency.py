"""Run independent Spark jobs concurrently, so that small jobs use the cores a large one leaves idle."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[Key, Result](
    spark: SparkSession, job: Callable[[Key], Result], keys: Collection[Key]
) -> dict[Key, Result]:
    """Run ``job`` for each of a small number of keys, one thread per key, and return the results by key.

    The threads inherit the caller's job group and scratch scope. If any fail, the error of the first failed key is
    raised only after all threads have finished, so nothing is still writing when the caller cleans up.
    """
    with ThreadPoolExecutor(max(1, len(keys))) as pool:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(job), key
            )
            for key in keys
        }
    return {key: future.result() for key, future in futures.items()}
