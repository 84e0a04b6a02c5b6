"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Apply ``action`` to each item on up to ``max_workers`` threads, starting the calls in input order.

    This lets one action use cores that another leaves idle during planning or while waiting for straggler
    tasks. On error, queued actions are cancelled and the exception propagates once running actions finish.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrap each call separately so it gets its own copy of the caller's job group and tags.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
