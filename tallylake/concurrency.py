"""Submit independent Spark jobs concurrently, so that small tables do not wait for large ones."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from threading import Event
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_CONCURRENCY = 8


def for_each(
    spark: SparkSession,
    items: Iterable[Item],
    action: Callable[[Item], Result],
    concurrency: int = DEFAULT_CONCURRENCY,
) -> list[Result]:
    """Run ``action`` on every item in a thread pool and return the results in input order.

    After a failure, pending items are skipped and the error is raised. Running actions are
    allowed to finish, because an interrupted write would leave its table empty.
    """
    failed = Event()

    def run_unless_failed(item: Item) -> Result | None:
        if failed.is_set():
            return None
        try:
            return action(item)
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        # Wrap once per item, so that each thread has its own copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_unless_failed), item)
            for item in items
        ]
    return [future.result() for future in futures]
