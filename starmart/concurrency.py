"""Submit independent Spark jobs concurrently so that small jobs can use idle executors."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from threading import Event, Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], T], workers: int | None = None
) -> list[T]:
    """Run the actions, at most ``workers`` at a time, and return their results in order.

    On failure, pending actions are skipped and the error is raised once running actions finish.
    """
    failed = Event()

    def run_action(action: Callable[[], T]) -> T | None:
        if failed.is_set():
            return None
        try:
            return action()
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(workers or max(len(actions), 1)) as pool:
        # Each action gets its own copy of the caller's scratch scope, job group, pool and tags.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_action), action
            )
            for action in actions
        ]
    return [future.result() for future in futures]


def run_once(action: Callable[[], T]) -> Callable[[], T]:
    """Memoize ``action`` across threads. The first caller runs it while the others block."""
    lock, cached_action = Lock(), cache(action)

    def get_result() -> T:
        with lock:
            return cached_action()

    return get_result
