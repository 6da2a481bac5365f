"""Helpers for running independent Spark jobs concurrently and enforcing timeouts."""

import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8
_CANCEL_INTERVAL_SECONDS = 0.05


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Spark jobs inherit the caller's job group and tags, so the caller can cancel them.
    """
    with ThreadPoolExecutor(min(max_workers, CONCURRENT_JOBS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent tasks concurrently and return their results in input order."""
    return parallel_map(spark, lambda task: task(), tasks)


@contextmanager
def time_limit(spark: SparkSession, seconds: float) -> Iterator[None]:
    """Cancel the block's Spark jobs and raise ``TimeoutError`` if it runs longer than ``seconds``."""
    if seconds <= 0:
        raise TimeoutError("no time is left")
    sc = spark.sparkContext
    tag = f"time-limit-{uuid.uuid4().hex}"
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        # Cancel repeatedly: a model fit runs many short jobs, and a single cancellation could fall between two of them.
        wait_seconds = min(seconds, threading.TIMEOUT_MAX)
        while not finished.wait(wait_seconds):
            timed_out.set()
            sc.cancelJobsWithTag(tag)
            wait_seconds = _CANCEL_INTERVAL_SECONDS

    sc.addJobTag(tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except Exception:
        if not timed_out.is_set():
            raise
    finally:
        finished.set()
        sc.removeJobTag(tag)
    if timed_out.is_set():
        raise TimeoutError(f"not finished within {seconds} seconds")
