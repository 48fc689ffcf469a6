"""Run independent Spark jobs concurrently and cancel jobs that exceed a deadline."""

import math
import threading
import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 8

_CANCEL_INTERVAL_SECONDS = 0.1


def map_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Map ``func`` over the items in a thread pool, preserving order and the caller's job group."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        # Wrap once per item so that each call gets its own copy of the job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def run_with_deadline[R](
    spark: SparkSession, deadline: float, func: Callable[[], R]
) -> R | None:
    """Run ``func``, returning None if its Spark jobs exceed the ``time.monotonic`` deadline.

    Only jobs submitted by ``func`` are cancelled. Any other exception is re-raised.
    """
    if deadline == math.inf:
        return func()
    sc = spark.sparkContext
    job_tag = f"deadline-{uuid.uuid4().hex}"
    finished = threading.Event()

    def cancel_after_deadline() -> None:
        # Cancel repeatedly, since func may be between two jobs when the deadline passes.
        while not finished.wait(
            max(deadline - time.monotonic(), _CANCEL_INTERVAL_SECONDS)
        ):
            sc.cancelJobsWithTag(job_tag)

    watchdog = threading.Thread(target=cancel_after_deadline, daemon=True)
    sc.addJobTag(job_tag)
    watchdog.start()
    try:
        return func()
    except Exception as error:
        if job_tag not in str(error):
            raise
        return None
    finally:
        finished.set()
        watchdog.join()
        sc.removeJobTag(job_tag)
