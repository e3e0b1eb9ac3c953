"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def meanwhile(spark: SparkSession, *actions: Callable[[], object]) -> Iterator[None]:
    """Run ``actions`` in background threads. On exit, wait for all of them and raise if any failed.

    A job's side outputs are small, so writing them sequentially would leave most of the cluster idle.
    The threads inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        yield
    for future in futures:
        future.result()
