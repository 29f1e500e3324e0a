"""Run independent steps concurrently, so that small ones do not leave the cluster idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a `submit(step, *args)` function that runs steps in a thread pool.

    On exit, waits for all steps and raises the first failure in submission order. Steps inherit
    the caller's job group and tags, so cancelling the caller cancels them too.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor() as pool:

        def submit(step: Callable, *args: object) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(step), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
