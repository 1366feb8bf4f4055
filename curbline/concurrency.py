"""Run independent work concurrently so that small jobs don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_LOOK_UP_THREADS, _LOOK_UPS_PER_THREAD = 8, 4


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 4,
) -> list[Result]:
    """Apply ``func`` to each item on up to ``at_once`` threads, and return the results in order.

    The jobs inherit the caller's job group and scheduler pool. If one item fails, the others
    still run to completion before the error is raised.
    """
    with ThreadPoolExecutor(max_workers=at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def map_io_concurrently(
    func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Map each item to ``func(item)``. Intended for file system I/O that starts no Spark jobs."""
    items = list(items)
    num_threads = min(_LOOK_UP_THREADS, len(items) // _LOOK_UPS_PER_THREAD)
    if num_threads < 2:
        return {item: func(item) for item in items}
    with ThreadPoolExecutor(max_workers=num_threads) as pool:
        return dict(zip(items, pool.map(func, items), strict=True))
