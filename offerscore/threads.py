"""Starting independent Spark jobs at once, so that small ones do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import wraps
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession, step: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a step for each item in its own thread, under the caller's job group and tags."""
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        running = [
            pool.submit(inheritable_thread_target(spark)(step), item) for item in items
        ]
    return [future.result() for future in running]


def computed_once(compute: Callable[[Item], Result]) -> property:
    """A cached property that is computed only once even if several threads ask at the same time."""
    name = compute.__name__

    @wraps(compute)
    def get(owner: Item) -> Result:
        kept = vars(owner)
        with kept.setdefault(f"_{name}_lock", Lock()):
            if name not in kept:
                kept[name] = compute(owner)
        return kept[name]

    return property(get)
