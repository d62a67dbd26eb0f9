"""Run independent Spark actions concurrently, and read or temporarily set session configuration."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run actions concurrently and return their results in order.

    Submitting them together keeps one action's straggler tasks from leaving the cluster idle.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Passing this count explicitly prevents AQE from coalescing small but compute-heavy partitions.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply any ``settings`` not already set on the session, and unset them on exit."""
    keys_to_set = [key for key in settings if spark.conf.get(key, None) is None]
    for key in keys_to_set:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in keys_to_set:
            spark.conf.unset(key)
