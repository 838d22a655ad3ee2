"""Spark session creation, temporary configuration and concurrent job execution."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 16

DEFAULT_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session that defaults to UTC. If ``master`` is omitted, the spark-submit value applies."""
    builder = SparkSession.builder.appName("claimhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_OPTIONS, **(options or {})}).getOrCreate()


@contextmanager
def unless_configured(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``options`` not already set on the session, and unset them on exit."""
    missing_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], object]]) -> list:
    """Run independent Spark actions concurrently, so that a slow sink does not leave the cluster idle.

    Waits for all of them, then returns their results or raises the first failure.
    """
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
