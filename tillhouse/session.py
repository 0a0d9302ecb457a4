"""Spark session configuration and helpers for running small jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

import tillhouse

# Pickle the few executor-side functions by value so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(tillhouse)

# The time zone affects results: source timestamps are in UTC. The other settings enable AQE skew join handling.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Applied only if not already set. By default Spark splits a skewed partition only once it reaches 256 MB and
# five times the median partition size, by which point its task is already a straggler.
SKEW_DEFAULTS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# Applied by `build_session`; most of these cannot be changed after Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 10


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. If `master` is omitted, it is left to spark-submit."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the required settings and skew defaults to any session, including one created externally."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    apply_default_settings(spark, SKEW_DEFAULTS)


def apply_default_settings(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply each default that is not already set on the session."""
    for name, value in defaults.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def repartition_across_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame by `key`, so Spark does not process it in a single task."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def map_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply `action` to each item in a thread pool, so small Spark jobs run concurrently.

    Results are returned in input order. All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def once[R](action: Callable[[], R]) -> Callable[[], R]:
    """Return a thread-safe wrapper that runs `action` lazily and caches its result. Exceptions are not cached."""
    cached_action, lock = cache(action), Lock()

    def get_result() -> R:
        with lock:
            return cached_action()

    return get_result
