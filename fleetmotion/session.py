"""Spark session configuration and tuning. None of these settings affect job results."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Runtime settings that can be applied to an existing session.
_TUNING_CONFIG = {
    # A skewed join key costs more than the extra shuffle that splitting it may require.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings compress so well that the default 4 MB minimum split size is too large.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
}
DEFAULTS = _TUNING_CONFIG | {
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A streaming query reuses the same few hundred generated classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "fleetmotion",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` override ``DEFAULTS``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_session(spark: SparkSession) -> SparkSession:
    """Enable skew join optimisation and smaller input splits on an existing session.

    Explicitly configured settings are left unchanged.
    """
    for name, value in _TUNING_CONFIG.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def unless_set(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not explicitly configured on the session."""
    unset_names = [name for name in settings if spark.conf.get(name, None) is None]
    try:
        for name in unset_names:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name in unset_names:
            spark.conf.unset(name)


@contextmanager
def overridden(
    spark: SparkSession, name: str, value: str | int | bool
) -> Iterator[None]:
    """Temporarily override a setting, even if explicitly configured, and restore it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def tuned_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes the session for reading many small recording files.

    By default Spark launches one listing task per new file in a stream, and counts each file as
    at least 4 MB when packing input partitions, which leaves them nearly empty.
    """
    cores = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": 2 * cores,
        "spark.sql.files.openCostInBytes": 256 * 1024,
    }
    return unless_set(spark, settings)


@contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], None]) -> Iterator[None]:
    """Run an independent ``action`` in a background thread and wait for it when the block exits."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield
        future.result()
