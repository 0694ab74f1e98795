"""SparkSession creation and configuration helpers."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import SparkSession

_SETTINGS_LOCK = threading.RLock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a UTC session with the Spark UI disabled. spark-submit sets master and resources."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Capturing the Python call site of every expression slows down plan construction.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    with _SETTINGS_LOCK:
        previous = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in reversed(previous.items()):
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def scoped_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> Iterator[None]:
    """Like ``scoped_settings``, but only for keys that are not already set on the session."""
    with _SETTINGS_LOCK:
        unset_defaults = {
            key: defaults[key] for key in defaults if spark.conf.get(key, None) is None
        }
        with scoped_settings(spark, unset_defaults):
            yield


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def lasting_default(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Like ``scoped_defaults``, but takes no lock, so long-running jobs don't block other threads."""
    with ExitStack() as cleanup:
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
            cleanup.callback(spark.conf.unset, key)
        yield


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core instead of one per file, unless already configured.

    A file stream reads this setting from the session on every batch, so the context must stay open
    for the lifetime of the stream.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return lasting_default(spark, key, str(get_shuffle_partitions(spark)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE cannot resize, such as streaming state.

    An explicit session setting takes precedence. Otherwise the count scales with the number of
    cores, since Spark's default of 200 is too high for one machine and too low for a large cluster.
    """
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    if configured is not None:
        return int(configured)
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(200, 2 * cores)
