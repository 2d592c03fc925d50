"""Spark session setup and configuration."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Settings that take effect only when a session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Every load and micro-batch reuses the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_SETTINGS = {
    # Joins rely on adaptive query execution (AQE) to broadcast small sides at runtime and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing costs far more than reading, so even a small input is worth splitting across many tasks.
    "spark.sql.files.openCostInBytes": "512k",
}

# Target number of rows per shuffle partition in `scaled_shuffle_partitions`.
TASK_ROWS = 500_000

# AQE coalesces and splits partitions by compressed size, but sorting them needs many times that much memory.
TASK_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    # The rows of a hot key compress better than the rest, so their partition looks less skewed than it is.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings and any overrides.

    Omit ``master`` when using ``spark-submit``. Cluster configuration takes precedence over `SQL_SETTINGS`.
    """
    builder = SparkSession.builder.appName("gaugebook").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, SQL_SETTINGS)
    return spark


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply settings for the rest of the session, skipping any that are already set."""
    for key, value in _filter_unset_settings(spark, settings).items():
        spark.conf.set(key, value)


def _filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply settings like `changed_settings`, skipping any that are already set."""
    return changed_settings(spark, _filter_unset_settings(spark, settings))


def concurrent_partition_writers(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Let each task write to a few output partitions concurrently, which avoids sorting its rows first."""
    # Spark falls back to sorting as soon as the limit is reached, so allow one extra writer.
    return changed_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(num_partitions + 1)}
    )


def file_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that list files with one task per core, avoiding the overhead of the default one task per path."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scaled_shuffle_partitions(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Temporarily scale the number of shuffle partitions with the row count to keep task size bounded.

    The partition count never drops below the session's current value. Existing settings override `TASK_SETTINGS`.
    """
    num_partitions = max(get_shuffle_partitions(spark), math.ceil(rows / TASK_ROWS))
    return changed_settings(
        spark,
        {
            **_filter_unset_settings(spark, TASK_SETTINGS),
            "spark.sql.shuffle.partitions": str(num_partitions),
        },
    )
