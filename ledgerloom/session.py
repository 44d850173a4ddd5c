"""Create local Spark sessions and temporarily override session configuration."""

import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local session tuned for this machine. No job requires these settings."""
    cores = cores or os.cpu_count() or 1
    defaults = {
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Local inputs are small, so use small partitions to keep every core busy.
        "spark.buffer.pageSize": "2m",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.shuffle.partitions": str(cores),
        # Both add per-query overhead that is only worthwhile in shared, interactive sessions.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("ledgerloom")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block and restore them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
