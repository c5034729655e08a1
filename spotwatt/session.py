"""Spark session builders with recommended settings. Results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    # Let small shuffles use every core, and list local files on the driver, which is faster.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session on the master specified by ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("spotwatt")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def build_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session with one shuffle partition per core."""
    parallelism_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**LOCAL_SETTINGS, **parallelism_conf, **(settings or {})})
