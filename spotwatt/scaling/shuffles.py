"""Repartitioning helpers that avoid adaptive partition coalescing."""

from pyspark.sql import DataFrame

# Typical row group size. A Parquet file can only be split at row group boundaries.
ROW_GROUP_BYTES = 128 * 1024 * 1024


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_key(df: DataFrame, *key: str) -> DataFrame:
    """Repartition by key before work that is compute-heavy relative to its input size.

    Adaptive query execution only considers size in bytes, and would otherwise coalesce these
    partitions into a few long-running tasks.
    """
    return df.repartition(get_shuffle_partitions(df), *key)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame. For a scan, this is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def has_too_few_splits(scan_df: DataFrame) -> bool:
    """Return whether a scan has too few splits to use all cores, based on Spark's file index."""
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        estimate_size_bytes(scan_df) // ROW_GROUP_BYTES < cores
        and len(scan_df.inputFiles()) < cores
    )


def repartition_small_scan(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan with too few splits to use all cores; return others unchanged."""
    cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return scan_df.repartition(cores) if has_too_few_splits(scan_df) else scan_df
