"""Assign sequential row IDs without moving all rows to a single partition."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.sources.scratch import materialize


def get_next_id(df: DataFrame, id_col: str) -> int:
    """Return the smallest positive ID greater than all values in ``id_col``."""
    return max(df.agg(F.max(id_col)).first()[0] or 0, 0) + 1


def add_sequential_ids(df: DataFrame, id_col: str, start: int = 1) -> DataFrame:
    """Add consecutive IDs from ``start``, following the DataFrame's order if it is sorted.

    Each partition numbers its own rows, offset by the row count of the preceding partitions. The
    rows are checkpointed first, so a recomputed task cannot assign duplicate IDs. Only one row per
    partition is collected.
    """
    indexed_df = materialize(
        df.withColumns(
            {"part": F.spark_partition_id(), id_col: F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        indexed_df.groupBy("part").agg(F.min(id_col), F.count("*")).collect()
    )
    offsets = [0] * (1 + max((row.part for row in partition_stats), default=0))
    for partition_id, min_id, row_count in sorted(partition_stats):
        offsets[partition_id] = start - min_id
        start += row_count
    # Pass the list as JSON so it reaches Spark in one call, regardless of the partition count.
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col("part")]
    return indexed_df.withColumn(id_col, F.col(id_col) + offset).drop("part")
