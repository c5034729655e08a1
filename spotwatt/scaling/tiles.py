"""Compare areas' time series pairwise without materializing a row for each pair.

Areas are assigned to blocks of bounded size. A tile pairs two blocks, or one block with itself, and
every pair of areas belongs to exactly one tile. A task compares the series in its tile as matrices
and returns only a summary per area. Areas with identical series need to be compared only once.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.functions.columns import ColumnOrName, column
from spotwatt.scaling.numbering import add_sequential_ids
from spotwatt.scaling.shuffles import get_shuffle_partitions


def fingerprint(*columns: ColumnOrName) -> Column:
    """Aggregate a group of distinct rows into a 128-bit hash for detecting identical groups."""
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), *columns)).alias(seed)
        for seed in ("low", "high")
    )
    return F.struct(*hashes)


def assign_blocks(
    areas_df: DataFrame, areas_per_block: int, *order_by: ColumnOrName
) -> DataFrame:
    """Assign each area a ``block`` in sort order, with enough blocks to keep all cores busy."""
    cores = areas_df.sparkSession.sparkContext.defaultParallelism
    block_size = min(areas_per_block, areas_df.count() // math.isqrt(8 * cores) + 1)
    indexed_df = add_sequential_ids(
        areas_df.orderBy(*order_by, "area"), "block", start=0
    )
    return indexed_df.withColumn(
        "block", F.floor(F.col("block") / block_size).cast("int")
    )


def pack_time_series(points: ColumnOrName) -> Column:
    """Convert an array of ``time`` and ``value`` structs to two flat arrays, halving its size."""
    return F.struct(
        column(points)["time"].alias("times"), column(points)["value"].alias("values")
    )


def map_tiles(
    series: DataFrame, compare: Callable[["Tile"], pa.Table], schema: str
) -> DataFrame:
    """Apply ``compare`` to each tile.

    ``series`` has one row for each ``area`` and each ``other_block`` to compare it with, and
    includes the area's own ``block``.
    """

    def compare_tile(table: pa.Table) -> pa.Table:
        return compare(Tile(table))

    low = F.least("block", "other_block")
    high = F.greatest("block", "other_block")
    # Tiles are few and expensive, so distribute them round-robin by ID rather than by hash.
    tiled_df = series.withColumn("tile", (high / 2 * (high + 1) + low).cast("int"))
    partitioned_df = tiled_df.repartitionById(
        get_shuffle_partitions(series), F.col("tile")
    )
    return partitioned_df.groupBy("tile").applyInArrow(compare_tile, schema)


class Tile:
    """The rows of one tile, sorted by area."""

    def __init__(self, table: pa.Table) -> None:
        self._rows = table.sort_by("area")
        self.areas = self._rows["area"]

    def __len__(self) -> int:
        return len(self.areas)

    def values(self, col_name: str) -> np.ndarray:
        """Return a numeric column as a NumPy array."""
        return self._rows[col_name].to_numpy()

    def pairs(self, row_slice: slice = slice(None)) -> np.ndarray:
        """Return a mask of the rows in this tile to compare with each row in ``row_slice``."""
        mask = self.values("other_block")[row_slice, None] == self.values("block")
        mask[np.arange(len(mask)), np.arange(len(self))[row_slice]] = False
        return mask

    def matrix(self, col_name: str, fill_value: float) -> np.ndarray:
        """Pivot a :func:`pack_time_series` column to one row per area and one column per time."""
        times, values = self._rows[col_name].combine_chunks().flatten()
        unique_times, time_indices = np.unique(
            times.flatten().to_numpy(), return_inverse=True
        )
        flat_values = values.flatten().to_numpy()
        matrix = np.full(
            (len(self), len(unique_times)), fill_value, dtype=flat_values.dtype
        )
        matrix[pc.list_parent_indices(times).to_numpy(), time_indices] = flat_values
        return matrix
