"""Find the areas whose daily prices are most correlated."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spotwatt.functions.numbers import RANKING_DECIMALS
from spotwatt.scaling.joins import Lookup
from spotwatt.scaling.tiles import (
    Tile,
    assign_blocks,
    fingerprint,
    map_tiles,
    pack_time_series,
)
from spotwatt.sources.scratch import materialize

# A variance above this fraction of its sum of squares has lost little precision to cancellation.
# The error in correlations computed from such variances is well below the screening margin.
CONDITIONING_THRESHOLD = 1e-4
SCREENING_MARGIN = 1e-6

# Tiles are screened in chunks of this many areas to limit memory use.
STRIP_AREAS = 256


def most_correlated_areas(
    daily: DataFrame, top: int = 3, min_days: int = 5, areas_per_block: int = 4096
) -> DataFrame:
    """Return the most correlated partners of each area in ``daily_prices``, over their common days.

    The search is exact. An area's global top-k partners are a subset of its per-tile top-k, so
    tiles return only those. Among areas with identical series, only the first ``top + 1`` can be
    selected as partners, and the remaining duplicates reuse the results of the last of those.
    """
    day_price = F.struct(
        F.unix_date("date").alias("time"), F.col("avg_price").alias("value")
    )
    price_series = pack_time_series(F.collect_list(day_price))
    areas = materialize(
        daily.groupBy("area")
        .agg(
            price_series.alias("prices"),
            fingerprint("date", "avg_price").alias("series"),
        )
        .where(F.size("prices.times") >= min_days)
    )
    dup_rank = F.row_number().over(Window.partitionBy("series").orderBy("area"))
    pruned = materialize(
        areas.withColumn("twin_no", dup_rank).where(F.col("twin_no") <= top + 1)
    )
    top_k = materialize(
        _search_blocks(pruned.select("area", "prices"), top, min_days, areas_per_block)
    )

    representatives = pruned.where(F.col("twin_no") == top + 1).select("area", "series")
    series_partners = top_k.join(representatives, "area").withColumnRenamed(
        "area", "last_twin"
    )
    duplicates = Lookup(series_partners, ["series"]).attach_to(
        areas.select("area", "series")
    )
    return top_k.union(
        duplicates.where(F.col("area") > F.col("last_twin")).select(top_k.columns)
    )


def _search_blocks(
    areas: DataFrame, top: int, min_days: int, areas_per_block: int
) -> DataFrame:
    """Block areas by date range and rank partners, pruning blocks with too little overlap."""
    span = {"first": F.array_min("prices.times"), "last": F.array_max("prices.times")}
    blocked = assign_blocks(areas.withColumns(span), areas_per_block, *span)
    spans = blocked.groupBy("block").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )

    def overlaps(other: Column) -> Column:
        return (
            F.least("last", other["last"]) - F.greatest("first", other["first"]) + 1
            >= min_days
        )

    replicated = (
        blocked.withColumn("spans", spans.agg(F.collect_list(F.struct("*"))).scalar())
        .withColumn("other_block", F.explode(F.filter("spans", overlaps)["block"]))
        .select("area", "prices", "block", "other_block")
    )
    candidates = map_tiles(
        replicated,
        partial(_top_correlations, top=top, min_days=min_days),
        "area string, partner string, correlation double, n_days bigint, score double",
    )
    rank_window = Window.partitionBy("area").orderBy(F.desc("score"), "partner")
    return candidates.select(
        "area",
        F.row_number().over(rank_window).alias("place"),
        "partner",
        "correlation",
        "n_days",
    ).where(F.col("place") <= top)


def _top_correlations(tile: Tile, top: int, min_days: int) -> pa.Table:
    prices = tile.matrix("prices", np.nan)
    candidate_masks = _screen(prices, tile, top, min_days)
    results = []
    for row, partners in enumerate(map(np.flatnonzero, candidate_masks)):
        correlation, n_days = _pearson(prices[row], prices[partners])
        score = correlation.round(RANKING_DECIMALS)
        valid_indices = np.flatnonzero(np.isfinite(correlation))
        top_k = valid_indices[np.argsort(-score[valid_indices], kind="stable")[:top]]
        row_ids = np.full(len(top_k), row)
        results.append(
            (row_ids, partners[top_k], correlation[top_k], n_days[top_k], score[top_k])
        )
    rows, partners, *metrics = map(np.concatenate, zip(*results))
    return pa.table(
        [tile.areas.take(rows), tile.areas.take(partners), *metrics],
        names=["area", "partner", "correlation", "n_days", "score"],
    )


def _screen(
    prices: np.ndarray, tile: Tile, top: int, min_days: int
) -> Iterator[np.ndarray]:
    """Yield a mask per row of the partners that have enough common days and may be in its top-k.

    Matrix products compute all correlations at once, but lose precision when a series is nearly
    constant. Such pairs are kept, along with near ties, for :func:`_pearson` to recompute.
    """
    present = np.isfinite(prices).astype(float)
    with np.errstate(all="ignore"):
        values = np.nan_to_num(prices - np.nanmean(prices, axis=1, keepdims=True))
        squared = values**2
    for rows in (
        slice(start, start + STRIP_AREAS) for start in range(0, len(tile), STRIP_AREAS)
    ):
        with np.errstate(all="ignore"):
            n_days = present[rows] @ present.T
            sums = np.array([values[rows] @ present.T, present[rows] @ values.T])
            sum_squares = np.array(
                [squared[rows] @ present.T, present[rows] @ squared.T]
            )
            variances = sum_squares - sums**2 / n_days
            covariance = values[rows] @ values.T - sums.prod(axis=0) / n_days
            estimate = covariance / np.sqrt(variances.prod(axis=0))
        eligible = tile.pairs(rows) & (n_days >= min_days)
        well_conditioned = (variances > CONDITIONING_THRESHOLD * sum_squares).all(
            axis=0
        )
        reliable = eligible & well_conditioned & np.isfinite(estimate)
        top_estimates = np.sort(np.where(reliable, estimate, -np.inf), axis=1)[:, -top:]
        yield from eligible & ~(
            reliable & (estimate < top_estimates[:, :1] - SCREENING_MARGIN)
        )


def _pearson(series: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise-complete correlations of ``series`` with ``others``, and the sample sizes."""
    common = ~np.isnan(series) & ~np.isnan(others)
    counts = common.sum(axis=1)
    first_common = common.argmax(axis=1, keepdims=True)

    def center(values: np.ndarray) -> np.ndarray:
        # Shift by an observed value so a constant series is exactly zero and its correlation NaN.
        shifted = np.where(
            common, values - np.take_along_axis(values, first_common, axis=1), 0
        )
        return (shifted - shifted.sum(axis=1, keepdims=True) / counts[:, None]) * common

    with np.errstate(divide="ignore", invalid="ignore"):
        x = center(np.broadcast_to(series, others.shape))
        y = center(others)
        norm_products = np.sqrt(np.vecdot(x, x)) * np.sqrt(np.vecdot(y, y))
        return np.clip(np.vecdot(x, y) / norm_products, -1, 1), counts
