"""Detect market coupling: areas that clear at the same price and so form a single market.

Areas are compared block by block, and each area is replicated only to the blocks in which it may
have a link. Its *rare* prices, which occur in few blocks in the same hour, identify those candidate
blocks. Its *common* prices, such as 0 on a windy night, are never expanded into pairs. They are
assumed to occur in every block, and that upper bound shows whether they alone could form a link.
"""

import json
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.functions.times import HOUR, to_micros, period_number
from spotwatt.scaling.components import find_connected_components
from spotwatt.scaling.joins import Lookup
from spotwatt.scaling.tiles import (
    Tile,
    assign_blocks,
    fingerprint,
    map_tiles,
    pack_time_series,
)
from spotwatt.sources.scratch import materialize

HOURS_PER_MASK = 64

# A price is common if the blocks containing it in a given hour exceed both this count and this
# fraction of all blocks.
RARE_BLOCKS = 4
RARE_SHARE = 0.25


def price_zones(
    prices: DataFrame,
    min_hours: int = 10,
    min_share: float = 0.5,
    areas_per_block: int = 128,
) -> DataFrame:
    """Group the areas in ``hourly_prices`` into zones that clear at the same price.

    Two areas are linked if their prices match in at least ``min_hours`` hours, and in at least
    ``min_share`` of the hours in which both have a price. A zone is a connected component of these
    links, named after its minimum area ID. Areas with identical price series are all linked, so
    they are deduplicated, with the minimum area ID as their representative.
    """
    prices = materialize(prices)
    series = fingerprint("hour_utc", "price").alias("series")
    # Areas in the same zone often share a MinHash, so sorting by it keeps a zone in few blocks.
    min_hash = F.min(F.xxhash64("hour_utc", "price")).alias("likeness")
    areas = materialize(
        prices.groupBy("area").agg(series, min_hash, F.count("*").alias("n_hours"))
    )
    representatives = materialize(
        areas.where(F.col("n_hours") >= min_hours)
        .groupBy("series", "n_hours", "likeness")
        .agg(F.min("area").alias("area"), F.count("*").alias("n_twins"))
    )
    linked = materialize(
        _link_areas(prices, representatives, min_hours, min_share, areas_per_block)
    )
    roots = find_connected_components(linked.select("area", "zone")).toDF(
        "area", "zone"
    )
    area_zones = (
        representatives.withColumns(
            {"zone": F.col("area"), "n_links": F.col("n_twins") - 1}
        )
        .unionByName(linked, allowMissingColumns=True)
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("area")
        .agg(
            *(F.min(name).alias(name) for name in ("series", "n_twins", "zone")),
            F.sum("n_links").alias("n_links"),
        )
    )
    zone_sizes = area_zones.groupBy("zone").agg(F.sum("n_twins").alias("zone_size"))
    return (
        Lookup(area_zones.drop("area").join(zone_sizes, "zone"), ["series"])
        .attach_to(areas, "left")
        .select(
            "area", F.coalesce("zone", "area").alias("zone"), "zone_size", "n_links"
        )
        .fillna({"zone_size": 1, "n_links": 0})
    )


def _link_areas(
    prices: DataFrame,
    areas: DataFrame,
    min_hours: int,
    min_share: float,
    areas_per_block: int,
) -> DataFrame:
    """Return each representative area's ``n_links`` and ``zone`` within each tile.

    ``zone`` is the minimum reachable area ID. The edge list is never materialized, as it can be
    quadratic in the size of a zone.
    """
    area_blocks = assign_blocks(areas, areas_per_block, "n_hours", "likeness")
    blocked_prices = Lookup(area_blocks.drop("series", "likeness"), ["area"]).attach_to(
        prices
    )
    candidates = _candidate_prices_by_block(
        blocked_prices, area_blocks, min_hours, min_share
    )
    return map_tiles(
        candidates.join(_price_hour_bitmasks(blocked_prices), "area"),
        partial(_link_tile, min_hours=min_hours, min_share=min_share),
        "area string, zone string, n_links bigint",
    )


def _price_hour_bitmasks(prices: DataFrame) -> DataFrame:
    """Encode each area's ``hours`` as bitmasks, small enough to replicate to all of its tiles."""
    bit = F.pmod(period_number("hour_utc", HOUR), F.lit(HOURS_PER_MASK))
    start = F.unix_micros("hour_utc") - bit * to_micros(HOUR)
    flag = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit.cast("int"))
    masks = prices.groupBy("area", start.alias("time")).agg(
        F.bit_or(flag).alias("value")
    )
    entries = F.collect_list(F.struct("time", "value"))
    return masks.groupBy("area").agg(pack_time_series(entries).alias("hours"))


def _candidate_prices_by_block(
    prices: DataFrame, area_blocks: DataFrame, min_hours: int, min_share: float
) -> DataFrame:
    """Return the potentially matching ``prices`` for each area and candidate block.

    Two areas with ``n`` and ``m`` hours overlap in at least ``n + m - total_hours`` hours. The
    number of matching prices therefore bounds how many hours a linked partner can have. Blocks are
    sorted by hour count, so those beyond the bound can be pruned.
    """
    ends = dict(area_blocks.groupBy("n_hours").agg(F.max("block")).collect())
    last_blocks = np.maximum.accumulate(
        [ends.get(n, -1) for n in range(max(ends, default=0) + 1)]
    )
    [total_hours] = prices.agg(F.count_distinct("hour_utc")).first()

    def last_candidate_block(n_equal: Column) -> Column:
        max_hours = (
            F.ceil(F.try_divide(n_equal, F.lit(min_share)))
            + total_hours
            - F.col("n_hours")
        )
        by_hours = F.from_json(F.lit(json.dumps(last_blocks.tolist())), "array<int>")
        return F.when(
            n_equal >= min_hours, by_hours[F.least(max_hours, F.size(by_hours) - 1)]
        )

    max_rare_blocks = max(RARE_BLOCKS, RARE_SHARE * int(last_blocks[-1]))
    inverted_index = (
        prices.groupBy("hour_utc", "price")
        .agg(F.count("*").alias("n_areas"), F.collect_set("block").alias("blocks"))
        .where(F.col("n_areas") > 1)
        .select(
            "hour_utc",
            "price",
            F.when(F.size("blocks") <= max_rare_blocks, F.col("blocks")),
        )
        .toDF("hour_utc", "price", "blocks")
    )
    matched = Lookup(inverted_index, ["hour_utc", "price"]).attach_to(prices)
    entry = F.struct(
        F.unix_micros("hour_utc").alias("time"), F.col("price").alias("value")
    )
    entries = F.collect_list(entry)
    area_key = ["area", "n_twins", "n_hours", "block"]
    common = (
        matched.where(F.col("blocks").isNull())
        .groupBy(*area_key)
        .agg(entries.alias("common"))
    )
    rare = matched.withColumn("other_block", F.explode("blocks")).groupBy(
        *area_key, "other_block"
    )
    common_price_candidates = (
        common.withColumn("last", last_candidate_block(F.size("common")))
        .where(F.col("last") >= 0)
        .select(*area_key, F.explode(F.sequence(F.lit(0), "last")).alias("other_block"))
    )
    return (
        rare.agg(entries.alias("rare"))
        .join(common_price_candidates, [*area_key, "other_block"], "full")
        .join(common.select("area", "common"), "area", "left")
        .withColumn("both", F.flatten(F.array_compact(F.array("rare", "common"))))
        .where(F.col("other_block") <= last_candidate_block(F.size("both")))
        .select(*area_key, "other_block", pack_time_series("both").alias("prices"))
    )


def _link_tile(tile: Tile, min_hours: int, min_share: float) -> pa.Table:
    prices = tile.matrix("prices", np.nan)
    hour_masks = tile.matrix("hours", 0).view(np.uint64)
    n_prices = np.isfinite(prices).sum(axis=1)
    adjacency = np.zeros((len(tile), len(tile)), dtype=bool)
    for row, partners in enumerate(map(np.flatnonzero, np.triu(tile.pairs()))):
        n_overlap = np.bitwise_count(hour_masks[partners] & hour_masks[row]).sum(axis=1)
        min_equal = np.maximum(min_hours, min_share * n_overlap)
        # Prune by upper bound: most pairs match only by chance, far too rarely to form a link.
        eligible = (
            np.minimum(np.minimum(n_prices[partners], n_prices[row]), n_overlap)
            >= min_equal
        )
        n_equal = (prices[partners[eligible]] == prices[row]).sum(axis=1)
        adjacency[row, partners[eligible]] = n_equal >= min_equal[eligible]
    adjacency |= adjacency.T
    rows = np.flatnonzero(adjacency.any(axis=1))
    return pa.table(
        {
            "area": tile.areas.take(rows),
            "zone": tile.areas.take(_component_roots(adjacency)[rows]),
            "n_links": adjacency[rows] @ tile.values("n_twins"),
        }
    )


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the minimum index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
