"""Assign documents to shards by traversing a weighted tree of regions, racks and shards.

At each level, every child gets a straw score ``ln(u) / weight``, where ``u`` is hashed from the
document ID and the child's name, and the highest score is selected (Weil et al., "CRUSH", 2006).
A child's selection probability is therefore proportional to its weight. Its score is independent
of its siblings, so reweighting only moves documents into or out of the subtrees that changed.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spotwatt.llm.corpus import PassthroughFrame
from spotwatt.llm.skew import salted_row_number, checkpoint_and_clean_shuffle

LEVEL_SCHEMA = "array<array<struct<name: string, weight: double, number: int>>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the placement tree.

    The weight of a rack or region is the sum of its shards' weights. Weight 0 drains a shard.
    """

    number: int
    region: str
    rack: str
    weight: float = 1.0

    @property
    def path(self) -> tuple[str, str, int]:
        """The path from the root to this shard."""
        return self.region, self.rack, self.number


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build a tree of equally weighted shards, filling racks and regions in order.

    If all regions are full, an added shard starts a new region and documents move only to that
    shard. Otherwise, some documents also move to the other shards in its region.
    """
    racks = (number // shards_per_rack for number in range(n_shards))
    return [
        Shard(
            number,
            f"region-{rack // racks_per_region}",
            f"rack-{rack % racks_per_region}",
        )
        for number, rack in enumerate(racks)
    ]


def shard_for_key(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard number for a key. All null keys map to the same shard."""
    node = F.lit(0)
    for level in _build_tree_levels(tree):
        children = F.from_json(F.lit(json.dumps(level)), LEVEL_SCHEMA)[node]
        node = F.array_max(
            F.transform(children, lambda child: _draw_straw(key, child))
        )["number"]
    return node


def assign_shards(docs: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its zero-based consecutive position in the shard.

    The shard depends only on ``doc_id`` and the tree, so duplicate texts are distributed like any
    others. Slots are ordered by the ID's hash, which shuffles each shard deterministically. Rows
    with the same ID, including null, share a shard and get adjacent slots.
    """
    passthrough = PassthroughFrame(docs, "doc_id")
    sharded = passthrough.rows.withColumn(
        "shard", shard_for_key(F.col("doc_id").cast("long"), tree)
    )
    numbered = salted_row_number(
        checkpoint_and_clean_shuffle(sharded), "shard", ["doc_id"], "slot"
    )
    return passthrough.restore(numbered, "shard", "slot")


def write_shards(docs: DataFrame, tree: Sequence[Shard], folder: str) -> None:
    """Write the output of :func:`assign_shards` to a new folder as Parquet, partitioned by shard.

    Each file holds a sorted range of one shard's slots, so multiple tasks can write one shard.
    """
    sorted_df = assign_shards(docs, tree).orderBy("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(folder)


def _draw_straw(key: Column, child: Column) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 1) / 2.0**53
    score = F.log(uniform) / child["weight"]
    return F.struct(score.alias("length"), child["number"].alias("number"))


def _build_tree_levels(tree: Sequence[Shard]) -> list[list[list[dict]]]:
    """Return the child lists for each tree level, indexed by parent node number."""
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("Shard numbers must be unique")
    active_shards = [shard for shard in tree if shard.weight > 0]
    if not active_shards or not all(0 <= shard.weight < math.inf for shard in tree):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive"
        )

    levels, parents = [], {(): 0}
    for depth in (1, 2, 3):
        weights = defaultdict(list)
        for shard in active_shards:
            weights[shard.path[:depth]].append(shard.weight)
        node_ids = {
            path: path[-1] if depth == 3 else i for i, path in enumerate(weights)
        }
        children = [[] for _ in parents]
        for path, shard_weights in weights.items():
            child = {
                "name": json.dumps(path),
                "weight": math.fsum(shard_weights),
                "number": node_ids[path],
            }
            children[parents[path[:-1]]].append(child)
        levels.append(children)
        parents = node_ids
    return levels
