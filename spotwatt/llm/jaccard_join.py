"""Group near-duplicate documents by the exact Jaccard index of their word shingles.

1. Deduplicate identical texts, so that each distinct text is one *node*.
2. Apply prefix filtering: keep the rarest cells of each node's parity sketch as join keys. By the
   pigeonhole principle, similar nodes share a prefix cell, while common passages are skipped.
3. Pick the most central node for each cell as its *pivot*. Verify each node against its best
   pivot, which merges a group of near duplicates at linear cost.
4. Verify nodes that share a pivot but are not yet connected pairwise, in tiles of bounded size.
   Only pairs that are already connected are skipped, so connectivity is preserved.
5. Run connected components over the remaining labels to get the groups.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from spotwatt.llm.batches import slice_batches_by_bytes
from spotwatt.llm.corpus import PassthroughFrame, distinct_texts, text_digest
from spotwatt.llm.parity_sketch import SimilarityConfig
from spotwatt.llm.shared_keys import HashEntries, KeyBuckets, find_shared_entries
from spotwatt.llm.skew import salted_join, checkpoint_and_clean_shuffle
from spotwatt.scaling.components import find_connected_components
from spotwatt.scaling.shuffles import repartition_by_key

# Approximate size limits for a block of nodes. A tile holds two blocks.
BLOCK_NODES = 512
BLOCK_SHINGLES = 1_000_000
TILE = ("hub", "low", "high")
# A sketch id packs the node id with the node's band index, which takes this many low bits.
BAND_BITS = 3
QUOTAS = pa.list_(pa.struct({"needed": pa.int32(), "spare": pa.int32()}))

# Maps the labels and shingle sets of a tile's nodes to that tile's result columns.
Comparison = Callable[[np.ndarray, list[np.ndarray]], dict[str, np.ndarray]]


def add_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id``, ``component_size`` and ``text_id`` to every document.

    A component holds all rows transitively connected by similar texts. Its id is their smallest
    ``doc_id``, or null if all are null. ``text_id`` is likewise the smallest among exact
    duplicates. A text shorter than a shingle counts as one shingle. A text without words has no
    shingles and forms a singleton component. Shingles are compared by 64-bit hashes.
    """
    passthrough = PassthroughFrame(docs, "doc_id", "text")
    df = _add_groups(passthrough.rows, similarity)
    is_empty = F.col("n_shingles") == 0
    group_cols = {
        "component_id": F.when(is_empty, F.col("doc_id")).otherwise(
            F.col("leader.first_id")
        ),
        "component_size": F.when(is_empty, 1).otherwise(F.col("component_size")),
        "text_id": F.col("first_id"),
    }
    return passthrough.restore(df.withColumns(group_cols), "n_shingles", *group_cols)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component of :func:`add_near_duplicate_groups`.

    Duplicate rows are reduced to one. Rows without words match nothing and are all kept.
    """
    passthrough = PassthroughFrame(docs, "doc_id", "text")
    is_empty = F.col("n_shingles") == 0
    is_leader = (F.col("node") == F.col("leader.node")) & F.expr(
        "doc_id <=> leader.first_id"
    )
    tiebreaker = F.struct(
        *(name for name in passthrough.rows.columns if name != "text")
    ).cast("string")
    dedup_window = Window.partitionBy("digest", "doc_id").orderBy(tiebreaker)
    leaders = _add_groups(passthrough.rows, similarity).where(is_empty | is_leader)
    needs_dedup = ~is_empty & (F.col("n_copies") > 1)
    deduped = (
        leaders.where(needs_dedup)
        .withColumn("copy", F.row_number().over(dedup_window))
        .where("copy = 1")
    )
    return passthrough.restore(leaders.where(~needs_dedup)).union(
        passthrough.restore(deduped)
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``jaccard`` for every pair of distinct, similar texts.

    Texts are identified by ``text_id``, so exact duplicates add no rows. The output is still
    quadratic in the number of near duplicates, whereas :func:`add_near_duplicate_groups` groups
    them at linear cost.
    """

    def find_tile_pairs(
        labels: np.ndarray, shingle_sets: list[np.ndarray]
    ) -> dict[str, np.ndarray]:
        matches = np.array(list(similarity.links(shingle_sets)), np.int64).reshape(
            -1, 4
        )
        left, right = np.sort(labels[matches[:, :2]]).T
        return {
            "left": left,
            "right": right,
            "n_both": matches[:, 2],
            "n_either": matches[:, 3],
        }

    join = _SimilarityJoin(docs.select("doc_id", "text"), similarity)
    members = join.members.withColumn("label", F.col("node"))
    pairs = join.compare(
        members, find_tile_pairs, "left long, right long, n_both long, n_either long"
    )
    pairs = pairs.distinct()
    text_ids = join.catalog.select("node", "first_id")
    for side in ("left", "right"):
        pairs = pairs.join(text_ids.toDF(side, f"{side}_id"), side)
    ids = F.array_sort(F.array("left_id", "right_id"))
    jaccard = F.expr("n_both / n_either")
    return pairs.select(ids[0], ids[1], jaccard).toDF("left_id", "right_id", "jaccard")


class _SimilarityJoin:
    """Steps 1-3: exact deduplication, candidate generation and verification against pivots.

    ``catalog`` lists the nodes. ``labels`` maps each node that has a pivot to a node it is
    connected to. ``members`` groups nodes that share a pivot into a *hub*, keyed by the pivot's
    label.
    """

    def __init__(self, df: DataFrame, similarity: SimilarityConfig) -> None:
        self.similarity = similarity
        nodes = _build_nodes(df, similarity)
        catalog = checkpoint_and_clean_shuffle(nodes.drop("text"))
        self.catalog = catalog.drop("quotas")
        candidates = _find_pivot_candidates(nodes, catalog, similarity)
        matched_nodes = nodes.join(
            candidates.select("node").distinct(), "node", "left_semi"
        )
        self.texts = checkpoint_and_clean_shuffle(
            matched_nodes.select("node", "n_shingles", "text")
        )
        self.labels = self._label_by_best_pivot(candidates)

        pivot_counts = candidates.groupBy("pivot").agg(F.count("*").alias("n_rows"))
        hubs = pivot_counts.join(self.labels.toDF("pivot", "hub"), "pivot")
        self.members = (
            salted_join(candidates, hubs, ["pivot"], "node")
            .select("node", "hub")
            .distinct()
        )

    def merges(self, members: DataFrame, hub_only: bool = False) -> DataFrame:
        """Return (``label``, ``target``) edges for labels merged by a similar pair within a hub."""
        similarity = self.similarity

        def find_tile_merges(
            labels: np.ndarray, shingle_sets: list[np.ndarray]
        ) -> dict[str, np.ndarray]:
            targets = similarity.merge_labels(shingle_sets, labels)
            return {
                "label": labels[targets != labels],
                "target": targets[targets != labels],
            }

        return self.compare(
            members, find_tile_merges, "label long, target long", hub_only
        )

    def compare(
        self,
        members: DataFrame,
        compare_fn: Comparison,
        schema: str,
        hub_only: bool = False,
    ) -> DataFrame:
        """Partition texts by tile (see :func:`_assign_tiles`) and apply ``compare_fn`` per tile."""
        similarity = self.similarity

        def iter_tile_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in slice_batches_by_bytes(batches):
                tile_keys = zip(*(batch[name].to_pylist() for name in TILE))
                shingle_sets = similarity.shingle_sets(batch["text"])
                yield from zip(tile_keys, batch["label"].to_pylist(), shingle_sets)

        def compare_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, tile_rows in groupby(iter_tile_rows(batches), itemgetter(0)):
                _, labels, shingle_sets = zip(*tile_rows)
                yield pa.record_batch(compare_fn(np.array(labels), list(shingle_sets)))

        assignments = _assign_tiles(
            members.join(self.texts.drop("text"), "node"), hub_only
        )
        return (
            repartition_by_key(
                assignments.join(self.texts.select("node", "text"), "node"), *TILE
            )
            .sortWithinPartitions(*TILE, F.col("label") != F.col("hub"), "node")
            .mapInArrow(compare_tiles, schema)
        )

    def _label_by_best_pivot(self, candidates: DataFrame) -> DataFrame:
        best_pivot = F.max_by("pivot", F.struct("rank", "pivot")).alias("hub")
        assignments = candidates.groupBy("node").agg(best_pivot).where("node != hub")
        members = assignments.union(assignments.select("hub", "hub").distinct())
        merged = self.merges(members.withColumn("label", F.col("node")), hub_only=True)
        labels = self.texts.select("node").join(
            merged.toDF("node", "label"), "node", "left"
        )
        return checkpoint_and_clean_shuffle(
            labels.withColumn("label", F.coalesce("label", "node"))
        )


def _add_groups(df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    join = _SimilarityJoin(df, similarity)
    edges = join.merges(join.members.join(join.labels, "node"))
    groups = _summarize_components(join.catalog, join.labels, edges)
    return salted_join(
        df.withColumn("digest", text_digest()), groups, ["digest"], "doc_id"
    )


def _build_nodes(df: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def add_shingle_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            shingle_sets = similarity.shingle_sets(batch["text"])
            sizes = pa.array(map(len, shingle_sets), pa.int64())
            quotas = pa.array(
                (list(similarity.quotas(shingles)) for shingles in shingle_sets), QUOTAS
            )
            yield batch.append_column("n_shingles", sizes).append_column(
                "quotas", quotas
            )

    texts = distinct_texts(df)
    stats_ddl = f"n_shingles long, quotas {from_arrow_type(QUOTAS).simpleString()}"
    with_stats = texts.mapInArrow(
        add_shingle_stats, f"{texts.schema.toDDL()}, {stats_ddl}"
    )
    return checkpoint_and_clean_shuffle(
        with_stats.withColumn("node", F.monotonically_increasing_id())
    )


def _find_pivot_candidates(
    nodes: DataFrame, catalog: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each ``node`` with the ``pivot`` of every shared cell that passes the prefix filter."""

    def iter_cell_entries(batch: pa.RecordBatch) -> Iterator[HashEntries]:
        sketch_ids = []
        keys = []
        shingle_sets = similarity.shingle_sets(batch["text"])
        for node, shingles in zip(batch["node"].to_pylist(), shingle_sets):
            for i, band in enumerate(similarity.bands(len(shingles))):
                sketch_ids.append(node << BAND_BITS | i)
                keys.append(similarity.cell_keys(shingles, band))
        if keys:
            yield HashEntries(
                np.concatenate(keys), np.repeat(sketch_ids, list(map(len, keys)))
            )

    buckets = KeyBuckets.for_entries(
        catalog.agg(F.sum("n_shingles")).first()[0] or 0, nodes
    )
    bands = catalog.select("node", F.posexplode("quotas").alias("band", "quota"))
    quotas = bands.selectExpr(
        f"shiftleft(node, {BAND_BITS}) + band AS sketch", "quota.*"
    )
    shared = find_shared_entries(
        nodes.select("node", "text"), iter_cell_entries, buckets
    )
    shared = shared.withColumnRenamed("owner", "sketch").join(
        quotas.hint("shuffle_hash"), "sketch"
    )

    # Unshared cells are the rarest, so the prefix is found by dropping the most frequent cells.
    sketch_window = Window.partitionBy("sketch")
    frequency_window = sketch_window.orderBy(F.desc("n"), "key")
    centrality = (F.sum(F.log("n")).over(sketch_window) / F.col("needed")).cast("float")
    prefix_cells = checkpoint_and_clean_shuffle(
        shared.withColumn("place", F.row_number().over(frequency_window))
        .where(F.col("place") > F.col("spare"))
        .select(
            "key",
            F.shiftright("sketch", BAND_BITS).alias("node"),
            centrality.alias("rank"),
        )
    )
    pivots = (
        prefix_cells.groupBy("key")
        .agg(
            F.max(F.struct("rank", "node")).alias("best"), F.count("*").alias("n_rows")
        )
        .where("n_rows > 1")
    )
    return checkpoint_and_clean_shuffle(
        salted_join(prefix_cells.drop("rank"), pivots, ["key"], "node")
        .groupBy("node", F.col("best.node").alias("pivot"))
        .agg(F.max("best.rank").alias("rank"))
    )


def _assign_tiles(members: DataFrame, hub_only: bool) -> DataFrame:
    """Replicate each hub member to every tile it is compared in.

    *Inner* members already have the hub's label and need not be compared with each other; the rest
    are *outer* members. Both are hashed into blocks, with negative ids for inner blocks. Each outer
    block forms a tile with each inner block and, unless ``hub_only``, with each outer block.
    """
    members = checkpoint_and_clean_shuffle(members)
    is_inner = F.col("label") == F.col("hub")
    hubs = members.groupBy("hub").agg(
        _n_blocks(is_inner).alias("n_inner"),
        _n_blocks(~is_inner).alias("n_outer"),
        (F.min("label") < F.max("label")).alias("divided"),
        F.count("*").alias("n_rows"),
    )
    block = F.col("block")
    node_hash = F.xxhash64("node")
    block_id = F.when(is_inner, -1 - F.pmod(node_hash, "n_inner")).otherwise(
        F.pmod(node_hash, "n_outer")
    )
    first_block = F.when(is_inner, 0).otherwise(-F.col("n_inner"))
    last_block = F.when(~is_inner & F.lit(hub_only), -1).otherwise(F.col("n_outer") - 1)
    # Tiles also compare pairs within a block, so a block pairs with itself only in a one-block hub.
    is_needed = (block != F.col("other")) | (F.col("n_inner") + F.col("n_outer") == 1)
    return (
        salted_join(members, hubs, ["hub"], "node")
        .where("divided")
        .withColumn("block", block_id)
        .withColumn("other", F.explode(F.sequence(first_block, last_block)))
        .where(is_needed)
        .select(
            "node", "label", "hub", F.least(block, "other"), F.greatest(block, "other")
        )
        .toDF("node", "label", *TILE)
    )


def _n_blocks(condition: Column) -> Column:
    by_nodes = F.count_if(condition) / BLOCK_NODES
    by_shingles = F.sum(F.when(condition, F.col("n_shingles"))) / BLOCK_SHINGLES
    return F.least(F.ceil(F.greatest(by_nodes, by_shingles)), F.count_if(condition))


def _summarize_components(
    catalog: DataFrame, labels: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return each text's ``digest`` and ``n_copies``, with its component's ``leader`` and size."""
    label_nodes = labels.select(F.col("label").alias("node")).distinct()
    roots = find_connected_components(
        edges.union(labels.join(label_nodes, "node"))
    ).toDF("label", "root")
    label_counts = labels.groupBy("label").agg(F.count("*").alias("n_rows"))
    node_roots = salted_join(
        labels, label_counts.join(roots, "label", "left"), ["label"], "node"
    )
    nodes = checkpoint_and_clean_shuffle(
        catalog.join(node_roots, "node", "left").withColumn(
            "root", F.coalesce("root", "label", "node")
        )
    )
    sort_key = F.struct(
        F.isnull("first_id").alias("nameless"), "first_id", "digest", "node"
    )
    components = nodes.groupBy("root").agg(
        F.min(sort_key).alias("leader"),
        F.sum("n_rows").alias("component_size"),
        F.count("*").alias("n_rows"),
    )
    nodes = nodes.drop("label").withColumn("n_copies", F.col("n_rows"))
    return salted_join(nodes, components, ["root"], "node").drop("root")
