"""Test key distribution, slot assignment and rebalancing in the weighted hash tree."""

import zlib
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spotwatt.llm import queries
from spotwatt.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    shard_for_key,
    write_shards,
)
from tests.comparing import assert_same_rows, rows
from tests.llm import corpora
from tests.llm.corpora import corpus

N_KEYS = 60_000


def count_shard_assignments(spark, *trees):
    shard_columns = (shard_for_key(F.col("id"), tree) for tree in trees)
    return Counter(
        rows(spark.range(N_KEYS).select(*shard_columns).toDF(*"ab"[: len(trees)]))
    )


def assert_contiguous_positions(placements):
    sizes = Counter(shard for shard, _ in placements)
    assert sorted(placements) == [
        (shard, i) for shard in sorted(sizes) for i in range(sizes[shard])
    ]


def test_key_distribution_is_proportional_to_weights(spark):
    tree = [Shard(7, "n", "a", 1), Shard(3, "n", "a", 2), Shard(5, "n", "b", 3)]
    tree += [Shard(9, "s", "a", 4), Shard(1, "s", "b", 0)]
    fractions = {
        shard: n / N_KEYS
        for (shard,), n in count_shard_assignments(spark, tree).items()
    }
    assert fractions == pytest.approx({7: 0.1, 3: 0.2, 5: 0.3, 9: 0.4}, abs=0.01)
    assert all(
        old == new for old, new in count_shard_assignments(spark, tree, tree[::-1])
    )


def test_increasing_shard_weight_moves_keys_only_into_its_subtrees(spark):
    tree = build_uniform_tree(16)
    transitions = count_shard_assignments(
        spark, tree, [replace(tree[0], weight=3), *tree[1:]]
    )
    assert transitions[1, 0] and transitions[2, 0] and transitions[15, 0]
    for old, new in (pair for pair in transitions if pair[0] != pair[1]):
        divergence_depth = next(
            n for n in (1, 2, 3) if tree[old].path[:n] != tree[new].path[:n]
        )
        assert tree[new].path[:divergence_depth] == tree[0].path[:divergence_depth]


def test_adding_shard_in_new_region_causes_minimal_key_movement(spark):
    transitions = count_shard_assignments(
        spark, build_uniform_tree(16), build_uniform_tree(17)
    )
    assert all(new in (old, 16) for old, new in transitions)
    assert sum(transitions[old, 16] for old in range(16)) == pytest.approx(
        N_KEYS / 17, rel=0.06
    )


@pytest.mark.parametrize(
    "tree",
    [[], [Shard(0, "a", "a", 0)], [Shard(0, "a", "a")] * 2, [Shard(0, "a", "a", -1)]],
)
def test_invalid_trees_are_rejected(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(F.lit(1), tree)


def test_edge_case_rows_get_unique_deterministic_slots(spark):
    docs = corpora.with_edge_case_rows(["same"] * 300 + ["long " * 100_000])
    conflicting_df = corpora.with_conflicting_columns(
        corpus(spark, docs), "shard", "SLOT"
    )
    sharded_df = assign_shards(conflicting_df, build_uniform_tree(3))
    assert_same_rows(sharded_df.select("doc_id", "text"), docs)
    assert_contiguous_positions(rows(sharded_df, "shard", "slot"))
    repartitioned_df = assign_shards(
        corpus(spark, docs[::-1]).repartition(5), build_uniform_tree(3)
    )
    assert_same_rows(
        repartitioned_df.drop("text"), rows(sharded_df, "doc_id", "shard", "slot")
    )
    corpora.assert_conflicting_columns_preserved(sharded_df)


def test_shard_files_contain_sorted_contiguous_slot_ranges(spark, tmp_path):
    docs = corpora.with_edge_case_rows([f"text {i}" for i in range(200)])
    write_shards(corpus(spark, docs), build_uniform_tree(3), f"{tmp_path}/shards")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "text"), docs
    )
    for shard in range(3):
        files = tmp_path.glob(f"shards/shard={shard}/*.parquet")
        slots = sum(
            sorted(pq.read_table(file)["slot"].to_pylist() for file in files), []
        )
        assert slots and slots == list(range(len(slots)))


def test_corpus_is_distributed_across_sixteen_shards(spark, folder, documents):
    placements = queries.shard_placement(spark, folder).toArrow()
    expected = [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode())) for i, text in documents
    ]
    assert_same_rows(rows(placements, "doc_id", "size", "text_crc32"), expected)
    assert_contiguous_positions(rows(placements, "shard", "slot"))
    assert set(placements["shard"].to_pylist()) == set(range(16))
    assert all(
        new_shard in (shard, 16)
        for shard, new_shard in rows(placements, "shard", "grown_shard")
    )
