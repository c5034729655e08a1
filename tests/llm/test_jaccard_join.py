"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from spotwatt.llm import jaccard_join, queries
from spotwatt.llm.jaccard_join import (
    drop_near_duplicates,
    add_near_duplicate_groups,
    find_similar_pairs,
)
from spotwatt.llm.parity_sketch import SimilarityConfig, bit_sketches
from tests.builders import frame
from tests.comparing import assert_same_rows, rows
from tests.failures import simulate_executor_loss
from tests.llm import corpora
from tests.llm.corpora import TextGenerator, corpus, split_words

COLUMNS = ("doc_id", "n_shingles", "component_id", "component_size", "text_id")
HASHES = st.sets(st.integers(0, 2**64 - 1), max_size=60)


def shingles_of(text, n=5):
    words = split_words(text, lower=True)
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_jaccard_join(docs, similarity=SimilarityConfig()):
    shingle_sets = [shingles_of(text, similarity.shingle_words) for _, text in docs]
    labels = np.arange(len(docs))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= similarity.percent * (
            len(left) + len(right) - overlap
        ):
            labels[labels == labels[j]] = labels[i]
    for (doc_id, text), shingles, label in zip(docs, shingle_sets, labels):
        member_ids = [docs[i][0] for i in np.flatnonzero(labels == label)]
        duplicate_ids = [
            i for i, other_text in docs if (other_text or "") == (text or "")
        ]
        yield doc_id, len(shingles), smallest(member_ids), len(member_ids), smallest(
            duplicate_ids
        )


def smallest(ids):
    return min(set(ids) - {None}, default=None)


def as_array(hashes):
    return np.array(sorted(hashes), np.uint64)


@settings(deadline=None)
@given(HASHES, HASHES, HASHES, st.integers(0, 300))
def test_hamming_distance_is_a_lower_bound(shared, left, right, n_bits):
    sketches = bit_sketches([as_array(shared | left), as_array(shared | right)], n_bits)
    distance = np.bitwise_count(sketches[0] ^ sketches[1]).sum()
    assert distance <= len((shared | left) ^ (shared | right))


@settings(deadline=None)
@given(HASHES.filter(len), HASHES, st.integers(0, 20))
def test_similar_sets_share_a_cell_key_for_any_hash_distribution(shared, extra, n_left):
    similarity, extra = SimilarityConfig(), list(extra - shared)[: len(shared) // 3]
    hash_sets = [
        as_array(shared | set(part)) for part in (extra[:n_left], extra[n_left:])
    ]
    left_keys, right_keys = (
        {
            key
            for band in similarity.bands(len(hashes))
            for key in similarity.cell_keys(hashes, band)
        }
        for hashes in hash_sets
    )
    assert left_keys & right_keys
    assert sum(map(sum, similarity.quotas(hash_sets[0]))) == len(left_keys)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 4), st.sets(st.integers(0, 5), min_size=1)), min_size=1
    )
)
@example([(0, {1}), (1, {2}), (0, {2})])
def test_merge_labels_matches_brute_force_in_any_order(tile):
    labels = np.array([label for label, _ in tile])
    hash_sets = [hashes for _, hashes in tile]
    expected = labels.copy()
    for (i, left), (j, right) in combinations(enumerate(hash_sets), 2):
        if 4 * len(left & right) >= 3 * len(left | right):
            merge_mask = np.isin(expected, expected[[i, j]])
            expected[merge_mask] = expected[merge_mask][0]
    merged = SimilarityConfig().merge_labels(list(map(as_array, hash_sets)), labels)
    assert merged.tolist() == expected.tolist()


def test_blocking_preserves_edges_when_unrelated_nodes_share_a_label(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 2)
    text_gen = TextGenerator()
    originals = [text_gen(60) for _ in range(12)]
    texts = [f"{original} {text_gen(1)}" for original in originals for _ in range(2)]
    join = jaccard_join._SimilarityJoin(
        corpus(spark, enumerate(texts)), SimilarityConfig()
    )
    node_by_doc_id = dict(rows(join.catalog, "first_id", "node"))
    # Each hub contains two near-duplicates and an unrelated text that shares a label with one.
    hubs = [(i, (i + 2) % len(texts), i ^ 1) for i in range(len(texts))]
    members = [
        (node_by_doc_id[doc_id], -1 - hub, 2 * hub + label)
        for hub, ids in enumerate(hubs)
        for doc_id, label in zip(ids, (0, 0, 1))
    ]
    merges = join.merges(frame(spark, "node long, hub long, label long", members))
    merged_pairs = {tuple(sorted(pair)) for pair in rows(merges)}
    assert merged_pairs == {(2 * hub, 2 * hub + 1) for hub in range(len(hubs))}


def test_corpus_components_match_brute_force(spark, folder, documents):
    assert_same_rows(
        queries.near_duplicates(spark, folder), brute_force_jaccard_join(documents)
    )


def test_handles_edge_case_rows_transitive_matches_and_exact_threshold(spark):
    text_gen = TextGenerator()
    at_threshold = text_gen.words(68)
    below_threshold = text_gen.words(68)
    chain = text_gen.words(400)
    long_text = text_gen(40_000)
    texts = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:52],
            below_threshold,
            below_threshold[:51],
        )
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(300, -1, -10)]
    texts += [
        "Two Words",
        "two\twords\n",
        "É",
        "é",
        "a a a a a a a",
        "a a a a a",
        long_text,
    ]
    docs = corpora.with_edge_case_rows([*texts, text_gen.edited(long_text, 50)])
    input_df = corpora.with_conflicting_columns(corpus(spark, docs), "component_id")
    groups = add_near_duplicate_groups(input_df)
    simulate_executor_loss(spark)
    assert_same_rows(groups.select(*COLUMNS), brute_force_jaccard_join(docs))
    corpora.assert_conflicting_columns_preserved(groups)


@pytest.mark.parametrize("similarity", [SimilarityConfig(), SimilarityConfig(1, 50)])
def test_large_groups_near_threshold_are_split_into_tiles(
    spark, monkeypatch, similarity
):
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 16)
    text_gen = TextGenerator()
    original = text_gen(80)
    passage = text_gen(30)
    vocabulary = text_gen.words(40)
    texts = [
        text_gen.edited(original, text_gen.random.randint(2, 8)) for _ in range(300)
    ]
    texts += [
        f"{passage} {text_gen(text_gen.random.randint(2, 12))}" for _ in range(100)
    ]
    texts += [
        " ".join(text_gen.random.sample(vocabulary, text_gen.random.randint(1, 9)))
        for _ in range(150)
    ]
    docs = list(enumerate([*texts, *texts[:1] * 200]))
    expected = list(brute_force_jaccard_join(docs, similarity))
    assert 20 < len({row[2] for row in expected}) < 450
    assert_same_rows(
        add_near_duplicate_groups(corpus(spark, docs), similarity).drop("text"),
        expected,
    )


def test_texts_exceeding_block_size_produce_one_row_each(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 100)
    text_gen = TextGenerator()
    original = text_gen(180)
    docs = [(i, f"{original} {text_gen(1)}") for i in range(30)]
    assert_same_rows(
        add_near_duplicate_groups(corpus(spark, docs)).drop("text"),
        brute_force_jaccard_join(docs),
    )


def test_returns_each_similar_pair_of_distinct_texts_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 16)
    text_gen = TextGenerator()
    originals = [text_gen(60), text_gen(130), "Two Words"]
    texts = sorted(
        {text_gen.edited(text, i % 4) for text in originals[:2] for i in range(60)}
    )
    texts += [originals[2], "two words", text_gen(60)]
    scored_pairs = (
        (i, j, len(left & right) / len(left | right))
        for (i, left), (j, right) in combinations(enumerate(map(shingles_of, texts)), 2)
    )
    expected = [pair for pair in scored_pairs if pair[2] >= 0.75]
    docs = corpus(
        spark, [*enumerate([*texts, *texts, None, "", " "]), (None, "TWO words")]
    )
    null_id_pairs = [(len(texts) - 3, None, 1.0), (len(texts) - 2, None, 1.0)]
    assert len(expected) > 500
    assert_same_rows(find_similar_pairs(docs), expected + null_id_pairs)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_gen = TextGenerator()
    first = text_gen(100)
    second = text_gen(100)
    third = text_gen(100)
    expected = [
        (2, f"{first} more"),
        (2, second),
        (None, third),
        (7, None),
        (8, ""),
        (8, ""),
    ]
    duplicates = [(5, first), (None, first), (2, second), (None, third)]
    result = drop_near_duplicates(corpus(spark, expected + duplicates))
    assert Counter(map(tuple, result.collect())) == Counter(expected)
