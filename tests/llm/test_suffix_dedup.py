"""Test suffix sorting against ``sorted`` and deduplication against brute-force window counts."""

import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spotwatt.llm import queries
from spotwatt.llm.batches import sizes_to_offsets
from spotwatt.llm.suffix_dedup import RepeatRules, remove_repeats
from spotwatt.llm.suffix_sort import FIRST_BASE, MERSENNE_31, suffix_array
from tests.comparing import assert_same_rows
from tests.llm import corpora
from tests.llm.corpora import TextGenerator, corpus

COLLIDING_HASH_PARAMS = (1, 2)


def reference_suffix_dedup(docs, min_length=200):
    texts = [(text or "").encode() for _, text in docs]
    window_hashes = [
        [hash(text[i : i + min_length]) for i in range(len(text) - min_length + 1)]
        for text in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    for (doc_id, _), text, doc_hashes in zip(docs, texts, window_hashes):
        removed_mask = np.zeros(len(text), bool)
        for i in (
            i for i, window_hash in enumerate(doc_hashes) if counts[window_hash] > 1
        ):
            removed_mask[i : i + min_length] = True
        n_spans = int((np.diff(removed_mask.astype(int), prepend=0) == 1).sum())
        retained_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        yield doc_id, len(text), int(removed_mask.sum()), n_spans, retained_bytes


def assert_matches_reference(spark, docs, rules):
    deduplicated_df = remove_repeats(
        corpora.with_conflicting_columns(corpus(spark, docs), "spans"), rules
    )
    expected = reference_suffix_dedup(docs, rules.min_length)
    assert_same_rows(
        deduplicated_df.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept"),
        expected,
    )
    corpora.assert_conflicting_columns_preserved(deduplicated_df)


def to_padded_matrix(strings):
    return np.array(
        [[*string, *[0] * (13 - len(string))] for string in strings], np.int16
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.lists(st.integers(1, 2), max_size=12), min_size=1), min_size=1)
)
def test_suffixes_are_sorted_even_if_the_first_hash_collides(groups):
    strings = [string for group in groups for string in group]
    offsets = sizes_to_offsets([len(group) for group in groups])
    for hash_params in (None, [COLLIDING_HASH_PARAMS, (FIRST_BASE, MERSENNE_31)]):
        order, lcp = suffix_array(to_padded_matrix(strings), offsets, hash_params)
        sorted_strings = [string for group in groups for string in sorted(group)]
        assert [strings[i] for i in order] == sorted_strings
        expected_lcp = [
            len(commonprefix(pair))
            for pair in zip([[], *sorted_strings], sorted_strings)
        ]
        assert lcp.tolist() == [
            -1 if i in offsets else n for i, n in enumerate(expected_lcp)
        ]


def test_unresolved_hash_collision_raises():
    with pytest.raises(ArithmeticError):
        suffix_array(
            to_padded_matrix([[3, 1], [1, 1]]),
            np.array([0, 2]),
            [COLLIDING_HASH_PARAMS],
        )


def test_corpus_deduplication_matches_reference(spark, folder, documents):
    expected = [
        (*row, hashlib.sha256(retained_bytes).hexdigest())
        for *row, retained_bytes in reference_suffix_dedup(documents)
    ]
    assert_same_rows(queries.repeated_strings(spark, folder).drop("spans"), expected)


def test_edge_case_rows_and_repeats_near_min_length(spark):
    text_gen = TextGenerator()
    digits = "".join(text_gen.random.choices("0123456789", k=700))
    at_threshold = digits[:200]
    below_threshold = digits[200:399]
    split_text = digits[400:700]
    long_text = text_gen(50_000)
    texts = [
        f"{text_gen(40)}<{at_threshold}>{text_gen(40)}",
        at_threshold,
        f"({below_threshold}) {text_gen(40)} [{below_threshold}]",
        f"{text_gen(40)}{split_text[:150]}",
        f"{split_text[150:]}{text_gen(40)}",
        split_text,
        "a" * 200,
        "b" * 201,
        "é" * 200_000,
        f"{long_text[130_000:132_000]} {long_text[-300:]}",
        long_text,
        text_gen(60),
    ]
    assert_matches_reference(spark, corpora.with_edge_case_rows(texts), RepeatRules())


def test_periodic_texts_of_every_length_and_phase(spark):
    text_gen = TextGenerator()
    texts = [
        f"{text_gen(3)}{('ab c' * 40)[n % 4 : n]}{text_gen(3)}" for n in range(5, 60)
    ]
    texts += ["xyz" * 6, "uvw" * 6 + "u"]
    assert_matches_reference(
        spark, list(enumerate(texts)), RepeatRules(16, 5, max_group=30)
    )


@pytest.mark.parametrize(
    "rules",
    [
        RepeatRules(14, 4),
        RepeatRules(16, 5, max_group=30),
        RepeatRules(13, 13, max_group=2),
    ],
)
def test_dense_repeats_with_and_without_oversized_anchor_groups(spark, rules):
    rng = random.Random(rules.min_length)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 120))) for _ in range(150)]
    docs = [
        (i, text + "the same old footer" * (i % 3 == 0)) for i, text in enumerate(texts)
    ]
    assert_matches_reference(spark, docs, rules)
