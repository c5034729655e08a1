"""Test bin plans against optimal and sequential packing, and pieces against the base tokenizer."""

import math
import os
import zlib
from collections import defaultdict
from functools import cache
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spotwatt.llm import queries, tokenizing
from spotwatt.llm.bin_plan import best_fit_decreasing, fix_dominating_bins, plan_bins
from spotwatt.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from tests.comparing import assert_same_rows, rows
from tests.llm import corpora
from tests.llm.corpora import TextGenerator, corpus

pytestmark = pytest.mark.usefixtures("tokenizer_files")

PLACEMENT_COLUMNS = ("sequence_id", "offset", "length")


@cache
def definition(name="word_bpe_49k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@cache
def fewest_bins(lengths, capacity):
    if not lengths:
        return 0
    first, *rest = lengths
    remainders = {
        remaining for n in range(len(lengths)) for remaining in combinations(rest, n)
    }
    feasible = (
        remaining
        for remaining in remainders
        if first + sum(rest) - sum(remaining) <= capacity
    )
    return 1 + min(fewest_bins(remaining, capacity) for remaining in feasible)


def bin_loads(plan):
    return sorted(
        sum(length * count for length, count in bins.content)
        for bins in plan
        for _ in range(bins.n)
    )


def reference_pieces(docs, capacity):
    tokenizer = Tokenizer.from_str(definition())
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()


def sequence_loads(placements, capacity):
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id] and offset + length <= capacity
        loads[sequence_id] += length
    return list(loads.values())


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(5, 20) | st.integers(1, 30), max_size=9))
def test_fixing_dominating_bins_preserves_optimality(lengths):
    counts = np.bincount(lengths, minlength=31)
    fixed_loads = bin_loads(fix_dominating_bins(counts))
    remaining = tuple(np.repeat(np.arange(31), counts).tolist())
    assert (
        sum(fixed_loads) + sum(remaining) == sum(lengths)
        and max(fixed_loads, default=0) <= 30
    )
    assert len(fixed_loads) + fewest_bins(remaining, 30) == fewest_bins(
        tuple(sorted(lengths)), 30
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), max_size=80))
def test_batched_best_fit_matches_sequential_best_fit(lengths):
    expected = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in expected if load + length <= 16), default=0)
        if best_load:
            expected.remove(best_load)
        expected.append(best_load + length)
    assert bin_loads(best_fit_decreasing(np.bincount(lengths, minlength=17))) == sorted(
        expected
    )


def test_dominance_reduction_fixes_singles_pairs_and_triples_at_scale():
    n = 10**12
    plan = plan_bins({100: n, 70: n, 30: n, 45: n, 33: n, 22: n}, 100)
    contents = [((100, 1),), ((70, 1), (30, 1))]
    assert [tuple(bins) for bins in plan[:2]] == [
        (n, content, True) for content in contents
    ]
    assert plan_bins({45: 1, 33: 1, 22: 1}, 100) == [
        (1, ((45, 1), (33, 1), (22, 1)), True)
    ]
    with pytest.raises(ValueError):
        plan_bins({101: 1}, 100)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_caching_preserves_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "REMEMBERED_WORDS", 50)
    caching_tokenizer = tokenizing.WordCachingTokenizer(definition(name))
    base_tokenizer = Tokenizer.from_str(definition(name))
    edge_cases = [*" \t\n\x0b\x1c\x85\xa0́ ^'ΣİeA7.", " ^ ", "'s", "<|endoftext|>"]
    edge_cases += ["<|ENDOFTEXT|>", " Word, ", " É. ", "I\u0307", " \u0958 ", "!."]
    text_strategy = st.lists(st.sampled_from(edge_cases) | st.text(max_size=3)).map(
        "".join
    )

    @settings(deadline=None, max_examples=300)
    @given(st.lists(text_strategy, min_size=1))
    def assert_same_token_ids(texts):
        expected = [
            base_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            caching_tokenizer.encode(pa.array(["", *texts])[1:]).to_pylist() == expected
        )

    assert_same_token_ids()


def test_edge_case_rows_round_trip_through_packed_sequences(spark):
    text_gen = TextGenerator()
    texts = [
        "a " * 63,
        "a " * 64,
        "a " * 128,
        text_gen(20_000),
        *map(text_gen, range(40)),
    ]
    docs = corpora.with_edge_case_rows(texts + ["the same"] * 300)
    pieces_df = tokenize_into_pieces(
        corpora.with_conflicting_columns(corpus(spark, docs)), capacity=64
    )
    conflicting_df = corpora.with_conflicting_columns(
        pieces_df.withColumnRenamed("start", "first"), "offset"
    )
    packed_df = pack_pieces(conflicting_df, capacity=64)
    table = packed_df.toArrow()
    expected = reference_pieces(docs, 64)
    assert_same_rows(rows(table, "doc_id", "piece", "first", "length", "ids"), expected)
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert len(sequence_loads(rows(table, *PLACEMENT_COLUMNS), 64)) == len(sequences)
    for sequence_id, offset, length, ids in rows(table, *PLACEMENT_COLUMNS, "ids"):
        assert sequences[sequence_id][4 * offset : 4 * (offset + length)] == ids
    corpora.assert_conflicting_columns_preserved(packed_df)


def test_corpus_packing_is_near_optimal(spark, folder, documents):
    packed = queries.packed_pieces(spark, folder).toArrow()
    expected = [
        (*piece, zlib.crc32(ids)) for *piece, ids in reference_pieces(documents, 4096)
    ]
    assert_same_rows(
        rows(packed, "doc_id", "piece", "start", "length", "ids_crc32"), expected
    )
    loads = sequence_loads(rows(packed, *PLACEMENT_COLUMNS), 4096)
    assert len(loads) <= math.ceil(sum(loads) / 4096) + 1
