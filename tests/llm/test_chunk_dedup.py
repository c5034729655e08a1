"""Test content-defined chunking against a byte-by-byte reference and on injected duplicates."""

from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spotwatt.llm import queries
from spotwatt.llm.batches import flatten_text_bytes
from spotwatt.llm.chunk_dedup import (
    GEAR,
    GEAR_WINDOW,
    ChunkingConfig,
    remove_duplicate_passages,
)
from tests.comparing import assert_same_rows, rows
from tests.llm import corpora
from tests.llm.corpora import TextGenerator, corpus


def reference_chunk_boundaries(text, config=ChunkingConfig()):
    hashes = []
    rolling_hash = 0
    radius = config.radius
    gear = GEAR.tolist()
    for byte in text:
        hashes.append(rolling_hash := (2 * rolling_hash + gear[byte]) % 2**16)
    boundaries = [0]
    for i in range(radius + GEAR_WINDOW - 1, len(text) - radius):
        if i + 1 - boundaries[-1] > radius and hashes[i] == min(
            hashes[i - radius : i + radius + 1]
        ):
            boundaries.append(i + 1)
    uncapped_spans = pairwise([*boundaries, len(text)])
    return [
        *(
            offset
            for span in uncapped_spans
            for offset in range(*span, config.max_chunk)
        ),
        len(text),
    ]


def reference_chunk_dedup(docs):
    seen = set()
    for doc_id, text in sorted(docs):
        content, flagged_chunks = text.encode(), []
        for start, end in pairwise(reference_chunk_boundaries(content)):
            flagged_chunks.append((content[start:end] in seen, start, end))
            seen.add(content[start:end])
        runs = [
            list(run)
            for is_duplicate, run in groupby(flagged_chunks, lambda chunk: chunk[0])
            if is_duplicate
        ]
        spans = ChunkingConfig().removable(
            content, [(run[0][1], run[-1][2]) for run in runs]
        )
        yield doc_id, [{"start": start, "end": end} for start, end in spans]


@settings(deadline=None)
@given(
    st.lists(st.binary(max_size=90) | st.just(b"z" * 70), min_size=1), st.integers(1, 9)
)
def test_boundaries_match_reference_and_ignore_adjacent_texts(texts, radius):
    config = ChunkingConfig(radius, max_chunk=20)
    data, offsets = flatten_text_bytes(pa.array(texts))
    expected = {
        offset + boundary
        for offset, text in zip(offsets, texts)
        for boundary in reference_chunk_boundaries(text, config)
    }
    assert config.cuts(data, offsets).tolist() == sorted(expected)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.binary(min_size=1, max_size=20), st.integers(1, 90)), min_size=1
    )
)
def test_boundaries_match_reference_on_periodic_input(segments):
    text = b"".join(period * n for period, n in segments)
    assert ChunkingConfig().cuts(
        *flatten_text_bytes(pa.array([text]))
    ).tolist() == reference_chunk_boundaries(text)


@pytest.mark.parametrize("period", ["z", "ka ", "lomi nu ", "pera situ woxay "])
def test_detects_shifted_duplicate_passage_with_short_period(spark, period):
    text_gen = TextGenerator()
    passage = (period * 240)[:240]
    texts = [f"{text_gen(i % 5)} {passage[i:]} {text_gen(9)}" for i in range(17)]
    cleaned = remove_duplicate_passages(corpus(spark, enumerate(texts)))
    removed_counts = dict(rows(cleaned, "doc_id", "n_removed"))
    assert all(removed_counts[doc_id] >= 100 for doc_id in range(1, len(texts)))


def test_insertion_changes_only_nearby_chunks():
    def get_chunks(text):
        boundaries = ChunkingConfig().cuts(
            np.frombuffer(text, np.uint8), np.array([0, len(text)])
        )
        return {text[start:end] for start, end in pairwise(boundaries)}

    text = TextGenerator()(2000).encode()
    assert len(get_chunks(text)) > 300
    assert len(get_chunks(text) - get_chunks(text[:500] + b"!" + text[500:])) <= 3


def test_removed_spans_match_sequential_reference(spark, folder, documents):
    cleaned = queries.duplicate_passages(spark, folder)
    assert_same_rows(
        cleaned.select("doc_id", "spans"), reference_chunk_dedup(documents)
    )


def test_keeps_first_occurrence_and_preserves_word_boundaries(spark):
    text_gen = TextGenerator()
    passages = [text_gen(51) for _ in range(20)]
    phrase = text_gen(10)
    texts = [
        f"{text_gen(i + 1)} {passages[i % 20]} {text_gen(30)} {phrase}"
        for i in range(100)
    ]
    cleaned = remove_duplicate_passages(corpus(spark, enumerate(texts)))
    for doc_id, text, clean_text in rows(cleaned, "doc_id", "text", "clean_text"):
        assert (
            (clean_text == text)
            == (passages[doc_id % 20] in clean_text)
            == (doc_id < 20)
        )
        assert set(clean_text.split()) <= set(text.split()) and clean_text.endswith(
            text[-250:]
        )


def test_handles_edge_case_rows(spark):
    text_gen = TextGenerator()
    passage = text_gen(80)
    cjk_text = "".join(map(chr, range(0x4E00, 0x4F00)))
    texts = [
        text_gen(50),
        f"{passage} {passage}",
        cjk_text * 2,
        "ü" * 300_000,
        text_gen(40_000),
    ]
    docs = corpora.with_edge_case_rows(texts)
    cleaned = remove_duplicate_passages(
        corpora.with_conflicting_columns(corpus(spark, docs), "spans")
    )
    results = rows(cleaned, "doc_id", "text", "clean_text")
    assert_same_rows([row[:2] for row in results], docs)
    length_ratios = {
        doc_id: len(clean_text) / len(text)
        for doc_id, text, clean_text in results
        if clean_text != text
    }
    assert length_ratios.keys() == {1, 2, 3, None}
    assert (
        0.5 <= length_ratios[1] < 0.65
        and 0.5 <= length_ratios[2] < 0.65
        and length_ratios[3] < 0.01
    )
    assert length_ratios[None] == 0
    corpora.assert_conflicting_columns_preserved(cleaned)
