"""Test the HMM against brute-force path enumeration and the scores against reference counts."""

import math
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from spotwatt.llm import queries
from spotwatt.llm.batches import sizes_to_offsets
from spotwatt.llm.hmm import HiddenMarkovModel, PackedSequences
from spotwatt.llm.lm_scoring import LanguageModel, Tokens, TrainingConfig
from tests.comparing import assert_same_rows, rows
from tests.llm import corpora
from tests.llm.corpora import TextGenerator, corpus, split_words

SEQUENCES = [[0, 1, 2, 1], [3], [2, 2, 0, 3, 1], [1, 0]]
SMALL_TRAINING_CONFIG = TrainingConfig(
    n_states=4, n_own_symbols=30, n_shapes=8, min_count=2, n_warm_steps=40
)


def make_sequence_batch(sequences):
    return PackedSequences(
        np.concatenate(sequences), sizes_to_offsets(list(map(len, sequences)))
    )


def enumerate_state_paths(hmm, sequence):
    for path in product(range(len(hmm.initial)), repeat=len(sequence)):
        transition_prob = math.prod(hmm.transition[pair] for pair in pairwise(path))
        yield path, hmm.initial[path[0]] * transition_prob * hmm.emission[
            sequence, path
        ].prod()


def tokens(text):
    return [*split_words(text, lower=True), None]


def reference_scores(train_texts, texts):
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total()
    for doc_tokens in map(tokens, texts):
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        yield len(doc_tokens), sum(
            token in counts for token in doc_tokens
        ), total, base_score


@pytest.fixture
def hmm():
    return HiddenMarkovModel.near(np.ones(4), 3, seed=1)


def test_forward_likelihood_is_the_sum_over_all_paths(hmm):
    expected = [
        math.log10(sum(p for _, p in enumerate_state_paths(hmm, sequence)))
        for sequence in SEQUENCES
    ]
    assert hmm.log10_likelihoods(make_sequence_batch(SEQUENCES)) == pytest.approx(
        expected, rel=1e-12
    )


def test_expected_counts_are_averages_over_all_paths(hmm):
    expected = np.zeros((1 + 3 + 4, 3))
    for sequence in SEQUENCES:
        total = sum(p for _, p in enumerate_state_paths(hmm, sequence))
        for path, p in enumerate_state_paths(hmm, sequence):
            events = [
                0,
                *(1 + state for state in path[:-1]),
                *(4 + symbol for symbol in sequence),
            ]
            np.add.at(expected, (events, path + path), p / total)
    assert hmm.expected_counts(make_sequence_batch(SEQUENCES)) == pytest.approx(
        expected, abs=1e-5
    )


def test_training_learns_word_order_regardless_of_partitioning(spark):
    text_gen = TextGenerator()
    word_classes = [text_gen.words(5) for _ in range(3)]
    texts = [
        " ".join(text_gen.random.choice(words) for words in word_classes * 20)
        for _ in range(61)
    ]
    docs_df = corpus(spark, enumerate(texts[1:]))
    model = LanguageModel.train(docs_df, SMALL_TRAINING_CONFIG)
    eval_df = corpus(spark, enumerate([texts[0], " ".join(texts[0].split()[::-1])]))
    ordered_scores, reversed_scores = rows(
        model.score(eval_df).orderBy("doc_id"), "score", "base_score"
    )
    assert (
        ordered_scores[0] > ordered_scores[1] + 15
        and reversed_scores[0] < reversed_scores[1] - 15
    )
    repartitioned_model = LanguageModel.train(
        docs_df.repartition(7), SMALL_TRAINING_CONFIG
    )
    assert repartitioned_model.hmm.transition == pytest.approx(
        model.hmm.transition, abs=1e-4
    )


def test_edge_case_scores_match_reference(spark):
    text_gen = TextGenerator()
    docs = corpora.with_edge_case_rows(
        [text_gen(300), text_gen(200).upper(), text_gen(30_000), text_gen(5)]
    )
    train_docs = docs[:2] + docs[4:]
    model = LanguageModel.train(corpus(spark, train_docs), SMALL_TRAINING_CONFIG)
    counts = dict(rows(model.vocabulary, "word", "count"))
    alphabet = model.alphabet

    def reference_forward_score(text):
        doc_tokens = Tokens(
            pa.record_batch({"text": pa.array([text], pa.string())}),
            SMALL_TRAINING_CONFIG.n_shapes,
        )
        state_probs, score = model.hmm.initial, 0.0
        for word, symbol in zip(doc_tokens.word.tolist(), alphabet.symbols(doc_tokens)):
            word_prob = (counts.get(word, 0) + 1) / alphabet.weights()[symbol]
            state_probs = (
                state_probs
                * model.hmm.emission[symbol]
                * (word_prob if symbol < SMALL_TRAINING_CONFIG.n_shapes else 1)
            )
            score += math.log10(state_probs.sum())
            state_probs = state_probs / state_probs.sum() @ model.hmm.transition
        return score

    scored_df = model.score(
        corpora.with_conflicting_columns(corpus(spark, docs), "score")
    )
    expected_stats = reference_scores(
        [text for _, text in train_docs], [text for _, text in docs]
    )
    assert_same_rows(
        scored_df.select(
            "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
        ),
        [
            (doc_id, *stats, reference_forward_score(text))
            for (doc_id, text), stats in zip(docs, expected_stats)
        ],
    )
    corpora.assert_conflicting_columns_preserved(scored_df)


def test_empty_training_set_gives_finite_score_and_no_known_tokens(spark):
    model = LanguageModel.train(corpus(spark, []), SMALL_TRAINING_CONFIG)
    [(n_known, score)] = rows(
        model.score(corpus(spark, [(1, "a b")])), "n_known", "score"
    )
    assert n_known == 0 and -math.inf < score < 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, folder, documents
):
    scored = queries.language_model_scores(spark, folder).toArrow()
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in documents]
    ids, texts = zip(*documents)
    expected_stats = reference_scores(
        [text for text, is_held_out in zip(texts, held_out) if not is_held_out], texts
    )
    expected = [
        (doc_id, is_held_out, *stats)
        for doc_id, is_held_out, stats in zip(ids, held_out, expected_stats)
    ]
    assert_same_rows(rows(scored.drop_columns("score")), expected)
    eval_pdf = scored.to_pandas().query("held_out")
    assert (eval_pdf.score - eval_pdf.base_score).sum() / eval_pdf.n_tokens.sum() > 0.2
