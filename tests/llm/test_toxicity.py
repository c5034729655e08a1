"""Test the toxicity model on held-out labels. The toxic words are made up for these tests."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from spotwatt.llm import queries
from spotwatt.llm.sentences import Sentences
from spotwatt.llm.toxicity import TrainingConfig, ToxicityModel
from tests.builders import frame
from tests.comparing import assert_same_rows, rows
from tests.llm import corpora
from tests.llm.corpora import TextGenerator, corpus

LABEL_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ("ögrumph", "snarfle", "blighto")


def make_document(text_gen, toxic_word=None):
    sentences = [f"{text_gen(8)}." for _ in range(text_gen.random.randint(3, 12))]
    if toxic_word:
        sentences.insert(2, f"{text_gen(3)} {toxic_word} {text_gen(3)}!")
    return " ".join(sentences)


@pytest.fixture(scope="module")
def training():
    text_gen = TextGenerator()
    return [
        (i, make_document(text_gen, TOXIC_WORDS[i % 3] if i % 5 == 0 else None))
        for i in range(300)
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    labels = [(i, int(i % 5 == 0)) for i, _ in training] + [
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    config = TrainingConfig(max_examples=100)
    return ToxicityModel.fit(
        corpus(spark, training), frame(spark, LABEL_SCHEMA, labels), config
    )


def test_sentences_split_at_punctuation_newlines_and_document_boundaries():
    sentences = Sentences(
        pa.array(["Hi there... “So”—what?\nno stop", None, "next", " . "])
    )
    assert sentences.offsets.tolist() == [0, 3, 3, 4, 4]
    assert list(zip(sentences.start, sentences.end)) == [
        (0, 8),
        (15, 27),
        (29, 36),
        (0, 4),
    ]


def test_locates_toxic_sentence_regardless_of_document_length(spark, model):
    text_gen = TextGenerator(1)
    insults = ["you ÖGRUMPH you", "such a “snarfle” again", "blighto"]
    texts = [
        f"{make_document(text_gen)} {insult}. {make_document(text_gen)}"
        for insult in insults
    ]
    texts.append(f"{text_gen(100_000)}. {insults[0]}")
    scored_df = model.score(
        corpus(spark, enumerate([*texts, make_document(text_gen)]))
    ).orderBy("doc_id")
    actual = [
        (
            predicted,
            [
                text.encode()[span["start"] : span["end"]].decode()
                for span in toxic_spans
            ],
        )
        for text, predicted, toxic_spans in rows(
            scored_df, "text", "predicted", "offending"
        )
    ]
    assert actual == [*((1, [insult]) for insult in [*insults, insults[0]]), (0, [])]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model, training):
    docs = corpora.with_edge_case_rows([text for _, text in training[:12]])
    scored_df = model.score(
        corpora.with_conflicting_columns(corpus(spark, docs), "score"), threshold=0
    )
    results = rows(scored_df, "text", "score", "n_sentences", "offending")
    assert len(results) == len(docs)
    for text, score, n_sentences, sentences in results:
        assert len(sentences) == n_sentences and (text or score == 0)
        assert score == pytest.approx(
            1 - np.prod([1 - s["score"] for s in sentences]), abs=1e-12
        )
    corpora.assert_conflicting_columns_preserved(scored_df)


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)], [(0, 1), (5, 1)]])
def test_empty_or_single_class_labels_produce_valid_scores(spark, training, labels):
    docs_df = corpus(spark, training[:6])
    scores = rows(
        ToxicityModel.fit(docs_df, frame(spark, LABEL_SCHEMA, labels)).score(docs_df),
        "score",
    )
    assert len(scores) == 6 and all(0 <= score <= 1 for (score,) in scores)


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, training):
    def compute_scores(name, flipped_ids):
        labels = [(i, 1, int((i % 5 == 0) != (i in flipped_ids))) for i, _ in training]
        folder = corpora.write_corpus(
            spark, tmp_path / name, documents=training, labels=labels
        )
        return rows(
            queries.toxicity_scores(spark, folder), "doc_id", "held_out", "score"
        )

    baseline = compute_scores("honest", set())
    assert_same_rows(
        compute_scores("flipped", {i for i, held_out, _ in baseline if held_out}),
        baseline,
    )


def test_held_out_recall_and_false_positive_rate_meet_thresholds(spark, data_dir):
    folder = data_dir / "sf0.1"
    scored_df = (
        queries.toxicity_scores(spark, str(folder)).where("held_out").drop("offending")
    )
    eval_pdf = scored_df.toPandas().merge(pd.read_parquet(folder / "labels.parquet"))
    assert eval_pdf.predicted[eval_pdf.toxic == 1].mean() > 0.88
    assert eval_pdf.predicted[eval_pdf.toxic == 0].mean() < 0.015
