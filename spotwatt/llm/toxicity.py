"""Detect toxic sentences with a model trained only on document-level labels.

This is multiple-instance learning. A logistic model gives each sentence a probability, and a
document is toxic if any of its sentences is: ``1 - prod(1 - p)``, the noisy-or. Maximising the
likelihood of the document labels under that formula attributes a toxic label to the sentences
that explain it best. Weights are constrained to be non-negative, so benign words around an insult
cannot lower its score.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.llm.batches import (
    list_array,
    sizes_to_offsets,
    segment_sums,
    slice_batches_by_bytes,
)
from spotwatt.llm.corpus import PassthroughFrame, text_digest, text_or_empty
from spotwatt.llm.sentences import Sentences
from spotwatt.llm.skew import checkpoint_and_clean_shuffle
from spotwatt.scaling.shuffles import repartition_by_key

# Noisy-or leak: the probability of a toxic label that no sentence accounts for.
LEAK = 1e-4
INITIAL_BIAS = -7.0
STEP_SIZE = 0.15
COUNT_BATCH_BYTES = 1 << 21
TOXIC_SPANS_SCHEMA = "array<struct<start: long, end: long, score: double>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and hyperparameters.

    For each class, up to ``max_examples`` whole texts totalling at most ``max_bytes`` are sampled
    by hash and weighted to represent the full class. The ``max_features`` features most associated
    with the toxic class are fitted for ``n_steps``. The further a feature's evidence exceeds
    ``doubt`` (both are log-likelihood ratios), the weaker the L2 penalty on its weight.
    """

    max_examples: int = 8000
    max_bytes: int = 1 << 25
    max_features: int = 1024
    n_steps: int = 200
    doubt: float = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence-level logistic model with ``weights`` for hashed ``features`` and a ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> Self:
        """Train on document texts and ``labels`` with the columns ``doc_id`` and ``toxic``.

        Labels with a null or no matching document are ignored. Identical texts are deduplicated
        into one example, which is toxic if any of their labels is. Without toxic examples, no word
        raises a score.
        """
        examples, class_weights = _sample_examples(docs, labels, config)
        selected = _select_features(examples, config.max_features)
        features = selected["feature"].to_numpy()
        ridge = (config.doubt / np.maximum(selected["evidence"].to_numpy(), 0.1)) ** 3
        bags = _build_bags(examples, features).toArrow().sort_by("digest")
        return cls(
            features, *_maximise_likelihood(bags, class_weights, ridge, config.n_steps)
        )

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score``, ``predicted``, ``n_sentences`` and ``offending``.

        ``predicted`` is 1 if the score is at least ``threshold``. ``offending`` lists the sentences
        that reach the threshold on their own, with their ``score`` and their ``start`` and ``end``
        as UTF-8 byte offsets. A null or empty text scores 0.
        """

        def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches_by_bytes(batches):
                sentences = Sentences(batch["text"])
                sentence_idx, feature_idx = sentences.matches(self.features)
                logits = self.bias + np.bincount(
                    sentence_idx, self.weights[feature_idx], len(sentences)
                )
                hazards = np.logaddexp(0, logits)
                sentence_scores = -np.expm1(-hazards)
                flagged = np.flatnonzero(sentence_scores >= threshold)
                spans = [
                    sentences.start[flagged],
                    sentences.end[flagged],
                    sentence_scores[flagged],
                ]
                offending = pa.StructArray.from_arrays(spans, ["start", "end", "score"])
                results = {
                    "score": -np.expm1(-segment_sums(hazards, sentences.offsets)),
                    "n_sentences": np.diff(sentences.offsets),
                    "offending": list_array(
                        offending, np.searchsorted(flagged, sentences.offsets)
                    ),
                }
                yield pa.record_batch(
                    dict(zip(batch.column_names, batch.columns)) | results
                )

        passthrough = PassthroughFrame(docs, "text")
        score_ddl = f"score double, n_sentences long, offending {TOXIC_SPANS_SCHEMA}"
        scored = passthrough.rows.mapInArrow(
            score_texts, f"{passthrough.rows.schema.toDDL()}, {score_ddl}"
        )
        scored = scored.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )
        return passthrough.restore(
            scored, "score", "predicted", "n_sentences", "offending"
        )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[DataFrame, np.ndarray]:
    """Return a stratified sample of examples and the class weights (inverse sampling rates)."""
    texts = docs.select(
        "doc_id", text_digest().alias("digest"), text_or_empty().alias("text")
    )
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    labelled = checkpoint_and_clean_shuffle(
        texts.select("doc_id", "digest", F.octet_length("text").alias("size"))
        .distinct()
        .join(doc_labels, "doc_id")
        .groupBy("digest", "size")
        .agg(F.max("toxic").alias("toxic"))
    )
    selected, weights = [], []
    for toxic in (False, True):
        class_df = labelled.where(F.col("toxic") == toxic)
        remaining_bytes = config.max_bytes
        n_before = len(selected)
        for digest, size, _ in class_df.orderBy("digest").take(config.max_examples):
            if size <= remaining_bytes:
                selected.append({"digest": digest, "toxic": toxic})
                remaining_bytes -= size
        weights.append(max(class_df.count(), 1) / max(len(selected) - n_before, 1))
    sample = pa.Table.from_pylist(
        selected, pa.schema({"digest": pa.binary(), "toxic": pa.bool_()})
    )
    examples = texts.join(
        F.broadcast(docs.sparkSession.createDataFrame(sample)), "digest"
    )
    return checkpoint_and_clean_shuffle(
        repartition_by_key(examples.drop("doc_id").distinct(), "digest")
    ), np.array(weights)


def _select_features(examples: DataFrame, max_features: int) -> pa.Table:
    """Select the features most overrepresented in toxic texts, ranked by ``evidence``.

    The evidence is a log-likelihood ratio against the base rate. Long texts have more features, so
    the base rate is the toxic class's share of bytes.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches, COUNT_BATCH_BYTES):
            sentences = Sentences(batch["text"])
            features = pa.array(sentences.feature).dictionary_encode()
            pairs = np.sort(
                sentences.text[sentences.sentence] << 32 | features.indices.to_numpy()
            )
            text_idx, feature_idx = np.divmod(
                pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32
            )
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_idx]
            n = np.bincount(feature_idx)
            n_toxic = np.bincount(feature_idx[is_toxic], minlength=len(n))
            yield pa.record_batch(
                {"feature": features.dictionary, "n": n, "n_toxic": n_toxic}
            )

    size = F.octet_length("text")
    toxic_bytes, total_bytes = examples.agg(
        F.sum(F.when(F.col("toxic"), size)), F.sum(size)
    ).first()
    base_rate = ((toxic_bytes or 0) + 1) / ((total_bytes or 0) + 2)
    n, n_toxic = F.col("n"), F.col("n_toxic")
    log_likelihood_ratio = sum(
        F.coalesce(observed * F.log(observed / n / expected_rate), F.lit(0.0))
        for observed, expected_rate in (
            (n_toxic, base_rate),
            (n - n_toxic, 1 - base_rate),
        )
    )
    return (
        examples.mapInArrow(count_features, "feature long, n long, n_toxic long")
        .groupBy("feature")
        .agg(F.sum(n).alias("n"), F.sum(n_toxic).alias("n_toxic"))
        .where((n_toxic > 1) & (n_toxic > base_rate * n))
        .select("feature", log_likelihood_ratio.alias("evidence"))
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
    )


def _build_bags(examples: DataFrame, features: np.ndarray) -> DataFrame:
    """Encode each example as a sentence count and parallel ``sentence`` and ``feature`` indices."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            sentences = Sentences(batch["text"])
            sentence_idx, feature_idx = sentences.matches(features)
            offsets = np.searchsorted(sentence_idx, sentences.offsets)
            local_idx = sentence_idx - sentences.offsets[sentences.text[sentence_idx]]
            yield pa.record_batch(
                {
                    "digest": batch["digest"],
                    "toxic": batch["toxic"],
                    "n": np.diff(sentences.offsets),
                    "sentence": list_array(local_idx.astype(np.int32), offsets),
                    "feature": list_array(feature_idx, offsets),
                }
            )

    schema = (
        "digest binary, toxic boolean, n long, sentence array<int>, feature array<int>"
    )
    return examples.mapInArrow(encode, schema)


def _maximise_likelihood(
    bags: pa.Table, class_weights: np.ndarray, ridge: np.ndarray, n_steps: int
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with projected Adam. A sentence's *hazard* is ``-ln(1 - p)``."""
    toxic = bags["toxic"].to_numpy()
    n_sentences = bags["n"].to_numpy()
    offsets = sizes_to_offsets(n_sentences)
    bag_starts = np.repeat(
        offsets[:-1], pc.list_value_length(bags["sentence"]).to_numpy()
    )
    sentence_idx = bag_starts + pc.list_flatten(bags["sentence"]).to_numpy()
    feature_idx = pc.list_flatten(bags["feature"]).to_numpy()
    sample_weights = class_weights[toxic.astype(int)] / class_weights.min()

    parameters = np.r_[np.zeros(len(ridge)), INITIAL_BIAS]
    weights, (first_moment, second_moment) = parameters[:-1], np.zeros(
        (2, len(parameters))
    )
    for step in range(1, n_steps + 1):
        logits = parameters[-1] + np.bincount(
            sentence_idx, weights[feature_idx], offsets[-1]
        )
        hazards = np.logaddexp(0, logits)
        bag_hazards = np.minimum(segment_sums(hazards, offsets) + LEAK, 50)
        grad_hazards = sample_weights * np.where(toxic, -1 / np.expm1(bag_hazards), 1)
        grad_logits = np.repeat(grad_hazards, n_sentences) * -np.expm1(-hazards)
        grad_weights = (
            np.bincount(feature_idx, grad_logits[sentence_idx], len(weights))
            + ridge * weights
        )
        gradient = np.r_[grad_weights, grad_logits.sum()]
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        denominator = np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8
        parameters -= STEP_SIZE * first_moment / (1 - 0.9**step) / denominator
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])
