"""Score texts with a hidden Markov language model that is trained on the corpus itself.

A text's tokens are its words and one end token. Each frequent token has a dedicated *symbol*. All
others are bucketed into shared symbols by *shape*, a hash of their first two bytes and last byte,
and split the symbol's probability according to their smoothed counts::

    P(word | state) = P(symbol | state) * (count + 1) / (tokens of symbol + words of symbol + 1)

The matrices thus have a fixed size and can be broadcast, while the vocabulary stays a table that
grows with the corpus. Words are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.llm import batches as arrays
from spotwatt.llm.corpus import PassthroughFrame, text_or_empty
from spotwatt.llm.hmm import Counts, HiddenMarkovModel, PackedSequences
from spotwatt.llm.skew import salted_join, checkpoint_and_clean_shuffle

END_TOKEN = 0
COUNT_BATCH_BYTES = 1 << 24
TRAIN_BATCH_BYTES = 1 << 22
SCORE_BATCH_BYTES = 1 << 23
SCORE_SCHEMA = "n_tokens long, n_shaped long, own_gain double, symbol_score double, rare array<long>"


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Up to ``n_own_symbols`` words with at least ``min_count`` occurrences get a dedicated symbol.
    Baum-Welch makes ``n_passes`` over all texts, split into sequences of at most ``run_tokens``. To
    converge in few passes, it is warm-started with ``n_warm_steps`` on a hash-based sample of at
    most ``warm_tokens``.
    """

    n_states: int = 12
    n_own_symbols: int = 1 << 16
    n_shapes: int = 1 << 10
    min_count: int = 8
    n_passes: int = 2
    run_tokens: int = 256
    n_warm_steps: int = 25
    warm_tokens: int = 200_000
    seed: int = 0


class Tokens:
    """A tokenized batch: each token's ``word`` hash and ``shape``, and the texts' ``offsets``."""

    def __init__(self, batch: pa.RecordBatch, n_shapes: int) -> None:
        parts = [
            self._of(part["text"], n_shapes)
            for part in arrays.slice_batches_by_bytes([batch])
        ]
        self.word, self.shape, lengths = map(np.concatenate, zip(*parts))
        self.offsets = arrays.sizes_to_offsets(lengths)

    @staticmethod
    def _of(
        texts: pa.Array, n_shapes: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = arrays.Words(texts)
        last_pos = words.starts + words.lengths - 1
        affix_bytes = np.zeros(len(last_pos), np.uint64)
        for pos in (words.starts, np.minimum(words.starts + 1, last_pos), last_pos):
            affix_bytes = affix_bytes << 8 | words.data[pos]
        shape = ((affix_bytes * arrays.GOLDEN_RATIO_64 >> 32) * n_shapes >> 32).astype(
            np.int32
        )
        ends = words.offsets[1:]
        hashes = np.insert(words.hashes.view(np.int64), ends, END_TOKEN)
        return hashes, np.insert(shape, ends, 0), np.diff(words.offsets) + 1


@dataclass(frozen=True)
class Alphabet:
    """The symbol table: shapes first, then the frequent words in ``own``. Counts are per symbol."""

    n_shapes: int
    own: np.ndarray
    n_tokens: np.ndarray
    n_words: np.ndarray

    def symbols(self, tokens: Tokens) -> np.ndarray:
        """Map each token to its symbol."""
        index = pc.index_in(tokens.word, pa.array(self.own)).fill_null(-1).to_numpy()
        return np.where(index < 0, tokens.shape, self.n_shapes + index)

    def weights(self) -> np.ndarray:
        """Return each symbol's token count, add-one smoothed over its words and an unknown word."""
        return self.n_tokens + self.n_words + 1


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` holds the ``count`` of every ``word`` seen in training."""

    vocabulary: DataFrame
    alphabet: Alphabet
    hmm: HiddenMarkovModel

    @classmethod
    def train(
        cls, docs: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageModel":
        """Train on all rows, including duplicates. With empty input, every word is unknown."""
        texts = docs.select(text_or_empty().cast("binary").alias("text"))
        vocabulary = checkpoint_and_clean_shuffle(_count_words(texts, config.n_shapes))
        alphabet = _build_alphabet(vocabulary, config)
        hmm = _warm_start(texts, alphabet, config)
        for _ in range(config.n_passes):
            counts = _expected_counts(texts, alphabet, hmm, config.run_tokens)
            hmm = HiddenMarkovModel.from_counts(
                counts, _emission_prior(alphabet, config)
            )
        return cls(vocabulary, alphabet, hmm)

    def score(self, docs: DataFrame) -> DataFrame:
        """Replace each ``text`` with ``score``, the exact log10 probability of all its tokens.

        Also adds ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, and
        ``base_score``, a baseline from a unigram model with add-one smoothing. A null or empty
        text is scored as just the end token.
        """
        passthrough = PassthroughFrame(docs, "text")
        df = self._score_symbols(passthrough.rows)
        df = checkpoint_and_clean_shuffle(
            df.withColumn("row", F.monotonically_increasing_id())
        )
        rare_words = df.select("row", F.explode("rare").alias("word"))
        occurrences = rare_words.groupBy("word").agg(F.count("*").alias("n_rows"))
        counts = occurrences.join(
            self.vocabulary.select("word", "count"), "word", "left"
        )
        rare_stats = (
            salted_join(rare_words, counts, ["word"], "row")
            .groupBy("row")
            .agg(
                F.count("count").alias("n_rare"),
                F.sum(F.log10(F.col("count") + 1)).alias("gain"),
            )
        )

        n_train_tokens = int(self.alphabet.n_tokens.sum())
        n_words = int(self.alphabet.n_words.sum())
        gain = F.coalesce("gain", F.lit(0.0))
        normaliser = F.col("n_tokens") * F.log10(F.lit(n_train_tokens + n_words + 1))
        score_cols = {
            "n_known": F.col("n_tokens")
            - F.col("n_shaped")
            + F.coalesce("n_rare", F.lit(0)),
            "train_tokens": F.lit(n_train_tokens).cast("long"),
            "base_score": F.col("own_gain") + gain - normaliser,
            "score": F.col("symbol_score") + gain,
        }
        scored = df.drop("rare").join(rare_stats, "row", "left").withColumns(score_cols)
        return passthrough.restore(scored, "n_tokens", *score_cols)

    def _score_symbols(self, df: DataFrame) -> DataFrame:
        """Compute symbol-level scores and list the ``rare`` words that need a vocabulary lookup."""
        broadcast_hmm = df.sparkSession.sparkContext.broadcast(tuple(self.hmm))
        alphabet = self.alphabet
        base_schema = df.drop("text").schema

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            hmm = HiddenMarkovModel(*broadcast_hmm.value)
            is_shape = np.arange(len(alphabet.n_tokens)) < alphabet.n_shapes
            own_gain = np.log10(alphabet.n_tokens + 1) * ~is_shape
            shape_cost = np.log10(alphabet.weights()) * is_shape
            for batch in arrays.slice_batches_by_bytes(batches, SCORE_BATCH_BYTES):
                tokens = Tokens(batch, alphabet.n_shapes)
                symbols = alphabet.symbols(tokens)
                offsets = tokens.offsets
                log_likelihoods = hmm.log10_likelihoods(
                    PackedSequences(symbols, offsets)
                )
                rare_indices = np.flatnonzero(symbols < alphabet.n_shapes)
                rare_offsets = np.searchsorted(rare_indices, offsets)
                results = {
                    "n_tokens": np.diff(offsets),
                    "n_shaped": np.diff(rare_offsets),
                    "own_gain": arrays.segment_sums(own_gain[symbols], offsets),
                    "symbol_score": log_likelihoods
                    - arrays.segment_sums(shape_cost[symbols], offsets),
                    "rare": arrays.list_array(tokens.word[rare_indices], rare_offsets),
                }
                yield pa.record_batch(
                    {**{name: batch[name] for name in base_schema.names}, **results}
                )

        return df.mapInArrow(
            score_batches, ", ".join(filter(None, [base_schema.toDDL(), SCORE_SCHEMA]))
        )


def _count_words(texts: DataFrame, n_shapes: int) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches_by_bytes(batches, COUNT_BATCH_BYTES):
            tokens = Tokens(batch, n_shapes)
            words = pa.array(tokens.word).dictionary_encode()
            index = words.indices.to_numpy()
            shape = np.empty(len(words.dictionary), np.int32)
            shape[index] = tokens.shape
            counts = np.bincount(index)
            yield pa.record_batch(
                {"word": words.dictionary, "shape": shape, "n": counts}
            )

    partial_counts = texts.mapInArrow(count_per_batch, "word long, shape int, n long")
    return partial_counts.groupBy("word", "shape").agg(F.sum("n").alias("count"))


def _build_alphabet(vocabulary: DataFrame, config: TrainingConfig) -> Alphabet:
    frequent = vocabulary.where(F.col("count") >= config.min_count)
    top_words = (
        frequent.orderBy(F.desc("count"), "word").limit(config.n_own_symbols).toArrow()
    )
    top_shapes = top_words["shape"].to_numpy()
    top_counts = top_words["count"].to_numpy()
    n_tokens, n_words = np.zeros((2, config.n_shapes), np.int64)
    for shape, *totals in (
        vocabulary.groupBy("shape").agg(F.sum("count"), F.count("*")).collect()
    ):
        n_tokens[shape], n_words[shape] = totals
    np.subtract.at(n_tokens, top_shapes, top_counts)
    np.subtract.at(n_words, top_shapes, 1)
    n_tokens = np.r_[n_tokens, top_counts]
    n_words = np.r_[n_words, np.ones_like(top_counts)]
    return Alphabet(config.n_shapes, top_words["word"].to_numpy(), n_tokens, n_words)


def _emission_prior(alphabet: Alphabet, config: TrainingConfig) -> np.ndarray:
    """Return unigram-weighted pseudo-counts that average four per symbol, summed over states."""
    weights = alphabet.weights()
    return weights / weights.mean() * 4 / config.n_states


def _encode_sequences(
    batch: pa.RecordBatch, alphabet: Alphabet, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's symbols and offsets splitting it into sequences of up to ``max_length``."""
    tokens = Tokens(batch, alphabet.n_shapes)
    return alphabet.symbols(tokens), arrays.subdivide_offsets(
        tokens.offsets, max_length
    )


def _warm_start(
    texts: DataFrame, alphabet: Alphabet, config: TrainingConfig
) -> HiddenMarkovModel:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches_by_bytes(batches):
            symbols, offsets = _encode_sequences(batch, alphabet, config.run_tokens)
            yield pa.record_batch({"run": arrays.list_array(symbols, offsets)})

    sample_modulus = max(int(alphabet.n_tokens.sum()) // (4 * config.warm_tokens), 1)
    sequences = (
        texts.where(F.pmod(F.xxhash64("text"), F.lit(sample_modulus)) == 0)
        .mapInArrow(encode_batches, "run array<int>")
        .distinct()
        .orderBy(F.xxhash64("run"))
        .limit(config.warm_tokens // config.run_tokens)
        .toArrow()["run"]
    )
    lengths = pc.list_value_length(sequences).to_numpy()
    sample = PackedSequences(
        pc.list_flatten(sequences).to_numpy(), arrays.sizes_to_offsets(lengths)
    )
    prior = _emission_prior(alphabet, config)
    hmm = HiddenMarkovModel.near(prior, config.n_states, config.seed)
    for _ in range(config.n_warm_steps):
        hmm = HiddenMarkovModel.from_counts(hmm.expected_counts(sample), prior)
    return hmm


def _expected_counts(
    texts: DataFrame, alphabet: Alphabet, hmm: HiddenMarkovModel, max_length: int
) -> Counts:
    """Run the E-step: accumulate expected counts per partition, then sum them in a shuffle."""
    broadcast_hmm = texts.sparkSession.sparkContext.broadcast(tuple(hmm))
    state_cols = [f"state_{i}" for i in range(len(hmm.initial))]
    counts_shape = (1 + len(state_cols) + len(hmm.emission), len(state_cols))

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        model = HiddenMarkovModel(*broadcast_hmm.value)
        counts = np.zeros(counts_shape)
        for batch in arrays.slice_batches_by_bytes(batches, TRAIN_BATCH_BYTES):
            counts += model.expected_counts(
                PackedSequences(*_encode_sequences(batch, alphabet, max_length))
            )
        seen_events = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [seen_events, *counts[seen_events].T], ["event", *state_cols]
        )

    schema = ", ".join(["event long", *(f"{state} double" for state in state_cols)])
    sums = (
        texts.mapInArrow(accumulate_counts, schema)
        .groupBy("event")
        .sum(*state_cols)
        .toArrow()
    )
    broadcast_hmm.destroy()
    events, *state_counts = (column.to_numpy() for column in sums.columns)
    total = np.zeros(counts_shape)
    total[events] = np.transpose(state_counts)
    return total
