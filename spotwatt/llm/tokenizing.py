"""Tokenize texts with a word-level cache, so each distinct word is tokenized only once."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spotwatt.llm.batches import list_array

IDS = pa.list_(pa.uint32())
REMEMBERED_WORDS = 1_500_000
REMEMBERED_BYTES = 1 << 25
WORDS_PER_CALL = 500


class WordCachingTokenizer:
    """Produces the same token ids as a ``tokenizers`` definition, without adding special tokens.

    If the tokenizer has an end-of-word suffix and is insensitive to whitespace and case, token ids
    are cached per word and concatenated for each text. Any other tokenizer falls back to encoding
    whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._by_word = bool(suffix) and self._ids("Ab,\t\n\v\f\rCd.") == self._ids(
            " ab , cd . "
        )
        if self._by_word:
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[list(vocabulary.values())] = [
                t.endswith(suffix) for t in vocabulary
            ]
            self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. ``texts`` must not contain nulls."""
        if not self._by_word:
            return self._encode_each(texts)
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        parts = pa.concat_arrays(
            _split_trailing_punctuation(words.dictionary)
        ).dictionary_encode()
        pair_indices = parts.indices.to_numpy().reshape(2, -1).T.ravel()
        part_ids = self._look_up(parts.dictionary.cast(pa.string())).take(pair_indices)
        ids = list_array(part_ids.values, part_ids.offsets.to_numpy()[::2]).take(
            words.indices
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(word_lists.offsets), ids.values
        )

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), pa.array([], IDS)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > REMEMBERED_WORDS or self._words.nbytes > REMEMBERED_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        for mask, encode in (
            (is_alpha, self._encode_together),
            (~is_alpha, self._encode_each),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            chunks = (
                new_words.slice(i, WORDS_PER_CALL)
                for i in range(0, len(new_words), WORDS_PER_CALL)
            )
            self._words = pa.concat_arrays([self._words, new_words])
            self._word_ids = pa.concat_arrays([self._word_ids, *map(encode, chunks)])
        return self._word_ids.take(cache_indices)

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        """Encode all words in one call and split the ids at end-of-word tokens.

        This costs a third as much as one call per word.
        """
        text = pc.binary_join(list_array(words, np.array([0, len(words)])), " ")[
            0
        ].as_py()
        ids = np.array(self._ids(text), np.uint32)
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        if len(end_offsets) != len(words):
            return self._encode_each(words)
        return list_array(ids, np.r_[0, end_offsets])

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(map(self._ids, texts.to_pylist()), IDS)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split "Word," into "word" and ",". Non-alphabetic words stay whole, with an empty suffix."""
    head = pc.utf8_slice_codeunits(words, 0, -1)
    last = pc.utf8_slice_codeunits(words, -1)
    has_punct = pc.and_(
        pc.utf8_is_alpha(head), pc.is_in(last, pa.array([".", ","], words.type))
    )
    stems = pc.if_else(has_punct, head, words)
    lowercased = pc.if_else(pc.utf8_is_alpha(stems), pc.ascii_lower(stems), stems)
    return [lowercased, pc.if_else(has_punct, last, pa.scalar("", words.type))]
