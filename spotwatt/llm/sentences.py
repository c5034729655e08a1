"""Split texts into sentences and extract hashed features from each sentence."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spotwatt.llm import batches as arrays

STEM_BYTES = (4, 5, 6, 7)
IS_WORD_BYTE = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
IS_SENTENCE_END = np.isin(np.arange(256), list(b".!?\n"))
LOWER_CASE = np.array(
    [
        ord(low) if len((low := chr(code).lower()).encode()) == 2 else code
        for code in range(0x800)
    ]
)


class Sentences:
    """Sentence boundaries and feature occurrences for a batch of texts.

    ``offsets`` groups the sentences by ``text``; ``start`` and ``end`` are byte offsets within that
    text. ``feature`` and ``sentence`` are parallel arrays with one entry per occurrence. A feature
    is either the hash of a lowercased word or a prefix of that word, used as a stem.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, text_offsets = arrays.flatten_text_bytes(texts)
        data = _lower_case(data)
        in_word = IS_WORD_BYTE[data]
        dashes_and_quotes = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
        in_word[dashes_and_quotes[:, None] + np.arange(3)] = False
        starts, lengths = arrays.find_mask_runs(in_word, text_offsets)

        boundaries = np.sort(np.r_[np.flatnonzero(IS_SENTENCE_END[data]), text_offsets])
        first_words = arrays.run_offsets(np.searchsorted(boundaries, starts, "right"))
        start = starts[first_words[:-1]]
        end = (starts + lengths)[first_words[1:] - 1]
        self.offsets = np.searchsorted(start, text_offsets)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        self.start, self.end = (
            start - text_offsets[self.text],
            end - text_offsets[self.text],
        )

        sentence_ids = np.repeat(np.arange(len(start)), np.diff(first_words))
        word_hashes = arrays.hash_spans(data, starts, lengths)
        prefixes = arrays.sliding_uint64(data)[starts]
        stems = (prefixes[lengths >= n] & arrays.LOW_BYTE_MASKS[n] for n in STEM_BYTES)
        self.feature = np.concatenate([word_hashes, *stems]).view(np.int64)
        self.sentence = np.concatenate(
            [sentence_ids, *(sentence_ids[lengths >= n] for n in STEM_BYTES)]
        )

    def __len__(self) -> int:
        return len(self.start)

    def matches(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and ``features`` index of each match, sorted by sentence."""
        feature_idx = (
            pc.index_in(self.feature, pa.array(features)).fill_null(-1).to_numpy()
        )
        match_idx = np.flatnonzero(feature_idx >= 0)
        match_idx = match_idx[np.argsort(self.sentence[match_idx], kind="stable")]
        return self.sentence[match_idx], feature_idx[match_idx]


def _lower_case(data: np.ndarray) -> np.ndarray:
    """Lowercase 1- and 2-byte UTF-8 letters (e.g. Latin, Greek, Cyrillic), preserving offsets."""
    data = arrays.lower_ascii(data)
    lead_idx = np.flatnonzero((data[:-1] >> 5 == 0b110) & (data[1:] >> 6 == 0b10))
    lowered = LOWER_CASE[
        (data[lead_idx] & 0x1F).astype(np.int64) << 6 | data[lead_idx + 1] & 0x3F
    ]
    data[lead_idx], data[lead_idx + 1] = 0xC0 | lowered >> 6, 0x80 | lowered & 0x3F
    return data
