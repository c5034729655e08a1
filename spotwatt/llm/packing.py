"""Pack documents into training sequences, splitting only those that are longer than a sequence.

Executors tokenize documents and split them into pieces. The bin-packing plan needs only the
histogram of piece lengths (see :mod:`spotwatt.llm.bin_plan`), so it is global and its cost is
independent of corpus size. Each piece is then placed by its rank among pieces of the same length.
"""

import math
import os
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spotwatt.llm.batches import concat_ranges, slice_batches_by_bytes
from spotwatt.llm.bin_plan import BinGroup, plan_bins
from spotwatt.llm.corpus import PassthroughFrame, text_or_empty
from spotwatt.llm.skew import salted_row_number, checkpoint_and_clean_shuffle
from spotwatt.llm.tokenizing import WordCachingTokenizer
from spotwatt.scaling.shuffles import estimate_size_bytes

CAPACITY = 4096
END_ID = 1
DEFAULT_TOKENIZER = "word_bpe_49k.json"
ENCODE_BATCH_BYTES = 1 << 22
# Target input size per task. Smaller tasks spend most of their time on tokenizer cache misses.
TASK_BYTES = 1 << 27
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
SLOT_NUMERIC_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)
SLOT = pa.schema(
    {**dict.fromkeys(SLOT_NUMERIC_COLUMNS, pa.int64()), "fixed": pa.bool_()}
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it every ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` and ``length`` in tokens, and
    its ``ids`` as little-endian uint32. A null or empty text yields one piece with only the end id.
    Rows are not deduplicated. The tokenizer is loaded from ``$TOKENIZER_DIR`` by default and
    broadcast, so executors need no local copy.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    sc = docs.sparkSession.sparkContext
    broadcast_tokenizer = sc.broadcast(path.read_text(encoding="utf-8"))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = None
        for batch in slice_batches_by_bytes(batches, ENCODE_BATCH_BYTES):
            tokenizer = tokenizer or WordCachingTokenizer(broadcast_tokenizer.value)
            yield _build_piece_batch(
                batch["doc_id"], tokenizer.encode(batch["text"]), capacity, end_id
            )
            pa.default_memory_pool().release_unused()

    n_partitions = max(
        math.ceil(estimate_size_bytes(docs) / TASK_BYTES), sc.defaultParallelism
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.coalesce(min(n_partitions, 2**31 - 1)).mapInArrow(
        tokenize_batches, PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    ``fixed`` indicates whether the sequence was fixed by dominance rather than by best fit. Pieces
    of equal length are ranked by a hash of ``doc_id`` and ``piece``, so the result does not depend
    on the partitioning. Duplicate pieces each get their own position.
    """
    passthrough = PassthroughFrame(pieces, "doc_id", "piece", "length")
    df = checkpoint_and_clean_shuffle(passthrough.rows)
    histogram = dict(df.groupBy("length").count().collect())
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_bins(histogram, capacity))
    )

    rank_in_slot = F.col("rank") - F.col("first_rank")
    packed = (
        salted_row_number(df, "length", ["doc_id", "piece"], "rank")
        .join(F.broadcast(slots), "length")
        .where((rank_in_slot >= 0) & (F.col("rank") < F.col("end_rank")))
        .withColumn(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) div copies")
        )
        .withColumn(
            "offset",
            F.col("first_offset") + rank_in_slot % F.col("copies") * F.col("length"),
        )
    )
    return passthrough.restore(packed, "sequence_id", "offset", "fixed")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's ``doc_ids``, ``lengths`` and concatenated ``ids``, in offset order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select("sequence_id", "parts.doc_id", "parts.length", ids)
        .toDF("sequence_id", "doc_ids", "lengths", "ids")
    )


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy().astype(np.int64)
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    offsets += np.arange(len(offsets))
    n_pieces = -(-np.diff(offsets) // capacity)
    doc_idx = np.repeat(np.arange(len(doc_ids)), n_pieces)
    piece_idx = concat_ranges(n_pieces)
    piece_offsets = np.r_[offsets[doc_idx] + piece_idx * capacity, len(ids)]
    buffers = [None, pa.py_buffer(piece_offsets * ids.itemsize), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * capacity,
            "length": np.diff(piece_offsets),
            "ids": pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
                pa.binary()
            ),
        }
    )


def _build_slot_table(plan: list[BinGroup]) -> pa.Table:
    """Map each length's rank ranges to positions. Like the plan, the size is bounded by capacity."""
    slots = []
    n_assigned = Counter()
    first_sequence = 0
    for group in plan:
        offset = 0
        for length, copies in group.content:
            rank_range = n_assigned[length], n_assigned[length] + group.n * copies
            slots.append(
                (length, *rank_range, copies, first_sequence, offset, group.fixed)
            )
            n_assigned[length] = rank_range[1]
            offset += length * copies
        first_sequence += group.n
    return pa.Table.from_pylist([dict(zip(SLOT.names, slot)) for slot in slots], SLOT)
