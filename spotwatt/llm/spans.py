"""Merge byte spans and remove them from texts."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spotwatt.llm.batches import slice_batches_by_bytes

Span = tuple[int, int]
SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
RESULT_COLUMNS = ("n_bytes", "n_removed", "n_spans", "spans")


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[Span]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    merged_starts = [*starts[:1], *starts[gaps + 1]]
    merged_ends = [*ends[gaps], *ends[-1:]]
    return [(int(start), int(end)) for start, end in zip(merged_starts, merged_ends)]


def remove_spans(
    df: DataFrame, adjust_spans: Callable[[bytes, list[Span]], list[Span]] | None = None
) -> DataFrame:
    """Remove the byte spans given by the nullable ``starts`` and ``ends`` from each ``text``.

    Adds :data:`RESULT_COLUMNS` and the remaining bytes as ``kept``. If given, ``adjust_spans``
    receives a text and its merged spans and returns the final spans to remove.
    """

    def remove_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_bytes(batches):
            texts = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
            removed, cleaned_texts = [[]] * len(texts), list(texts)
            for i in np.flatnonzero(batch["starts"].is_valid()):
                starts, ends = (
                    batch[name][i].values.to_numpy() for name in ("starts", "ends")
                )
                spans = merge_spans(starts, ends)
                removed[i] = adjust_spans(texts[i], spans) if adjust_spans else spans
                bounds = [
                    0,
                    *(bound for span in removed[i] for bound in span),
                    len(texts[i]),
                ]
                cleaned_texts[i] = b"".join(
                    texts[i][a:b] for a, b in zip(bounds[::2], bounds[1::2])
                )
            results = {
                "n_bytes": [len(text) for text in texts],
                "n_removed": [
                    len(text) - len(cleaned)
                    for text, cleaned in zip(texts, cleaned_texts)
                ],
                "n_spans": [len(spans) for spans in removed],
                "spans": pa.array(removed, SPANS_TYPE),
                "kept": pa.array(cleaned_texts, pa.binary()),
            }
            yield pa.record_batch(
                {**{name: batch[name] for name in passthrough_schema.names}, **results}
            )

    passthrough_schema = df.drop("starts", "ends").schema
    counts_ddl = "n_bytes long, n_removed long, n_spans long"
    result_ddl = "spans array<struct<start: long, end: long>>, kept binary"
    return df.mapInArrow(
        remove_from_batches, f"{passthrough_schema.toDDL()}, {counts_ddl}, {result_ddl}"
    )
