"""Removal of byte ranges from documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct, when

from tunetally.llm.arrays import parent_indices, segment_sums
from tunetally.llm.tasks import add_columns
from tunetally.llm.texts import flatten_utf8, to_list_array

SPANS_SCHEMA = "doc_id long, start int, end int"

_REMOVAL_SCHEMA = "removed_spans array<struct<start: int, end: int>>, n_removed long, kept_bytes binary, kept_text string"


def remove_spans(docs: DataFrame, spans: DataFrame, min_bytes: int = 1) -> DataFrame:
    """Remove ``spans`` from each document. Spans are half-open UTF-8 byte ranges and may overlap.

    Overlapping or adjacent spans are merged, and merged spans shorter than ``min_bytes`` are not removed. Adds the
    sorted ``removed_spans``, their total size ``n_removed``, the remaining ``kept_bytes``, and ``kept_text``,
    which also drops any character split by a span boundary. A null text has no bytes and stays null.
    Rows that share a ``doc_id`` get the same spans, clipped to the length of each text.
    """

    def remove_from_batch(texts: pa.Array, span_lists: pa.ListArray):
        data, offsets = flatten_utf8(texts)
        starts, ends, span_offsets = _merge_spans(
            span_lists, np.diff(offsets), min_bytes
        )
        kept_chunks = []
        for row in range(len(texts)):
            text, row_spans = data[offsets[row] : offsets[row + 1]].tobytes(), slice(
                span_offsets[row], span_offsets[row + 1]
            )
            kept_chunks.append(
                [
                    text[start:end]
                    for start, end in zip(
                        [0, *ends[row_spans]], [*starts[row_spans], len(text)]
                    )
                ]
            )
        return (
            to_list_array(
                pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                span_offsets,
            ),
            segment_sums(ends - starts, span_offsets),
            [b"".join(chunks) for chunks in kept_chunks],
            [
                "".join(chunk.decode(errors="ignore") for chunk in chunks)
                for chunks in kept_chunks
            ],
        )

    # Each list is bounded by its document's length. Spans come from many partitions, so skip map-side aggregation.
    spans_by_doc = (
        spans.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "end")))
    )
    joined = docs.drop("removed_spans").join(
        spans_by_doc.toDF("doc_id", "removed_spans"), "doc_id", "left"
    )
    result = add_columns(
        joined,
        remove_from_batch,
        _REMOVAL_SCHEMA,
        col("text").cast("binary"),
        col("removed_spans"),
    )
    return result.withColumn(
        "kept_text", when(col("text").isNotNull(), col("kept_text"))
    )


def _merge_spans(
    span_lists: pa.ListArray, text_lengths: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Merge each row's overlapping or adjacent spans. Return their starts, ends and per-row offsets."""
    rows = parent_indices(span_lists.value_lengths().fill_null(0).to_numpy())
    starts, ends = (
        np.sort(
            rows << 32
            | np.minimum(
                span_lists.flatten().field(name).to_numpy(), text_lengths[rows]
            )
        )
        for name in ("start", "end")
    )
    is_gap = starts[1:] > ends[:-1]
    starts = np.append(starts[:1], starts[1:][is_gap])
    ends = np.append(ends[:-1][is_gap], ends[-1:])
    is_long_enough = ends - starts >= min_bytes
    starts = starts[is_long_enough]
    ends = ends[is_long_enough]
    return (
        starts & 0xFFFFFFFF,
        ends & 0xFFFFFFFF,
        np.searchsorted(starts >> 32, np.arange(len(text_lengths) + 1)),
    )
