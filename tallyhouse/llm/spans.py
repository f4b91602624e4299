"""Extract and remove word spans. Offsets are zero-based word indices and ``end`` is exclusive."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import (
    to_numpy_columns,
    to_list_array,
    merge_spans,
    offsets,
    split_by_size,
    expand_runs,
    to_struct_array,
)
from tallyhouse.llm.groups import join_by_document
from tallyhouse.llm.words import Words, split_into_blocks, make_text_udf

EXCERPT_BATCH_WORDS = 1 << 20

_CUT_RESULT_SCHEMA = (
    "text string, words long, spans array<struct<start: long, end: long>>"
)


def select_valid_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows where either is null."""
    return documents.select(F.col("doc_id").cast("long"), "text").dropna()


def merge_document_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans (``doc_id``, ``start``, ``end``) per document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def with_excerpts(
    spans: DataFrame, documents: DataFrame, part: Column | None = None
) -> DataFrame:
    """Add each span's (``doc_id``, ``start``, ``end``) word codes as a binary ``codes`` column.

    Spans are truncated at the end of the text. They are collected into one row per document so
    that each text is tokenised once. If a document may have too many spans for one row, pass
    ``part`` as an additional grouping key.
    """
    keys = ["doc_id"] if part is None else ["doc_id", part.alias("part")]
    grouped_spans = spans.groupBy(*keys).agg(
        F.collect_list(F.struct(*spans.columns)).alias("spans")
    )
    texts = (
        select_valid_texts(documents)
        .join(grouped_spans, "doc_id")
        .select("text", "spans")
    )
    return texts.mapInArrow(
        _extract_excerpts, StructType(list(spans.schema)).add("codes", "binary")
    )


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[block] for batch in batches for block in split_into_blocks(batch["text"])
    ):
        words = Words(rows["text"])
        spans, text_indices, starts, ends = _locate_spans(rows["spans"], words)
        starts, lengths = words.bounds[text_indices] + starts, ends - starts
        for chunk in split_by_size(lengths, EXCERPT_BATCH_WORDS):
            span_indices, word_offsets = expand_runs(lengths[chunk])
            byte_offsets = 4 * offsets(lengths[chunk]).astype(np.int32)
            arrays = (
                byte_offsets,
                words.codes[starts[chunk][span_indices] + word_offsets],
            )
            buffers = [None, *map(pa.py_buffer, arrays)]
            codes = pa.Array.from_buffers(pa.binary(), len(lengths[chunk]), buffers)
            yield spans[chunk].append_column("codes", codes)


def remove_spans(
    documents: DataFrame, spans: DataFrame, listed_as: str | None = None
) -> DataFrame:
    """Remove possibly overlapping spans (``doc_id``, ``start``, ``end``) from each document's text.

    Adds ``removed_words`` and the merged ``removed_spans``. If ``listed_as`` is set, also adds the
    unmerged input spans under that name. The remaining text keeps its spelling and whitespace.
    """
    # Without listed_as, reuse an output column name for the spans to avoid a name collision.
    spans_col = listed_as or "removed_words"
    extra_cols = [
        column for column in spans.columns if column not in ("doc_id", "start", "end")
    ]
    span_list = F.sort_array(
        F.collect_set(F.struct("start", "end", *extra_cols))
    ).alias(spans_col)
    joined = join_by_document(
        documents.drop(spans_col), spans.groupBy("doc_id").agg(span_list), "left"
    )
    # Pass null for texts without spans to avoid serialising them to Python.
    result = make_text_udf(_cut_spans, _CUT_RESULT_SCHEMA)(
        F.when(F.col(spans_col).isNotNull(), F.col("text")), spans_col
    )
    return joined.withColumns(
        {spans_col: F.coalesce(spans_col, F.array())}
        | {
            "text": F.coalesce(result["text"], "text"),
            "removed_words": result["words"],
            "removed_spans": result["spans"],
        }
    )


def _cut_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = Words(texts)
    _, text_indices, starts, ends = _locate_spans(spans, words)
    non_empty = starts < ends
    text_indices, starts, ends = merge_spans(
        text_indices[non_empty], starts[non_empty], ends[non_empty]
    )
    start_words = words.bounds[text_indices] + starts
    end_words = words.bounds[text_indices] + ends
    # Also remove the span's trailing whitespace, or its leading whitespace if it ends the text.
    has_next_word = ends < words.counts[text_indices]
    byte_starts = np.where(
        has_next_word | (starts == 0),
        words.starts[start_words],
        words.ends[start_words - 1],
    )
    byte_ends = np.where(
        has_next_word,
        words.starts[end_words - ~has_next_word],
        words.ends[end_words - 1],
    )
    buffers = {}
    for text_idx, start, end in zip(
        text_indices[::-1], byte_starts[::-1], byte_ends[::-1]
    ):
        if text_idx not in buffers:
            buffers[text_idx] = bytearray(words.texts[text_idx])
        del buffers[text_idx][
            start - words.text_starts[text_idx] : end - words.text_starts[text_idx]
        ]
    cleaned_texts = [
        buffers[row].decode() if row in buffers else None for row in range(len(texts))
    ]
    return to_struct_array(
        text=pa.array(cleaned_texts, pa.string()),
        words=np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64),
        spans=to_list_array(
            text_indices, to_struct_array(start=starts, end=ends), len(texts)
        ),
    )


def _locate_spans(spans: pa.ListArray, words: Words) -> tuple:
    """Return the flattened spans, their text indices, and starts and ends clipped to each text."""
    rows = pa.RecordBatch.from_struct_array(spans.flatten())
    text_indices, _ = expand_runs(spans.value_lengths().fill_null(0).to_numpy())
    starts, ends = np.minimum(
        to_numpy_columns(rows, "start", "end"), words.counts[text_indices]
    )
    return rows, text_indices, starts, ends
