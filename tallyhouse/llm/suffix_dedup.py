"""Exact substring deduplication with a sparse suffix array.

1. Select a content-defined minimiser in every window of ``min_words`` words. Keep only suffixes
   that start at a minimiser, about one in twenty. Identical windows select the same suffix.
2. Drop suffixes whose prefix (``head``) is unique in the corpus, as they cannot match. For the
   rest, fetch the surrounding words covered by their windows.
3. Sort the suffixes and compare adjacent ones to find how far each match extends to the right.
   Sort the reversed preceding words to extend matches to the left. A window is a duplicate if
   an earlier suffix matches far enough in both directions.

A prefix that is too frequent for one task is salted into several parts, sorted separately. Each
part emits only its own first occurrence of each window, and the earliest of those is kept.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    changes,
    to_numpy_columns,
    to_list_array,
    merge_spans,
    mix64,
    offsets,
    expand_runs,
    to_struct_array,
    rebatch_by_group,
)
from tallyhouse.llm.groups import with_group_aggregates
from tallyhouse.llm.spans import (
    select_valid_texts,
    merge_document_spans,
    with_excerpts,
    remove_spans,
)
from tallyhouse.llm.words import Words, split_into_blocks, span_hashes
from tallyhouse.sources.scratch import materialize

PREFIX_WORDS = 8
PART_SUFFIXES = 500

_SPANS_SCHEMA = "doc_id long, start long, end long"
_SUFFIXES_SCHEMA = f"{_SPANS_SCHEMA}, at long, head long"
_COMPARISON_SCHEMA = f"{_SPANS_SCHEMA}, bucket long, firsts array<struct<window: long, doc_id: long, start: long>>"


def remove_repeats(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position, and the first is kept. Words are split
    on ASCII whitespace and compared by 32-bit hash, without normalisation. Updates ``text`` and
    adds ``removed_words`` and ``removed_spans``.

    Null, empty and short texts are left unchanged, as are rows with a null id. Identical rows with
    the same id do not count as duplicates of each other: the same spans are removed from each.
    """
    return remove_spans(documents, find_repeated_spans(documents, min_words))


def find_repeated_spans(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Return the spans (``doc_id``, ``start``, ``end``) that ``remove_repeats`` removes."""
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = select_valid_texts(documents)
    suffixes = materialize(
        texts.mapInArrow(
            partial(_select_minimiser_suffixes, window=min_words), _SUFFIXES_SCHEMA
        )
    )
    with_prefix = suffixes.filter(F.col("head").isNotNull())
    candidates = with_group_aggregates(
        with_prefix, "head", {"peers": F.count("*")}
    ).filter(F.col("peers") > 1)
    salt = F.pmod(F.xxhash64("doc_id", "at"), F.ceil(F.col("peers") / PART_SUFFIXES))
    comparisons = materialize(
        with_excerpts(candidates, documents)
        .withColumn("part", salt)
        .repartition("head", "part")
        .sortWithinPartitions("head", "part")
        .mapInArrow(partial(_compare_suffixes, window=min_words), _COMPARISON_SCHEMA)
    )
    cross_part_spans = (
        comparisons.filter(F.col("bucket").isNotNull())
        .select("bucket", "firsts")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_find_later_duplicates, window=min_words), _SPANS_SCHEMA)
    )
    within_part_spans = comparisons.filter(F.col("bucket").isNull()).select(
        *cross_part_spans.columns
    )
    within_text_spans = suffixes.filter(F.col("head").isNull()).select(
        *cross_part_spans.columns
    )
    return merge_document_spans(
        within_text_spans.union(within_part_spans).union(cross_part_spans)
    )


def _select_minimiser_suffixes(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the suffix at each minimiser (``at``) and the span of the windows that selected it.

    Highly repetitive text would produce a suffix at every word. To avoid this, a span already seen
    in the same text is emitted directly as a duplicate, with a null ``head``.
    """
    prefix_size = min(PREFIX_WORDS, window)
    for rows in (
        batch[block] for batch in batches for block in split_into_blocks(batch["text"])
    ):
        words = Words(rows["text"])
        ids = rows["doc_id"].to_numpy()
        prefix_hashes = words.gram_hashes(prefix_size)
        positions = np.array(words.minimisers(prefix_hashes, prefix_size, window))
        prefix_hashes = prefix_hashes[positions[0]].view(np.int64)
        text_indices = words.owners[positions[0]]
        span_keys = span_hashes(words.hashes, *positions[1:]) + text_indices.view(
            np.uint64
        )
        is_first = np.zeros(len(text_indices), bool)
        is_first[np.unique(span_keys, return_index=True)[1]] = True
        at, start, end = positions - words.bounds[text_indices]
        columns = {
            "doc_id": ids[text_indices],
            "start": start,
            "end": end,
            "at": at,
            "head": prefix_hashes,
        }
        yield pa.record_batch(columns).filter(is_first)
        duplicate_spans = merge_spans(
            ids[text_indices[~is_first]], start[~is_first], end[~is_first]
        )
        nulls = pa.nulls(len(duplicate_spans[0]), pa.int64())
        yield pa.record_batch([*duplicate_spans, nulls, nulls], names=list(columns))


def _compare_suffixes(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each part's duplicate spans, plus its remaining windows if the prefix has other parts.

    The remaining windows are hashed into as many buckets as the prefix has parts, and packed into
    one row per bucket for the shuffle.
    """
    for batch in rebatch_by_group(batches, ("head", "part")):
        ids, at, start, prefix_hashes, prefix_counts = to_numpy_columns(
            batch, "doc_id", "at", "start", "head", "peers"
        )
        excerpts = batch["codes"].to_pylist()
        codes = np.frombuffer(b"".join([*excerpts, bytes(4)]), np.uint32)
        bounds = offsets([len(excerpt) // 4 for excerpt in excerpts])
        suffix_indices, window_offsets, is_duplicate = _flag_duplicate_windows(
            codes, bounds, ids, at, at - start, window
        )
        ids = ids[suffix_indices]
        starts = start[suffix_indices] + window_offsets
        spans = merge_spans(
            ids[is_duplicate], starts[is_duplicate], starts[is_duplicate] + window
        )

        num_parts = -(-prefix_counts[suffix_indices] // PART_SUFFIXES)
        unresolved = ~is_duplicate & (num_parts > 1)
        code_starts = (bounds[suffix_indices] + window_offsets)[unresolved]
        hashes = mix64(span_hashes(codes, code_starts, code_starts + window)).view(
            np.int64
        )
        bucket_keys = (
            prefix_hashes[suffix_indices[unresolved]] + hashes % num_parts[unresolved]
        )
        buckets, bucket_indices = np.unique(bucket_keys, return_inverse=True)
        order = np.argsort(bucket_indices)
        first_occurrences = to_struct_array(
            window=hashes, doc_id=ids[unresolved], start=starts[unresolved]
        ).take(order)
        tables = [
            pa.table(list(spans), ["doc_id", "start", "end"]),
            pa.table(
                {
                    "bucket": buckets,
                    "firsts": to_list_array(
                        bucket_indices[order], first_occurrences, len(buckets)
                    ),
                }
            ),
        ]
        yield from pa.concat_tables(tables, promote_options="default").to_batches()


def _flag_duplicate_windows(
    codes: np.ndarray,
    bounds: np.ndarray,
    ids: np.ndarray,
    at: np.ndarray,
    suffix_offsets: np.ndarray,
    size: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's suffix index, excerpt offset, and whether it duplicates an earlier one.

    Each excerpt lies between consecutive ``bounds``; its suffix starts ``suffix_offsets`` words in.
    """
    lengths = np.diff(bounds)
    suffix_starts = bounds[:-1] + suffix_offsets
    right_classes = _match_classes(
        codes, suffix_starts, 1, lengths - suffix_offsets, size
    )
    left_classes = _match_classes(codes, suffix_starts - 1, -1, suffix_offsets, size)
    # List windows in corpus order, so the first of each equivalence class is the one to keep.
    corpus_order = np.lexsort((at, ids))
    suffix_indices, window_offsets = expand_runs(
        np.maximum(lengths - size + 1, 0)[corpus_order]
    )
    suffix_indices = corpus_order[suffix_indices]
    left_lengths = suffix_offsets[suffix_indices] - window_offsets
    classes = (
        right_classes[suffix_indices, size - left_lengths] * len(ids)
        + left_classes[suffix_indices, left_lengths]
    ) * size + left_lengths
    _, first_indices, class_indices = np.unique(
        classes, return_index=True, return_inverse=True
    )
    earliest = suffix_indices[first_indices[class_indices]]
    return (
        suffix_indices,
        window_offsets,
        (ids[earliest] != ids[suffix_indices]) | (at[earliest] != at[suffix_indices]),
    )


def _match_classes(
    codes: np.ndarray,
    starts: np.ndarray,
    direction: int,
    lengths: np.ndarray,
    depth: int,
) -> np.ndarray:
    """Assign prefix equivalence classes to the word sequences read from ``starts``.

    Reads in the given ``direction``, sorts the sequences and compares adjacent ones. Two sequences
    share their first ``n`` words if they have the same class id in column ``n``.
    """
    steps = np.arange(depth)
    sequences = codes.take(starts[:, None] + direction * steps, mode="clip")
    sequences *= steps < lengths[:, None]
    order = np.argsort(sequences.view(f"S{4 * depth}").ravel(), kind="stable")
    prefix_differs = np.logical_or.accumulate(
        sequences[order[1:]] != sequences[order[:-1]], axis=1
    )
    classes = np.zeros((len(order), depth + 1), np.int64)
    classes[order[1:], 1:] = np.cumsum(prefix_differs, axis=0)
    return classes


def _find_later_duplicates(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans for all but the earliest of each window's per-part first occurrences.

    Only the earliest occurrence is kept in memory between batches.
    """
    earliest = np.empty((4, 0), np.int64)
    for batch in filter(len, batches):
        buckets = np.repeat(batch["bucket"].to_numpy(), batch["firsts"].value_lengths())
        first_occurrences = [
            field.to_numpy() for field in batch["firsts"].flatten().flatten()
        ]
        occurrences = np.hstack([earliest, [buckets, *first_occurrences]])
        sorted_buckets, hashes, ids, starts = occurrences = occurrences[
            :, np.lexsort(occurrences[::-1])
        ]
        is_first = changes(sorted_buckets, hashes)
        is_duplicate = ~is_first & changes(ids, starts)
        earliest = occurrences[:, is_first & (sorted_buckets == buckets[-1])]
        spans = merge_spans(
            ids[is_duplicate], starts[is_duplicate], starts[is_duplicate] + window
        )
        yield pa.record_batch(list(spans), ["doc_id", "start", "end"])
