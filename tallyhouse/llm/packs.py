"""Shuffle many narrow integer rows as packs: one compressed row per bucket and chunk.

A row of three integers takes about 25 bytes in a regular shuffle, but little more than its entropy
in a pack. Within a task, rows are held in a table: an int64 array of shape ``(columns, rows)``.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import changes, mix64, run_bounds

PACK_SCHEMA = "bucket int, follows boolean, width int, rows int, data binary"
# Approximate number of rows buffered in memory at once.
PORTION_ROWS = 1_500_000


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash integer keys uniformly into ``n_buckets`` buckets."""
    return (mix64(keys.astype(np.uint64)) % n_buckets).view(np.int64)


def coalesce_tables(tables: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small tables into non-empty chunks of about ``PORTION_ROWS`` rows."""
    buffer, n_rows = [], 0
    for table in tables:
        buffer.append(table)
        if (n_rows := n_rows + table.shape[1]) >= PORTION_ROWS:
            buffer, n_rows = [np.hstack(buffer)], 0
            yield buffer.pop()
    if n_rows:
        buffer = [np.hstack(buffer)]
        yield buffer.pop()


def pack_rows(
    table: np.ndarray, buckets: np.ndarray, follows: np.ndarray | bool
) -> pa.RecordBatch:
    """Compress rows by bucket. Rows with ``follows`` set are read last within their bucket."""
    sort_keys = np.sort(2 * buckets + follows << 32 | np.arange(len(buckets)))
    bounds = run_bounds(changes(sort_keys >> 32))
    codec = pa.Codec("zstd")
    payloads = []
    for start, end in pairwise(bounds.tolist()):
        raw_bytes = table.take(sort_keys[start:end] & 0xFFFFFFFF, axis=1).view(np.uint8)
        # Group bytes by significance so that near-constant byte planes compress well.
        byte_planes = raw_bytes.reshape(len(table), -1, 8).transpose(0, 2, 1).ravel()
        payloads.append(codec.compress(byte_planes, asbytes=True))
    pack_keys = sort_keys[bounds[:-1]] >> 32
    return pa.record_batch(
        {
            "bucket": (pack_keys // 2).astype(np.int32),
            "follows": pack_keys % 2 == 1,
            "width": np.full(len(pack_keys), len(table), np.int32),
            "rows": np.diff(bounds).astype(np.int32),
            "data": pa.array(payloads, pa.binary()),
        }
    )


def repartition_by_bucket(packs: DataFrame, n_buckets: int) -> DataFrame:
    """Shuffle each bucket into its own partition, to be read with ``unpack_bucket``."""
    return packs.repartitionById(n_buckets, "bucket").sortWithinPartitions("follows")


def unpack_bucket(
    batches: Iterable[pa.RecordBatch], width: int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return a bucket's leading rows (``width`` columns) and lazy chunks of ``follows`` rows."""
    tables = _decode_tables(batches)
    leading = [np.empty((width, 0), np.int64)]
    following = []
    for follows, table in tables:
        if follows:
            following = chain([table], (table for _, table in tables))
            break
        leading.append(table)
    return np.hstack(leading), coalesce_tables(following)


def _decode_tables(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[bool, np.ndarray]]:
    codec = pa.Codec("zstd")
    for batch in batches:
        for _, follows, width, n_rows, payload in zip(*batch.to_pydict().values()):
            byte_planes = np.frombuffer(
                codec.decompress(payload, 8 * width * n_rows), np.uint8
            )
            raw_bytes = byte_planes.reshape(width, 8, n_rows).transpose(0, 2, 1).ravel()
            yield follows, raw_bytes.view(np.int64).reshape(width, n_rows)
