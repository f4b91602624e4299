"""Find the positions of repeated seeds. There is one seed per word, so rows are shuffled in packs.

When shuffling by seed, each task emits a summary of its seeds that is read first. Only the
summaries are held in memory; the remaining occurrences are streamed, however frequent a seed is.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    changes,
    to_numpy_columns,
    merge_spans,
    mix64,
    stable_argsort,
)
from tallyhouse.llm.packs import (
    assign_buckets,
    coalesce_tables,
    pack_rows,
    unpack_bucket,
)
from tallyhouse.llm.surroundings import SeedContexts

# Flags in the two lowest bits of a seed. STUTTER marks a repeat of a seed seen shortly before.
LONG, STUTTER = 1, 2
# A cell covers this many consecutive first-occurrence positions, one per lane. A document's seeds
# at the same offset from those positions are encoded as one row, a strip: lane n is at position
# ``at + n`` and maps to bit n of the ``held`` and ``wanted`` bitmasks.
LANES = 32
STRIPS_SCHEMA = (
    "cell long, doc_id long, at long, held long, wanted long, cell_rows long"
)

# The bits that identify a seed within its bucket. The bucket id encodes the rest.
_SEED_MASK = (1 << 54) - 1
_INT64_LIMITS = np.iinfo(np.int64)

type Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SeedPositionTasks:
    """Partition functions run between alternating seed and document shuffles into ``buckets``."""

    buckets: int
    around: SeedContexts

    def by_seed(self, tables: Iterable[np.ndarray]) -> Batches:
        """Pack (seed, doc id, position) rows by seed, with its lowest id in each chunk first."""
        for table in coalesce_tables(tables):
            groups = _factorize_keys(table[0])[1]
            follows = table[1] > _least(groups, table[1])[groups]
            quotients, buckets = np.divmod(table[0].view(np.uint64) >> 2, self.buckets)
            table[0] = (quotients.view(np.int64) & _SEED_MASK) << 2 | table[0] & (
                LONG | STUTTER
            )
            yield pack_rows(table, buckets.view(np.int64), follows)

    def shared(self, batches: Batches) -> Batches:
        """Filter a seed bucket to ``STUTTER`` and cross-document seeds, and repack by document."""
        for table in coalesce_tables(_with_first_positions(batches)):
            yield pack_rows(table, assign_buckets(table[0], self.buckets), follows=True)

    def spans(self, batches: Batches) -> Batches:
        """Pack spans by document so that they are read before its shared seeds."""
        tables = (
            np.array(to_numpy_columns(batch, "doc_id", "start", "end"))
            for batch in batches
        )
        for table in coalesce_tables(tables):
            yield pack_rows(
                table, assign_buckets(table[0], self.buckets), follows=False
            )

    def by_cell(self, batches: Batches) -> Batches:
        """Encode the short seeds that could be part of a passage as strips, packed by cell.

        A seed is marked ``wanted`` if it occurs in an earlier document and no span covers it.
        """
        spans, table = unpack_spans_and_seeds(batches)
        table = table[:4, table[4] == 0]
        _, doc_ranks = _factorize_keys(np.append(table[0], spans[0]))
        seed_offsets, span_offsets = np.split(doc_ranks << 32, [table.shape[1]])
        order = stable_argsort(seed_offsets + table[2])
        order = order[self.around.crowded((seed_offsets + table[2])[order])]
        doc_ids, first_ids, pos, first_pos = table[:, order]
        offsets, starts, ends = merge_spans(span_offsets, *spans[1:])
        global_pos = seed_offsets[order] + pos
        span_ends = np.append(-1, offsets + ends)[
            np.searchsorted(offsets + starts, global_pos, "right")
        ]
        wanted = (first_ids < doc_ids) & (
            span_ends < global_pos + self.around.seed_words
        )

        lanes = first_pos % LANES
        doc_ids, first_ids, first_pos, *strip_columns = _merge_masks(
            [doc_ids, first_ids, first_pos - lanes, pos - lanes],
            [1 << lanes, wanted << lanes],
        )
        cells = mix64(
            mix64(first_ids.astype(np.uint64)) + first_pos.astype(np.uint64)
        ).view(np.int64)
        strips = np.array([cells, doc_ids, *strip_columns])[:, stable_argsort(cells)]
        cells, doc_ids, _, _, wanted = strips = np.array(
            _merge_masks(strips[:3], strips[3:])
        )
        wanted_ids = np.where(wanted > 0, doc_ids, _INT64_LIMITS.min)
        summary = _summarise_cells(
            cells, np.ones_like(doc_ids), doc_ids, wanted_ids, wanted
        )
        for follows, rows in (False, summary), (True, strips):
            yield pack_rows(rows, assign_buckets(rows[0], self.buckets), follows)

    def unsettled(self, batches: Batches) -> Batches:
        """Filter a cell bucket to the ``wanted`` seeds and all their earlier occurrences.

        The output batches have the schema ``STRIPS_SCHEMA``.
        """
        leading, tables = unpack_bucket(batches, 5)
        cell_keys, sizes, min_ids, max_wanted_ids, wanted_masks = _summarise_cells(
            *leading[:, stable_argsort(leading[0])]
        )
        for cells, doc_ids, pos, held, wanted in tables:
            cell_idx = np.searchsorted(cell_keys, cells)
            wanted = wanted * (doc_ids > min_ids[cell_idx])
            held = wanted | (held & wanted_masks[cell_idx]) * (
                doc_ids < max_wanted_ids[cell_idx]
            )
            strips = {
                "cell": cells,
                "doc_id": doc_ids,
                "at": pos,
                "held": held,
                "wanted": wanted,
            }
            yield pa.record_batch(strips | {"cell_rows": sizes[cell_idx]}).filter(
                held > 0
            )


def lanes_of(masks: np.ndarray) -> np.ndarray:
    """Unpack ``held`` or ``wanted`` bitmasks into one row of booleans per strip."""
    mask_bytes = masks.astype("<i8").view(np.uint8).reshape(-1, 8)
    return np.unpackbits(mask_bytes, axis=1, count=LANES, bitorder="little").view(bool)


def unpack_spans_and_seeds(batches: Batches) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a document bucket into its spans and seeds.

    The seed columns are doc id, first doc id, position, first position and the ``LONG`` flag.
    """
    spans, seeds = unpack_bucket(batches, 3)
    return spans, np.hstack([np.empty((5, 0), np.int64), *seeds])


def _with_first_positions(batches: Batches) -> Iterator[np.ndarray]:
    leading, tables = unpack_bucket(batches, 3)
    unique_seeds, groups = _factorize_keys(leading[0])
    first_ids = _least(groups, leading[1])
    is_later = leading[1] > first_ids[groups]
    first_pos = _least(groups, np.where(is_later, _INT64_LIMITS.max, leading[2]))
    is_repeated = unique_seeds & STUTTER > 0
    is_repeated[groups[is_later]] = True

    def add_first_occurrence(table: np.ndarray, seed_idx: np.ndarray) -> np.ndarray:
        seeds, doc_ids, pos = table
        return np.array(
            [doc_ids, first_ids[seed_idx], pos, first_pos[seed_idx], seeds & LONG]
        )

    for table in tables:
        seed_idx = np.searchsorted(unique_seeds, table[0])
        is_repeated[seed_idx] = True
        yield add_first_occurrence(table, seed_idx)
    repeated_idx = np.flatnonzero(is_repeated[groups])
    yield add_first_occurrence(leading[:, repeated_idx], groups[repeated_idx])


def _merge_masks(
    keys: Iterable[np.ndarray], masks: Iterable[np.ndarray]
) -> list[np.ndarray]:
    """Merge consecutive rows with equal keys, combining their masks with bitwise OR."""
    starts = np.flatnonzero(changes(*keys))
    return [key[starts] for key in keys] + [
        np.bitwise_or.reduceat(mask, starts) for mask in masks
    ]


def _summarise_cells(cells: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Aggregate sorted cells into strip count, min id, max ``wanted`` id and ``wanted`` mask."""
    starts = np.flatnonzero(changes(cells))
    aggs = zip((np.add, np.minimum, np.maximum, np.bitwise_or), columns)
    return np.array(
        [cells[starts], *(ufunc.reduceat(column, starts) for ufunc, column in aggs)]
    )


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each row's index into them."""
    order = stable_argsort(keys)
    keys, groups = keys[order], np.empty(len(keys), np.int64)
    is_group_start = changes(keys)
    groups[order] = np.cumsum(is_group_start) - 1
    return keys[is_group_start], groups


def _least(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    group_mins = np.full(groups.max(initial=-1) + 1, _INT64_LIMITS.max)
    np.minimum.at(group_mins, groups, values)
    return group_mins
