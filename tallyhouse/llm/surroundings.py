"""Seed-and-extend passage matching against a seed's earlier occurrences, within a single task."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyhouse.llm.arrays import (
    changes,
    mix64,
    offsets,
    split_by_size,
    run_bounds,
    expand_runs,
    stable_argsort,
)

INDEX_BATCH_SIZE = 2048
HITS_PER_BATCH = 1 << 18
PREFILTER_BATCH_SIZE = 2048
ALIGNMENT_BATCH_SIZE = 512
# A bigram found in over this fraction of earlier rows is assumed to match without a lookup,
# provided MIN_LOOKUPS bigrams still have to match. This saves time without affecting results.
COMMON_FRACTION = 0.05
MIN_LOOKUPS = 3

_WORD_CLASSES = 1 << 10
_INFINITE_COST = np.int16(1 << 13)


@dataclass(frozen=True)
class SeedContexts:
    """Matcher for rows of word codes: a seed with ``reach`` words on each side, zero-padded."""

    seed_words: int
    reach: int
    min_words: int
    similarity: float

    @property
    def width(self) -> int:
        return self.seed_words + 2 * self.reach

    @property
    def least_pairs(self) -> int:
        """Minimum number of bigrams that matching passages share; an edit breaks at most two."""
        lengths = np.arange(self.min_words, max(self.width, self.min_words) + 1)
        return int((lengths - 1 - 2 * self._allowed(lengths)).min())

    def crowded(self, positions: np.ndarray) -> np.ndarray:
        """Flag the shared seeds, at ascending ``positions``, that are dense enough to form a match.

        An edit breaks at most ``seed_words`` seeds, or one fewer if it lengthens the other text.
        So in both texts, a minimum fraction of a matching passage's words start a shared seed.
        """
        seed_size = self.seed_words
        edit_rate = 1 - self.similarity
        min_density = 1 - edit_rate * max(
            seed_size, (seed_size - 1) / max(self.similarity, 1e-9)
        )
        min_seeds, max_seeds = (
            math.ceil(min_density * n - seed_size + 1 - 1e-6)
            for n in (self.min_words, self.width)
        )
        if min_seeds <= 1:
            return np.ones(len(positions), bool)
        run_lengths = np.zeros(len(positions), np.int64)
        for count in range(min_seeds, min(max_seeds, len(positions)) + 1):
            max_words = math.floor((count + seed_size - 1 + 2e-6) / min_density)
            run_lengths[: 1 - count][
                positions[count - 1 :] - positions[: 1 - count] <= max_words - seed_size
            ] = count
        indices = np.arange(len(positions))
        return np.maximum.accumulate(indices + run_lengths) > indices

    def passages(
        self,
        groups: np.ndarray,
        ids: np.ndarray,
        wanted: np.ndarray,
        codes: np.ndarray,
        has_seed: np.ndarray | None = None,
    ) -> Iterator[np.ndarray]:
        """Match each ``wanted`` seed to the earliest in its group and lane that shares a passage.

        Rows must be sorted by group and id, and only match rows with a smaller id. A row wider
        than ``width`` has one lane (window offset) for each of several adjacent seeds: ``has_seed``
        flags those present and ``wanted`` those to match. Yields the flattened (row, lane) indices
        of both seeds, both spans relative to the seed, and the edit distance.
        """
        windows = sliding_window_view(codes, self.width, axis=1)
        num_lanes = windows.shape[1]
        pending = wanted.reshape(-1, num_lanes).copy()
        has_seed = np.ones_like(pending) if has_seed is None else has_seed
        for candidates in self._candidates(groups, ids, codes, has_seed, pending):
            query_rows, target_rows, lanes = candidates
            candidates = candidates[
                :,
                self.may_align(windows[query_rows, lanes], windows[target_rows, lanes]),
            ]
            # Most seeds align with their first remaining candidate, so the rest can be skipped.
            is_first = np.zeros(candidates.shape[1], bool)
            is_first[
                np.unique(candidates[0] * num_lanes + candidates[2], return_index=True)[
                    1
                ]
            ] = True
            for chunk in _chunks(candidates[:, is_first]) + _chunks(
                candidates[:, ~is_first]
            ):
                query_rows, target_rows, lanes = chunk = chunk[
                    :, pending[chunk[0], chunk[2]]
                ]
                if len(query_rows):
                    matched, spans = self.aligned(
                        windows[query_rows, lanes], windows[target_rows, lanes]
                    )
                    pending[query_rows[matched], lanes[matched]] = False
                    matches = np.vstack(
                        [chunk[:2, matched] * num_lanes + lanes[matched], spans]
                    )
                    yield matches[:, np.unique(matches[0], return_index=True)[1]]

    def _candidates(
        self, groups, ids, codes, has_seed, pending
    ) -> Iterator[np.ndarray]:
        """Yield (query row, earlier target row, lane) candidates for the ``pending`` seeds.

        Earlier rows are scanned in order, in exponentially growing ranges, so that the many
        duplicates of a passage all stop at its first occurrence.
        """
        bounds = run_bounds(changes(groups))
        for group_slice in split_by_size(np.diff(bounds), INDEX_BATCH_SIZE):
            block = slice(bounds[group_slice.start], bounds[group_slice.stop])
            if block.start == block.stop:
                continue
            group_starts = _run_start_indices(changes(groups[block]))
            id_starts = _run_start_indices(changes(groups[block], ids[block]))
            index = _BigramIndex(
                group_starts, pending[block].any(axis=1), codes[block], self.least_pairs
            )
            active, low, high = index.hopeful, 0, 4
            while (
                active := active
                & pending[block].any(axis=1)
                & (group_starts + low < id_starts)
            ).any():
                for pairs in index.candidates(
                    active,
                    group_starts + low,
                    np.minimum(group_starts + high, id_starts),
                ):
                    chunks = _chunks(np.array(pairs) + block.start)
                    filtered = [
                        chunk[:, self.share_words(*codes[chunk])] for chunk in chunks
                    ]
                    yield from _common_lanes(np.hstack(filtered), has_seed, pending)
                low, high = high, 8 * high

    def share_words(self, query: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Flag row pairs where each has a long enough span of words mostly found in the other.

        Any match satisfies this regardless of its position, so one check covers all lanes.
        """
        mask = _has_candidate_span(query, target, self.min_words, self._price)
        min_target_words = self.min_words - int(self._allowed(self.min_words))
        mask[mask] = _has_candidate_span(
            target[mask], query[mask], max(min_target_words, 1), self._price
        )
        return mask

    def may_align(self, query: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Flag row pairs that ``aligned`` may accept, using a faster prefilter on 16-bit codes."""
        seed_end = self.reach + self.seed_words
        contexts = (
            np.vstack([words[:, self.reach - 1 :: -1], words[:, seed_end:]])
            for words in (
                query.astype(np.uint16),
                np.maximum(target, 1).astype(np.uint16),
            )
        )
        scores = _best_alignment_scores(
            *contexts, self._price, band=int(self._allowed(self.width))
        )
        left, right = np.split(scores, 2, axis=2)
        for step in reversed(range(self.reach)):
            np.maximum(right[:, step], right[:, step + 1], out=right[:, step])
        min_right_words = np.clip(
            self.min_words - self.seed_words - np.arange(self.reach + 1), 0, self.reach
        )
        return (left + right[:, min_right_words]).max(
            axis=(0, 1)
        ) + self.seed_words >= 0

    def aligned(
        self, query: np.ndarray, target: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices of row pairs matching across their seed, with spans and edit distances.

        A match starts and ends on equal words. Among those long and similar enough, the one with
        the largest unused edit budget is chosen, so that it includes few unrelated words.
        """
        seed_end = self.reach + self.seed_words
        edit_rate = 1 - self.similarity
        left = _edit_distance_table(
            query[:, self.reach - 1 :: -1], target[:, self.reach - 1 :: -1]
        )
        right = _edit_distance_table(query[:, seed_end:], target[:, seed_end:])
        steps = np.arange(self.reach + 1)
        # Each extra word in the target passage also costs an edit, which bounds the edit budget.
        min_edits = left.min(axis=1), right.min(axis=1)
        slack = [
            edit_rate * steps[:, None] - self.similarity * edits for edits in min_edits
        ]
        max_right_slack = np.maximum.accumulate(slack[1][::-1])[::-1]
        min_right_words = np.clip(
            self.min_words - self.seed_words - steps, 0, self.reach
        )
        max_slack = (slack[0] + max_right_slack[min_right_words]).max(
            axis=0
        ) + edit_rate * self.seed_words
        pairs = np.flatnonzero(max_slack > -1e-9)
        tables = left[:, :, pairs], right[:, :, pairs]
        lengths = (steps[:, None] + steps + self.seed_words)[:, :, None]
        pair_indices = np.arange(len(pairs))
        best_scores = np.full(len(pairs), -np.inf)
        spans = np.zeros((5, len(pairs)), np.int64)
        # Either passage may be longer; if the target is, its words count towards the edit budget.
        for target_rate in 0, edit_rate:
            target_ends = [
                (table - target_rate * steps[:, None]).argmin(axis=1)
                for table in tables
            ]
            left_edits, right_edits = (
                table[steps[:, None], end, pair_indices]
                for table, end in zip(tables, target_ends)
            )
            edits = left_edits[:, None] + right_edits
            max_lengths = np.maximum(
                lengths, target_ends[0][:, None] + target_ends[1] + self.seed_words
            )
            is_valid = (lengths >= self.min_words) & (
                edits <= self._allowed(max_lengths)
            )
            scores = np.where(is_valid, (edit_rate + 1e-9) * lengths - edits, -np.inf)
            left_len, right_len = np.divmod(
                scores.reshape(lengths.size, len(pairs)).argmax(axis=0), len(steps)
            )
            alignment = [
                -left_len,
                right_len + self.seed_words,
                -target_ends[0][left_len, pair_indices],
            ]
            alignment += [
                target_ends[1][right_len, pair_indices] + self.seed_words,
                edits[left_len, right_len, pair_indices],
            ]
            spans = np.where(
                scores[left_len, right_len, pair_indices] > best_scores,
                alignment,
                spans,
            )
            best_scores = np.maximum(
                best_scores, scores[left_len, right_len, pair_indices]
            )
        return pairs[best_scores > -np.inf], spans[:, best_scores > -np.inf]

    @property
    def _price(self) -> int:
        """Cost of an edit: the minimum number of words per edit in the longer passage."""
        return math.floor(1 / max(1 - self.similarity, 1 / self.width) + 1e-6)

    def _allowed(self, lengths: np.ndarray) -> np.ndarray:
        return np.floor((1 - self.similarity) * lengths + 1e-9)


class _BigramIndex:
    """Per-group inverted index from word bigrams to the rows that contain them."""

    def __init__(
        self, first: np.ndarray, wanted: np.ndarray, codes: np.ndarray, min_shared: int
    ):
        num_rows, self._least = len(codes), min_shared
        self._bits = row_bits = num_rows.bit_length()
        is_bigram = (codes[:, :-1] > 0) & (codes[:, 1:] > 0)
        bigram_counts = np.count_nonzero(is_bigram, axis=1)
        keys = (
            codes[:, :-1][is_bigram].astype(np.uint64) << 32 | codes[:, 1:][is_bigram]
        )
        keys *= np.repeat(mix64(first.astype(np.uint64) + 1) | 1, bigram_counts)
        keys = keys >> row_bits + 1 << row_bits | np.repeat(
            np.arange(num_rows, dtype=np.uint64), bigram_counts
        )
        keys = np.sort(keys).view(np.int64)
        runs = run_bounds(changes(keys))
        self._keys = keys = keys[runs[:-1]]
        self._rows = rows = keys & (1 << row_bits) - 1
        weights = np.diff(runs)
        num_earlier = np.arange(len(keys)) - _run_start_indices(
            changes(keys >> row_bits)
        )
        self._weights = weights
        shared_entries = np.flatnonzero(num_earlier)
        self.hopeful = wanted & (
            np.bincount(rows[shared_entries], weights[shared_entries], num_rows)
            >= min_shared
        )
        shared_entries = shared_entries[self.hopeful[rows[shared_entries]]]
        shared_entries = shared_entries[
            stable_argsort(
                (rows[shared_entries] << row_bits) - num_earlier[shared_entries]
            )
        ]
        rows = rows[shared_entries]
        weights = weights[shared_entries]
        cum_weights = offsets(weights)
        skip_lookup = (
            cum_weights[1:] - cum_weights[_run_start_indices(changes(rows))]
            <= min_shared - MIN_LOOKUPS
        )
        skip_lookup &= (
            num_earlier[shared_entries]
            > COMMON_FRACTION * (rows - first[rows]) + 1 / COMMON_FRACTION
        )
        self._due = min_shared - np.bincount(
            rows[skip_lookup], weights[skip_lookup], num_rows
        )
        self._asked = np.array(
            [rows, shared_entries, shared_entries - num_earlier[shared_entries]]
        ).compress(~skip_lookup, axis=1)

    def candidates(
        self, pending: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each pending row with the rows in its ``[low, high)`` that may share enough bigrams.

        The scan is stateful: each call must resume where the previous one ended.
        """
        if self._least <= 0:
            rows = np.flatnonzero(pending)
            for chunk in (
                rows[row_slice]
                for row_slice in split_by_size((high - low)[rows], HITS_PER_BATCH)
            ):
                row_indices, positions = expand_runs((high - low)[chunk])
                yield chunk[row_indices], low[chunk[row_indices]] + positions
            return
        self._asked = self._asked.compress(pending[self._asked[0]], axis=1)
        in_range = np.flatnonzero(self._rows[self._asked[2]] < high[self._asked[0]])
        rows, entries, starts = self._asked.take(in_range, axis=1)
        ends = entries.copy()
        truncated = np.flatnonzero(self._rows[entries - 1] >= high[rows])
        truncated = truncated[stable_argsort(entries[truncated])]
        ends[truncated] = np.searchsorted(
            self._keys, self._keys[entries[truncated]] + (high[rows] - rows)[truncated]
        )
        self._asked[2, in_range] = ends
        hits = ends - starts
        weights = self._weights[entries]
        bounds = run_bounds(changes(rows))
        for chunk in split_by_size(np.diff(offsets(hits)[bounds]), HITS_PER_BATCH):
            lookup_indices, positions = expand_runs(
                hits[bounds[chunk.start] : bounds[chunk.stop]]
            )
            lookup_indices += bounds[chunk.start]
            positions += starts[lookup_indices]
            pair_keys = rows[lookup_indices] << self._bits | self._rows[positions]
            # Multiset intersection: a repeated bigram contributes the smaller of its two counts.
            overlaps = np.minimum(weights[lookup_indices], self._weights[positions])
            pair_keys, shared_counts = np.unique(
                np.repeat(pair_keys, overlaps), return_counts=True
            )
            yield np.divmod(
                pair_keys[shared_counts >= self._due[pair_keys >> self._bits]],
                1 << self._bits,
            )


def _common_lanes(
    pairs: np.ndarray, has_seed: np.ndarray, pending: np.ndarray
) -> Iterator[np.ndarray]:
    """Expand sorted row pairs by each lane that is pending in the query and present in the target.

    Query rows are visited round-robin, so a seed is resolved before most of its later candidates.
    """
    pairs = pairs[
        :,
        stable_argsort(
            np.arange(pairs.shape[1]) - _run_start_indices(changes(pairs[0]))
        ),
    ]
    for chunk in split_by_size(
        (pending[pairs[0]] & has_seed[pairs[1]]).sum(axis=1), PREFILTER_BATCH_SIZE
    ):
        query_rows, target_rows = pairs[:, chunk]
        pair_indices, lanes = np.nonzero(pending[query_rows] & has_seed[target_rows])
        if len(pair_indices):
            yield np.array([query_rows[pair_indices], target_rows[pair_indices], lanes])


def _chunks(table: np.ndarray) -> list[np.ndarray]:
    return np.hsplit(
        table, range(ALIGNMENT_BATCH_SIZE, table.shape[1], ALIGNMENT_BATCH_SIZE)
    )


def _run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    """Return, for each row, the index of the first row in its run."""
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)


def _has_candidate_span(
    query: np.ndarray, target: np.ndarray, min_words: int, edit_cost: int
) -> np.ndarray:
    """Flag query rows with a span of at least ``min_words`` words, few missing from the target.

    The span's first and last words must both occur in the target row.
    """
    row_offsets = np.arange(len(query))[:, None] * _WORD_CLASSES
    present = np.zeros(len(query) * _WORD_CLASSES, bool)
    present[row_offsets + (target & _WORD_CLASSES - 1)] = True
    in_target = present[row_offsets + (query & _WORD_CLASSES - 1)] & (query > 0)
    cum_scores = np.cumsum(1 - ~in_target * np.int32(edit_cost), axis=1, dtype=np.int32)
    endpoint_penalty = ~in_target * np.int32(1 << 29)
    running_min = np.minimum.accumulate(
        (cum_scores + endpoint_penalty)[:, : query.shape[1] - min_words + 1], axis=1
    )
    return ((cum_scores - endpoint_penalty)[:, min_words - 1 :] + 1 >= running_min).any(
        axis=1
    )


def _best_alignment_scores(
    query: np.ndarray, target: np.ndarray, edit_cost: int, band: int
) -> np.ndarray:
    """Return the best banded alignment scores for each query prefix length.

    A score is the aligned length minus ``edit_cost`` per edit, computed for both the query and the
    target length. Alignments end on equal words and stay within ``band`` words of the diagonal.
    Only three antidiagonals of the edit distance table are kept, so that they fit in CPU cache.
    """
    query = np.ascontiguousarray(query.T)
    reversed_target = np.ascontiguousarray(target.T[::-1])
    size, num_pairs = query.shape
    prev2, prev, curr = np.ones(
        (3, size + 2, num_pairs), np.min_scalar_type(size + band + 2)
    )
    infinite_cost = edit_cost * np.iinfo(curr.dtype).max
    min_edits = np.full_like(curr[:-1], infinite_cost // edit_cost)
    min_costs = np.full(
        min_edits.shape, infinite_cost, np.min_scalar_type(-4 * infinite_cost)
    )
    prev2[0] = min_edits[0] = min_costs[0] = 0
    for diag in range(2, 2 * size + 1):
        start = max(1, diag - size, (diag - band + 1) // 2)
        stop = min(diag, size + 1, (diag + band) // 2 + 1)
        rows = slice(start, stop)
        rows_above = slice(start - 1, stop - 1)
        mismatch = (
            query[rows_above]
            != reversed_target[size - diag + start : size - diag + stop]
        )
        mismatch = mismatch.view(np.uint8).astype(curr.dtype, copy=False)
        gap_costs = np.minimum(prev[rows], prev[rows_above]) + 1
        cells = np.minimum(gap_costs, prev2[rows_above] + mismatch, out=curr[rows])
        curr[start - 1] = curr[stop] = min(diag, band + 1)
        end_edits = cells | -mismatch
        np.minimum(min_edits[rows], end_edits, out=min_edits[rows])
        np.minimum(
            min_costs[rows],
            end_edits.astype(min_costs.dtype) * edit_cost - diag,
            out=min_costs[rows],
        )
        prev2, prev, curr = prev, curr, prev2
    steps = np.arange(size + 1, dtype=min_costs.dtype)[:, None]
    return np.array(
        [steps - min_edits.astype(min_costs.dtype) * edit_cost, -steps - min_costs]
    )


def _edit_distance_table(query: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the edit distances between all query and target prefixes of each row pair.

    Prefixes that do not end on the same word get ``_INFINITE_COST``.
    """
    query = np.ascontiguousarray(query.T)
    target = np.ascontiguousarray(target.T)
    size, num_pairs = len(query) + 1, query.shape[1]
    mismatch = np.ones((size, size, num_pairs), bool)
    mismatch[0, 0], mismatch[1:, 1:] = False, (query[:, None] != target) | (target == 0)
    table = np.empty(mismatch.shape, np.int16)
    table[0] = table[:, 0] = np.arange(size)[:, None]
    cells = table.reshape(-1, num_pairs)
    costs = mismatch.reshape(-1, num_pairs)
    # Cells on an antidiagonal are independent and evenly strided, so they can be vectorised.
    for diag in range(2, 2 * size - 1):
        start, stop = (
            diag + x * (size - 1) for x in (max(1, diag - size + 1), min(diag, size))
        )
        curr, left, above, above_left = (
            slice(start - offset, stop - offset, size - 1)
            for offset in (0, 1, size, size + 1)
        )
        gap_costs = np.minimum(cells[left], cells[above]) + 1
        np.minimum(gap_costs, cells[above_left] + costs[curr], out=cells[curr])
    return np.maximum(table, mismatch * _INFINITE_COST, out=table)
