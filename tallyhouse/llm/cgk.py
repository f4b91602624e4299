"""Finding benchmark items in texts under edit distance, as it runs inside one task.

The CGK embedding (Chakraborty, Goldenberg and Koucký, STOC 2016) walks along a sequence, writing
down the current word at each step and moving on if a coin for that step and word says so. Two
walks that an edit has put out of step soon fall back in, so a small edit distance becomes a small
Hamming distance. A few sampled steps of a walk are then a locality-sensitive key.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    changes,
    to_list_array,
    split_by_size,
    expand_runs,
    to_struct_array,
)
from tallyhouse.llm.words import AT_PUNCTUATION, Words

# A longer item is looked for in pieces. If it is near a passage, so is at least one of them.
CHUNK_WORDS = 64
# Items whose lengths are within this factor share their windows.
LENGTH_RATIO = 1.25
KEYS_PER_WALK = 4
STEPS_PER_KEY = 3
# The number of walks is chosen by trying them on this many randomly edited windows.
TRIALS = 500
# Candidates whose windows start within this many words are verified as one.
GRAIN_WORDS = 8
CELLS_PER_BATCH = 1 << 20
TABLE_SLOTS_PER_ENTRY = 32

# The words that each kind of edit removes and inserts.
_EDITS = (1, 0), (1, 1), (0, 1)


def tokenize_lowercase(texts: pa.Array) -> Words:
    """Words in lower case, between whitespace and ASCII punctuation."""
    return Words(pc.utf8_lower(texts), AT_PUNCTUATION)


def allowed_edits(lengths: np.ndarray | int, edit_rate: float) -> np.ndarray:
    return np.floor(lengths * edit_rate + 1e-9).astype(np.int64)


def extract_padded_spans(
    codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """A row of ``width`` codes from each start, with zeros from its end on."""
    places = starts[:, None] + np.arange(width)
    return codes.take(places, mode="clip") * (places < ends[:, None])


class HashPrefilter:
    """A table that holds all of some hashes, and few others."""

    def __init__(self, hashes: np.ndarray):
        bits = (TABLE_SLOTS_PER_ENTRY * (len(hashes) + 1)).bit_length()
        self._shift = 64 - bits
        self._table = np.zeros(1 << bits, bool)
        self._table[hashes >> self._shift] = True

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        return self._table.take((hashes >> self._shift).view(np.int64))


class Walks:
    """Several CGK embeddings of windows of ``size`` words, and the steps sampled from each."""

    def __init__(self, size: int, count: int, random: np.random.Generator):
        self.size, self.count = size, count
        # A walk moves on at every second step, and after the window's end it shows only padding.
        steps = 2 * size
        shape = (STEPS_PER_KEY, KEYS_PER_WALK, count)
        self._coins = (
            random.integers(1 << 32, size=(steps, count, 1), dtype=np.uint32) | 1
        )
        strata = np.arange(STEPS_PER_KEY)[:, None, None] + random.random(shape)
        self._sampled = (strata * steps / STEPS_PER_KEY).astype(int)
        self._multipliers = random.integers(1 << 64, size=(*shape, 1), dtype=np.uint64)

    @classmethod
    def reaching(
        cls, recall: float, size: int, edits: int, random: np.random.Generator
    ) -> "Walks":
        """Enough walks for a window to share a key with ``recall`` of its edited copies."""
        originals = random.integers(1, 1 << 32, (TRIALS, size + 2 * edits), np.uint32)
        edited = np.uint32(
            [
                _apply_random_edits(row, size, edits, random)
                for row in originals.tolist()
            ]
        )
        walks = cls(size, 1, random)
        while True:
            both = zip(walks.keys(originals[:, :size]), walks.keys(edited))
            met = np.concatenate(
                [(one == other).any(axis=0) for (_, one), (_, other) in both]
            )
            if met.mean() >= recall:
                return walks
            walks = cls(size, math.ceil(1.5 * walks.count), random)

    def keys(self, windows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For some windows at a time: the number of the first, and a column of keys for each."""
        at_once = max(CELLS_PER_BATCH // (len(self._coins) * self.count), 1)
        for first in range(0, len(windows), at_once):
            # The coin of the code 0 never moves a walk on, so a walk stays on the padding.
            codes = np.pad(windows[first : first + at_once], ((0, 0), (0, 1))).ravel()
            places = np.tile(np.arange(0, len(codes), self.size + 1), (self.count, 1))
            embedded = np.empty((len(self._coins), *places.shape), np.uint32)
            for shown, coins in zip(embedded, self._coins):
                codes.take(places, out=shown, mode="clip")
                places += shown * coins >> 31
            sampled = embedded[self._sampled, np.arange(self.count)] * self._multipliers
            yield first, sampled.sum(axis=0).reshape(-1, places.shape[1])


def _apply_random_edits(
    codes: list[int], size: int, edits: int, random: np.random.Generator
) -> list[int]:
    """The first ``size`` codes after random edits among them, which draw on the last codes."""
    for place in random.integers(size, size=edits):
        removed, inserted = _EDITS[random.integers(len(_EDITS))]
        codes[place : place + removed] = [codes.pop() for _ in range(inserted)]
    return codes[:size]


class LengthBandIndex:
    """The index of the pieces of about one length.

    ``least_pairs`` is a bound that loses nothing: an edit spoils at most two pairs of neighbouring
    words, so a near window has that many of a piece's pairs within its first ``reach`` words.
    """

    def __init__(
        self,
        pieces: np.ndarray,
        windows: np.ndarray,
        lengths: np.ndarray,
        edits: np.ndarray,
        walks: Walks,
    ):
        self.walks, self.reach = walks, int(lengths.max())
        self.least_pairs = int((lengths - 1 - 2 * edits).min())
        keys = np.hstack([keys for _, keys in walks.keys(windows)]).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._pieces = pieces[order % len(pieces)].astype(np.int32)

    def collisions(
        self, windows: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The windows and pieces that share a key."""
        for first, keys in self.walks.keys(windows):
            order = np.argsort(keys, axis=None)
            wanted = keys.take(order)
            low = np.searchsorted(self._keys, wanted)
            hits = np.flatnonzero(self._keys.take(low, mode="clip") == wanted)
            hit, place = expand_runs(
                np.searchsorted(self._keys, wanted[hits], "right") - low[hits]
            )
            yield first + order[hits[hit]] % keys.shape[1], self._pieces[
                low[hits[hit]] + place
            ]


@dataclass(frozen=True)
class MatchTolerance:
    """Which passages match an item, and how surely one at that very limit is found."""

    edit_rate: float = 0.2
    recall: float = 0.95

    def __post_init__(self):
        if not (0 <= self.edit_rate < 0.5 and 0 < self.recall < 1):
            raise ValueError(
                "edit_rate must be from 0 to below 0.5, and recall between 0 and 1"
            )


class ItemIndex:
    """Some benchmark items, ready to be looked for."""

    def __init__(
        self, ids: np.ndarray, texts: pa.Array, tolerance: MatchTolerance, seed: int = 0
    ):
        random = np.random.default_rng(seed)
        words = tokenize_lowercase(texts)
        self._ids = ids
        self._codes = words.codes
        self._bounds = words.bounds
        self._edits = allowed_edits(words.counts, tolerance.edit_rate)
        self._pairs = HashPrefilter(words.gram_hashes(2))

        parts = -(-words.counts // CHUNK_WORDS)
        self._items, part = expand_runs(parts)
        whole = words.counts[self._items]
        parts = parts[self._items]
        self._offsets = whole * part // parts
        ends = whole * (part + 1) // parts
        lengths = ends - self._offsets
        starts = words.bounds[self._items] + self._offsets
        edits = allowed_edits(lengths, tolerance.edit_rate)
        bands = (np.log(lengths) / math.log(LENGTH_RATIO)).astype(int)
        self._bands = []
        for pieces in (np.flatnonzero(bands == band) for band in np.unique(bands)):
            size = int(lengths[pieces].min())
            walks = Walks.reaching(
                tolerance.recall, size, int(edits[pieces].max()), random
            )
            windows = extract_padded_spans(
                words.codes, starts[pieces], starts[pieces] + size, size
            )
            self._bands.append(
                LengthBandIndex(pieces, windows, lengths[pieces], edits[pieces], walks)
            )

    def matches(self, texts: pa.Array) -> pa.ListArray:
        """Per text and item that it holds, the closest passage: edits, and its span of words."""
        words = tokenize_lowercase(texts)
        found = [np.empty((5, 0), np.int64)]
        found += [
            self._verified(words, *candidates) for candidates in self._candidates(words)
        ]
        found = np.hstack(found)
        found = found[:, np.lexsort(found[::-1])]
        owners, items, edits, starts, ends = found[:, changes(*found[:2])]
        passages = to_struct_array(
            item_id=self._ids[items], edits=edits, start=starts, end=ends
        )
        return to_list_array(owners, passages, len(texts))

    def _candidates(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Starts of windows, and pieces that share a key with them, a bounded number at a time."""
        held = []
        for pieces, starts in self._collisions(words):
            starts -= (starts - words.bounds[words.owners[starts]]) % GRAIN_WORDS
            held.append(np.unique(starts * len(self._items) + pieces))
            if sum(map(len, held)) > CELLS_PER_BATCH:
                yield np.divmod(np.unique(np.concatenate(held)), len(self._items))
                held = []
        if held:
            yield np.divmod(np.unique(np.concatenate(held)), len(self._items))

    def _collisions(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Embed and look up every window that has enough of the items' pairs of words."""
        known = np.zeros(len(words) + CHUNK_WORDS, np.int32)
        shared = self._pairs.passes(words.gram_hashes(2))
        known[1 : len(shared) + 1] = shared
        np.cumsum(known, out=known)
        for band in self._bands:
            ahead = known[band.reach - 1 :][: len(words)] - known[: len(words)]
            starts = np.flatnonzero(ahead >= band.least_pairs)
            ends = np.minimum(
                starts + band.reach, words.bounds[words.owners[starts] + 1]
            )
            within = known[ends - 1] - known[starts] >= band.least_pairs
            starts, ends = starts[within], ends[within]
            for some in (
                split_by_size(ends - starts, CELLS_PER_BATCH) if len(starts) else []
            ):
                windows = extract_padded_spans(
                    words.codes, starts[some], ends[some], band.walks.size
                )
                for window, pieces in band.collisions(windows):
                    yield pieces, starts[some][window]

    def _verified(
        self, words: Words, starts: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        """Text, item, edits, start and end, wherever a whole item fits around a window."""
        owners = words.owners[starts]
        items = self._items[pieces]
        first = self._bounds[items]
        lengths = np.diff(self._bounds)[items]
        # Walks fall into step from different starts too, so a window may lie off its passage.
        slack = self._edits[items] + np.minimum(lengths, CHUNK_WORDS) // 2
        origin = starts - self._offsets[pieces]
        low = np.maximum(origin - slack, words.bounds[owners])
        high = np.minimum(
            origin + GRAIN_WORDS + lengths + slack, words.bounds[owners + 1]
        )
        best = np.empty((3, len(items)), np.int64)
        magnitudes = np.log2(lengths).astype(int)
        for alike in (
            np.flatnonzero(magnitudes == size) for size in np.unique(magnitudes)
        ):
            for some in (
                alike[part]
                for part in split_by_size(3 * lengths[alike], CELLS_PER_BATCH)
            ):
                longest = lengths[some].max()
                widest = (high - low)[some].max()
                patterns = extract_padded_spans(
                    self._codes, first[some], (first + lengths)[some], longest
                )
                around = extract_padded_spans(
                    words.codes, low[some], high[some], widest
                )
                best[:, some] = find_closest_passages(patterns, lengths[some], around)
        best[1:] += low - words.bounds[owners]
        return np.vstack([owners, items, best])[:, best[0] <= self._edits[items]]


def find_closest_passages(
    patterns: np.ndarray, lengths: np.ndarray, texts: np.ndarray
) -> np.ndarray:
    """For each row, the least edit distance of its pattern to a stretch of its text, and that span.

    This is Sellers' dynamic programme for all rows at once. A cell holds its edits times the
    width, plus the start of its stretch.
    """
    width = texts.shape[1] + 1
    ends = np.arange(width)[:, None]
    texts = np.ascontiguousarray(texts.T)
    ramp = ends * width
    cells = np.tile(ends, len(patterns))
    final = cells.copy()
    for done, word in enumerate(patterns.T, 1):
        replaced = cells[:-1] + width * (texts != word)
        cells += width
        np.minimum(cells[1:], replaced, out=cells[1:])
        cells = np.minimum.accumulate(cells - ramp) + ramp
        final[:, lengths == done] = cells[:, lengths == done]
    return np.vstack([*np.divmod(final.min(axis=0), width), final.argmin(axis=0)])
