"""A hashed maximum-entropy model for next-symbol prediction, local to a single task.

The model uses a hierarchical softmax: each symbol is a leaf in a tree of classes with at most 16
children per node, and each decision on the path from the root is a separate softmax. Its logits
are the log frequencies of the children plus one weight row per context feature, looked up by
hashing the feature together with the class.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np

from tallyhouse.llm.arrays import changes, mix64, run_bounds, expand_runs

OPTIONS = 16
# Rows of the context array: the exact token, and a coarse category shared by many tokens.
TOKEN, KIND = 0, 1
# (context row, lags) for each feature: a bigram, a trigram, two skip-grams and a back-off.
FEATURES = ((TOKEN, (1,)), (TOKEN, (1, 2)), (TOKEN, (2,)), (TOKEN, (3,)), (KIND, (1,)))
BATCH_SYMBOLS = 2048
# Prepare several batches at once, because each batch's weight lookups flush the CPU cache.
SEGMENT_SYMBOLS = 8 * BATCH_SYMBOLS
# A row's step size decays from INITIAL_STEP_SIZE towards STEP_SCALE divided by its update count.
INITIAL_STEP_SIZE = 0.05
STEP_SCALE = 4.0
MAX_LOGIT = 30.0
CACHE_LINE_BYTES = 64

_CUMSUM_MATRIX = np.tri(OPTIONS, dtype=np.float32)
_CONTEXT_LENGTH = max(max(lags) for _, lags in FEATURES)


@dataclass(frozen=True)
class Classes:
    """The class tree of the hierarchical softmax.

    ``shares`` holds the relative frequencies of each class's children. ``paths[s]`` is the path
    from the root to symbol ``s``, encoded as ``class * OPTIONS + option`` and padded with -1.
    """

    shares: np.ndarray
    paths: np.ndarray

    @classmethod
    def of(cls, counts: np.ndarray) -> "Classes":
        """Build the tree, binning adjacent symbols by count so frequent ones get short paths."""
        cum_counts = np.append(0, np.cumsum(counts))
        shares = []
        steps = []
        ranges = [(0, len(counts))]
        for parent, (low, high) in enumerate(ranges):
            total, bounds = cum_counts[high] - cum_counts[low], np.arange(low, high + 1)
            if high - low > OPTIONS:
                midpoints = (
                    cum_counts[low:high] + counts[low:high] / 2 - cum_counts[low]
                ) / total
                n_bins = min(OPTIONS, 2 * math.ceil((high - low) / OPTIONS))
                bounds = low + run_bounds(changes((n_bins * midpoints).astype(int)))
            shares.append(
                np.pad(
                    np.diff(cum_counts[bounds]) / total, (0, OPTIONS + 1 - len(bounds))
                )
            )
            options, _ = expand_runs(np.diff(bounds))
            steps.append([np.arange(low, high), np.full(high - low, parent), options])
            ranges.extend(span for span in pairwise(bounds) if span[1] - span[0] > 1)
        symbols, parents, options = np.hstack(steps)
        order = np.argsort(symbols, kind="stable")
        depths = np.bincount(symbols)
        paths = np.full((len(depths), depths.max()), -1, np.int32)
        paths[expand_runs(depths)] = (parents * OPTIONS + options)[order]
        return cls(np.array(shares, np.float32), paths)

    def steps_to(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the symbol position, parent class and option for each step of each path."""
        paths = self.paths.take(symbols, axis=0)
        step_idx = np.flatnonzero(paths >= 0)
        steps = paths.take(step_idx).astype(np.int64)
        parents = steps // OPTIONS
        return step_idx // paths.shape[1], parents, steps - parents * OPTIONS


@dataclass(frozen=True)
class ChoiceBatch:
    """A sparse batch of decisions, each with a symbol position, class, option and weight rows."""

    places: np.ndarray
    parents: np.ndarray
    options: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class MaxEnt:
    """A maximum-entropy model. With zero ``weights`` it equals the unigram model in ``classes``.

    Several tokens may map to one symbol. To distinguish them in context features, pass ``context``
    as two integer rows: the token and the category at each position. By default, the symbols are
    used for both.
    """

    classes: Classes
    weights: np.ndarray

    @classmethod
    def untrained(cls, counts: np.ndarray, table_bits: int) -> "MaxEnt":
        return cls(Classes.of(counts), np.zeros((1 << table_bits, OPTIONS), np.float32))

    @classmethod
    def with_copy_of(cls, classes: Classes, weights: np.ndarray) -> "MaxEnt":
        """Copy ``weights`` into a new model, aligned so a random row read hits one cache line."""
        buf = np.empty(weights.nbytes + CACHE_LINE_BYTES, np.uint8)
        aligned = np.ndarray(
            weights.shape, np.float32, buf, -buf.ctypes.data % CACHE_LINE_BYTES
        )
        aligned[:] = weights
        return cls(classes, aligned)

    def __reduce__(self):
        return self.with_copy_of, (self.classes, self.weights)

    def gains(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        context: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each sequence's log10 likelihood ratio against the unigram model."""
        sequence_idx, _ = expand_runs(lengths)
        gains = np.zeros(len(lengths))
        for batch in self._batches(symbols, lengths, context):
            logits, scores = self._softmax(batch)
            target_logits = logits.take(
                np.arange(0, logits.size, OPTIONS) + batch.options
            )
            log_ratios = target_logits - np.log(scores @ _CUMSUM_MATRIX[-1])
            gains += np.bincount(sequence_idx[batch.places], log_ratios, len(lengths))
        return gains / math.log(10)

    def learn(
        self,
        symbols: np.ndarray,
        lengths: np.ndarray,
        update_counts: np.ndarray,
        context: np.ndarray | None = None,
    ) -> None:
        """Run mini-batch SGD in place, counting the updates to each row in ``update_counts``.

        The exact gradient shifts probability from every other option to the observed one. Shifting
        all of it from one negative sampled from the model is equivalent in expectation, and updates
        only two weights per row.
        """
        rng = np.random.default_rng(symbols.sum())
        weights = self.weights.ravel()
        for batch in self._batches(symbols, lengths, context):
            _, scores = self._softmax(batch)
            target_idx = np.arange(0, scores.size, OPTIONS) + batch.options
            target_scores = scores.take(target_idx)
            scores.ravel()[target_idx] = 0
            cum_scores = _CUMSUM_MATRIX @ scores.T
            draws = cum_scores[-1] * rng.random(len(target_scores), np.float32)
            negatives = (
                (cum_scores[:-1] < draws)
                .view(np.uint8)
                .sum(0, np.uint8)
                .astype(np.int64)
            )
            scaled_errors = (
                STEP_SCALE * cum_scores[-1] / (cum_scores[-1] + target_scores)
            )
            ones = np.ones(len(target_scores), update_counts.dtype)
            counts_by_feature = []
            # Count all features first so that the counts are loaded into the CPU cache only once.
            for rows in batch.rows:
                np.add.at(update_counts, rows, ones)
                counts_by_feature.append(update_counts.take(rows, mode="wrap"))
            for rows, counts in zip(batch.rows, counts_by_feature):
                deltas = scaled_errors / (STEP_SCALE / INITIAL_STEP_SIZE + counts)
                row_offsets = rows * OPTIONS
                np.add.at(weights, row_offsets + batch.options, deltas)
                np.subtract.at(weights, row_offsets + negatives, deltas)

    def _softmax(self, batch: ChoiceBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each decision's summed weights and unnormalised option probabilities."""
        logits = self.weights.take(batch.rows[0], axis=0)
        for rows in batch.rows[1:]:
            logits += self.weights.take(rows, axis=0)
        np.clip(logits, -MAX_LOGIT, MAX_LOGIT, out=logits)
        scores = np.exp(logits)
        scores *= self.classes.shares.take(batch.parents, axis=0)
        return logits, scores

    def _batches(
        self, symbols: np.ndarray, lengths: np.ndarray, context: np.ndarray | None
    ) -> Iterator[ChoiceBatch]:
        context = np.array([symbols, symbols]) if context is None else context
        classes, (_, positions) = self.classes, expand_runs(lengths)
        shift = 65 - len(self.weights).bit_length()
        multipliers = mix64(np.arange(1, len(classes.shares) + 1, dtype=np.uint64)) | 1
        for start in range(0, len(symbols), SEGMENT_SYMBOLS):
            ctx_start = max(start - _CONTEXT_LENGTH, 0)
            end = min(start + SEGMENT_SYMBOLS, len(symbols))
            symbol_idx, parents, options = classes.steps_to(symbols[start:end])
            context_hashes = _hash_contexts(
                context[:, ctx_start:end], positions[ctx_start:end]
            )
            rows = np.empty((len(FEATURES), len(symbol_idx)), np.int64)
            factors = multipliers[parents]
            for feature_hashes, feature_rows in zip(
                context_hashes, rows.view(np.uint64)
            ):
                feature_hashes[start - ctx_start :].take(
                    symbol_idx, out=feature_rows, mode="wrap"
                )
                feature_rows *= factors
                feature_rows >>= shift
            symbol_idx += start
            bounds = np.searchsorted(
                symbol_idx, range(start, end + BATCH_SYMBOLS, BATCH_SYMBOLS)
            )
            for batch in starmap(slice, pairwise(bounds)):
                yield ChoiceBatch(
                    symbol_idx[batch], parents[batch], options[batch], rows[:, batch]
                )


def _hash_contexts(context: np.ndarray, positions: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each feature's hash at every position, left-padding sequences with a start symbol."""
    padded = np.zeros((len(context), _CONTEXT_LENGTH + len(positions)), np.uint64)
    padded[:, _CONTEXT_LENGTH:] = context + 1
    near_start = np.flatnonzero(positions < _CONTEXT_LENGTH)
    for feature_idx, (context_row, lags) in enumerate(FEATURES):
        hashes = np.uint64(feature_idx + 1) << 48
        for lag in lags:
            lagged = padded[context_row, _CONTEXT_LENGTH - lag : -lag]
            out_of_bounds = near_start[positions[near_start] < lag]
            hashes = hashes + lagged
            hashes[out_of_bounds] -= lagged[out_of_bounds]
            hashes = mix64(hashes)
        yield hashes
