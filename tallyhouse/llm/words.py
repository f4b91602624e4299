"""Vectorised word tokenisation and hashing over size-bounded blocks of texts."""

import string
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    changes,
    mix64,
    offsets,
    split_by_size,
    run_bounds,
    expand_runs,
)

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 1 << 20
SPACE = ord(" ")

# Byte translation tables that map word separators to a space.
AT_WHITESPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)
AT_PUNCTUATION = bytes(b if b > 127 or chr(b).isalnum() else SPACE for b in range(256))
AT_NON_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else SPACE for b in range(256))

_BASE = 0x9E3779B97F4A7C15


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def split_into_blocks(texts: pa.Array) -> list[slice]:
    """Return slices that group whole texts into blocks small enough to process in memory."""
    return split_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), BLOCK_BYTES)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each block of texts and any extra columns."""

    def apply_in_blocks(*columns: pa.Array) -> pa.Array:
        results = [
            func(*[column[block] for column in columns])
            for block in split_into_blocks(columns[0])
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_blocks, return_type)


class Words:
    """A tokenised batch of texts, with words indexed across the batch. Null texts have no words.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` starts at ``data[text_starts[t]]`` and
    contains the words from ``bounds[t]`` up to, but not including, ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = AT_WHITESPACE):
        self.texts = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        # The padding lets the last word be read eight bytes at a time.
        joined = b" ".join([b"", *self.texts, b" " * 8]).translate(separators)
        self.data = np.frombuffer(joined, np.uint8)
        in_word = self.data != SPACE
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = edges[0::2] + 1
        self.ends = edges[1::2] + 1
        self.text_starts = offsets([len(text) + 1 for text in self.texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a byte buffer of all words, each followed by one space, and their offsets in it."""
        mask = self.data != SPACE
        mask[self.ends] = True
        return self.data[mask], offsets(self.ends - self.starts + 1)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all its bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def read_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return uint64_view[starts] << (8 * np.maximum(starts + 8 - ends, 0)).view(
                np.uint64
            )

        lengths = self.ends - self.starts
        hashes = mix64(
            read_chunks(self.starts, self.ends) + lengths.view(np.uint64) * _BASE
        )
        long_words = np.flatnonzero(lengths > 8)
        word_indices, chunk_indices = expand_runs((lengths[long_words] - 1) // 8)
        word_indices = long_words[word_indices]
        tail_chunks = read_chunks(
            self.starts[word_indices] + 8 * (chunk_indices + 1), self.ends[word_indices]
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(mix64(tail_chunks) + chunk_indices.view(np.uint64)),
        )
        return hashes

    @cached_property
    def codes(self) -> np.ndarray:
        """A non-zero 32-bit hash of each word; 0 is reserved for padding."""
        return np.maximum(self.hashes >> 32, 1).astype(np.uint32)

    def gram_hashes(self, size: int) -> np.ndarray:
        """Hash every n-gram of ``size`` words, including those that cross text boundaries."""
        num_ngrams = max(len(self) - size + 1, 0)
        hashes = self.hashes[:num_ngrams].copy()
        for offset in range(1, size):
            hashes *= _BASE
            hashes += self.hashes[offset : offset + num_ngrams]
        return mix64(hashes)

    def minimisers(
        self, ngram_hashes: np.ndarray, size: int, window: int
    ) -> tuple[np.ndarray, ...]:
        """Select the ``size``-word n-gram with the lowest hash in every ``window`` words of a text.

        Returns the selected n-gram positions, and the start and end of the span covered by the
        windows that selected each. Identical windows select the same n-gram regardless of their
        position; ties go to the leftmost n-gram.
        """
        min_keys = ngram_hashes >> 32 << 32 | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        covered, width = 1, window - size + 1
        while covered < width:
            step = min(covered, width - covered)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            covered += step
        window_starts = np.flatnonzero(
            self.owners[: len(min_keys)] == self.owners[window - 1 :]
        )
        positions = (min_keys[window_starts] & 0xFFFFFFFF).view(np.int64)
        runs = run_bounds(changes(positions))
        return (
            positions[runs[:-1]],
            window_starts[runs[:-1]],
            window_starts[runs[1:] - 1] + window,
        )


def span_hashes(
    symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a position-independent polynomial hash of each span of symbols."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(symbols) + 1, base, np.uint64))
        for base in (_BASE, pow(_BASE, -1, 1 << 64))
    )
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers[:-1], out=prefix_sums[1:])
    return (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
