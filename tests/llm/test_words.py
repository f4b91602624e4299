"""The NumPy helpers match pure Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import merge_spans, union_nodes, rebatch_by_group
from tallyhouse.llm.words import Words, span_hashes
from tests.llm.corpora import split

texts = st.lists(st.none() | st.text("ab\x00é \n\x1c", max_size=60), max_size=6)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(texts)
def test_words_are_split_on_ascii_whitespace_and_hashed_by_content(rows):
    words = Words(pa.array(rows, pa.string()))
    expected = [word for text in rows for word in split(text)]
    actual = [
        words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)
    ]
    assert actual == expected
    assert words.counts.tolist() == [len(split(text)) for text in rows]
    hashes = words.hashes.tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@no_deadline
@given(texts, st.integers(1, 3), st.integers(0, 5))
def test_minimisers_select_smallest_ngram_hash_per_window(
    rows, ngram_size, extra_words
):
    words = Words(pa.array(rows, pa.string()))
    window = ngram_size + extra_words
    ngram_hashes = words.gram_hashes(ngram_size)
    minimiser_by_window = {
        start: pos
        for pos, first, end in zip(*words.minimisers(ngram_hashes, ngram_size, window))
        for start in range(first, end - window + 1)
    }
    assert minimiser_by_window == {
        start: start + np.argmin(ngram_hashes[start : start + extra_words + 1] >> 32)
        for first, end in zip(words.bounds, words.bounds[1:])
        for start in range(first, end - window + 1)
    }


def test_span_hash_depends_on_order_but_not_position():
    hashes = span_hashes(
        np.array([1, 2, 2, 1, 2], np.uint32), np.arange(4), np.arange(4) + 2
    )
    assert hashes[0] == hashes[3] and len(set(hashes)) == 3


def test_merges_overlapping_and_adjacent_spans():
    spans = np.array([(2, 0, 3), (1, 9, 12), (1, 0, 5), (1, 1, 2), (1, 5, 7)])
    assert np.transpose(merge_spans(*spans.T)).tolist() == [
        [1, 0, 7],
        [1, 9, 12],
        [2, 0, 3],
    ]


def test_union_of_long_chain_uses_min_node_as_root():
    order = np.random.default_rng(0).permutation(1000)
    roots = np.arange(1001)
    union_nodes(roots, order[1:], order[:-1])
    assert roots.tolist() == [0] * 1000 + [1000]


def test_no_group_spans_two_batches():
    batches = [
        pa.record_batch({"key": np.int8(keys)}) for keys in ([1, 2], [], [2], [2, 3])
    ]
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"])
    ]
    assert rebatched == [[1], [2, 2, 2], [3]]
