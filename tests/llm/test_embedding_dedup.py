"""Test that spherical cap filters find the same near-duplicates as an all-pairs comparison."""

import math

import numpy as np
import pytest

from tallyhouse.llm import embedding_dedup
from tallyhouse.llm.embedding_dedup import ProductCode, find_near_duplicate_vectors
from tests.llm.corpora import with_conflicting_columns
from tests.support import make_df, sort_rows, collect_sorted

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def test_list_decoding_returns_all_codewords_above_threshold():
    rng = np.random.default_rng(0)
    code = ProductCode.drawn(rng, 16, 12)
    vectors = l2_normalize(rng.normal(size=(50, 48)))
    scores_a, scores_b, scores_c = code.scores(vectors)
    dot_products = (
        scores_a[:, :, None, None]
        + scores_b[:, None, :, None]
        + scores_c[:, None, None, :]
    )
    expected = np.nonzero(dot_products.reshape(50, -1) >= 0.35)
    assert len(expected[0]) > 100 and np.array_equal(
        code.decode(vectors, 0.35), expected
    )


@pytest.mark.parametrize("slice_rows", [1000, 25])
def test_matches_brute_force_with_skewed_clusters(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(embedding_dedup, "SLICE_ROWS", slice_rows)
    rng = np.random.default_rng(1)
    centroids = l2_normalize(rng.normal(size=(60, 32)))[
        np.maximum(rng.integers(-30, 60, 300), 0)
    ]
    vectors = centroids + rng.normal(size=centroids.shape) * 0.028
    vectors = np.vstack([vectors, vectors[:20], 3 * vectors[:10]])
    labels = rng.choice([0, 0, 0, 1], len(vectors))
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    reachable = adjacency.astype(float)
    for _ in range(9):
        reachable = np.sign(reachable @ reachable)
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    result_df = find_near_duplicate_vectors(
        make_df(spark, rows, VECTOR_SCHEMA), recall=0.9999999
    )
    assert collect_sorted(result_df) == [
        (n, match_count - 1, component_id, n == component_id)
        for n, (match_count, component_id) in enumerate(
            zip(adjacency.sum(axis=1), reachable.argmax(axis=1))
        )
    ]


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    base, orthogonal = l2_normalize(np.random.default_rng(2).normal(size=(2, 1000, 64)))
    orthogonal = l2_normalize(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )
    cosines = np.repeat([0.98001, 0.97999], 500)[:, None]
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    rows = [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    match_counts = [
        row[1]
        for row in collect_sorted(
            find_near_duplicate_vectors(make_df(spark, rows, VECTOR_SCHEMA))
        )
    ]
    assert sum(match_counts[:500]) >= 498 and sum(match_counts[500:1000]) == 0


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(12, [1.0, 2.0], None), (13, [1.0, 2.0], None), (14, [1.0, 2.0, 0.0], 1)]
    rows += [(None, [1.0, 2.0], 1), *[(15, [1.0, 2.0], 1)] * 2, (16, [1e300, 2e300], 1)]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(make_df(spark, rows, VECTOR_SCHEMA))
    )
    singletons = [(n, 0, n, True) for n in [*range(15), None]]
    assert collect_sorted(result_df) == sort_rows(
        singletons + [(15, 2, 15, True)] * 2 + [(16, 2, 15, False)]
    )


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_vectors(make_df(spark, [], VECTOR_SCHEMA)).collect() == []
    )
