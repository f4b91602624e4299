"""Fuzzy deduplication finds injected near-duplicate passages and reports valid edit counts."""

import random
from itertools import combinations, pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import fuzzy_dedup
from tallyhouse.llm.alignment import (
    GAP_COST,
    find_collinear_chains,
    edit_distance,
    extend_alignment,
)
from tallyhouse.llm.fuzzy_dedup import PassageFinder
from tallyhouse.llm.surroundings import SeedContexts
from tests.llm.corpora import (
    TEXT_SCHEMA,
    make_documents,
    apply_random_edits,
    levenshtein,
    edge_case_rows,
    random_words,
    split,
    with_conflicting_columns,
)
from tests.support import make_df, sort_rows, collect_sorted

sequences = st.lists(st.integers(0, 2), max_size=40)


def pad_with_unique_words(passage: list[str], prefix, margin: int) -> list[str]:
    """Pad both sides of a passage with unique words so that no match can extend by chance."""
    padding = [f"{prefix}-{pos}" for pos in range(2 * margin)]
    return padding[:margin] + passage + padding[margin:]


@settings(deadline=None, database=None)
@given(sequences, sequences)
def test_edit_distance_and_extension_match_reference_levenshtein(left, right):
    assert edit_distance(left, right) == levenshtein(left, right)
    left_end, right_end, edits = extend_alignment(left, right, 0, 0, 0.8)
    assert edits == levenshtein(left[:left_end], right[:right_end]) <= 0.2 * left_end


@pytest.mark.parametrize("seed", range(20))
def test_first_collinear_chain_has_highest_score(seed):
    rng = random.Random(seed)
    matches = [(40 * i, rng.randrange(300), rng.randrange(30)) for i in range(8)]

    def score(chain) -> float:
        total = sum(matches[index][2] + 5 for index in chain)
        for (x, y, extent), (next_x, next_y, _) in pairwise(
            matches[index] for index in chain
        ):
            total -= (
                GAP_COST * (next_x - x + next_y - y - 2 * extent)
                if next_y > y + extent
                else 1e9
            )
        return total

    chains = list(find_collinear_chains(matches, seed_words=5, max_gap=1000))
    best_score = max(
        score(chain) for size in range(1, 9) for chain in combinations(range(8), size)
    )
    assert score(chains[0]) == pytest.approx(best_score)
    assert sorted(sum(chains, [])) == list(range(8))


def test_removes_only_near_duplicate_passages(spark):
    passages = [random_words(f"passage{n}", 100 + n) for n in range(60)]
    texts = [
        pad_with_unique_words(passage, n, 40) for n, passage in enumerate(passages)
    ]
    copies = [
        apply_random_edits(passage, n % 11, n) for n, passage in enumerate(passages)
    ]
    texts += [
        pad_with_unique_words(copy, f"copy{n}", 30) for n, copy in enumerate(copies)
    ]
    result = (
        PassageFinder().remove(make_documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [split(row.text) for row in result[:60]] == texts[:60]
    assert sum(row.removed_words for row in result) > 0.95 * sum(map(len, copies))
    for row, words in zip(result[60:], texts[60:]):
        assert split(row.text)[:30] + split(row.text)[-30:] == words[:30] + words[-30:]
        for match in row.passages:
            duplicate = words[match.start : match.end]
            origin = texts[match.origin_id][match.origin_start : match.origin_end]
            assert match.origin_id == row.doc_id - 60 and len(duplicate) >= 50
            assert (
                levenshtein(duplicate, origin)
                <= match.edits
                <= 0.2 * max(len(duplicate), len(origin))
            )


def test_handles_short_dissimilar_reordered_repeated_and_repetitive_passages(spark):
    first = random_words("one", 60)
    second = random_words("two", 60)
    filler = random_words("filler", 45)
    texts = [
        first + second,
        first[:49],
        first[:20] + filler[:25] + first[45:],
        second + first,
        first + filler + first,
    ]
    texts += [["la"] * 400, ["la"] * 400]
    result = (
        PassageFinder().remove(make_documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [split(row.text) for row in result] == [*texts[:3], [], filler, texts[5], []]


def test_copies_split_across_partitions_match_same_origin(spark, monkeypatch, settings):
    monkeypatch.setattr(fuzzy_dedup, "PART_EXCERPTS", 10)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    texts = [
        pad_with_unique_words(random_words("shared", 50), n, 10) for n in range(100)
    ]
    matches = PassageFinder().passages(make_documents(spark, texts))
    assert collect_sorted(matches) == [(n, 0, 10, 60, 10, 60, 0) for n in range(1, 100)]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    result = PassageFinder().remove(
        with_conflicting_columns(make_df(spark, edge_case_rows(), TEXT_SCHEMA))
    )
    actual = collect_sorted(result.select("doc_id", "text", "removed_words", "seed"))
    assert actual == sort_rows((*row, 0, "extra") for row in edge_case_rows())


def test_handles_empty_input(spark):
    assert PassageFinder().remove(make_df(spark, [], TEXT_SCHEMA)).collect() == []


def test_finds_duplicate_when_every_seed_first_occurs_in_another_document(spark):
    passage = random_words("passage", 50)
    prefix = random_words("rest", 30)
    phrases = [passage[start : start + 5] for start in range(46)]
    texts = [*phrases, passage, prefix + passage]
    deduplicated = PassageFinder().remove(make_documents(spark, texts))
    expected = map(" ".join, [*phrases, passage, prefix])
    assert collect_sorted(deduplicated.select("doc_id", "text")) == list(
        enumerate(expected)
    )


@pytest.mark.parametrize("slice_places", [3, fuzzy_dedup.SLICE_PLACES])
def test_partial_copies_do_not_mask_full_duplicates(spark, monkeypatch, slice_places):
    monkeypatch.setattr(fuzzy_dedup, "SLICE_PLACES", slice_places)
    texts = []
    for size in range(20, 50):
        # Use distinct words; otherwise a fragment could align with 50 words of the full passage.
        passage = [f"word{size}x{pos}" for pos in range(60)]
        fragments = [
            passage[start : start + size]
            for start in [*range(0, 60 - size, 4), 60 - size]
        ]
        texts += [*fragments, passage, *fragments, passage, *fragments, passage]
    texts = [pad_with_unique_words(text, n, n % 7) for n, text in enumerate(texts)]
    first_seen, expected = {}, set()
    for n, words in enumerate(texts):
        for start in range(len(words) - 49):
            if first_seen.setdefault(tuple(words[start : start + 50]), n) < n:
                expected |= {(n, pos) for pos in range(start, start + 50)}
    matches = PassageFinder().passages(make_documents(spark, texts)).collect()
    actual = {(row.doc_id, pos) for row in matches for pos in range(row.start, row.end)}
    assert len(actual) == len(expected) == 30 * 2 * 60
    assert actual == expected
    for row in matches:
        origin = texts[row.origin_id][row.origin_start : row.origin_end]
        assert (
            row.origin_id < row.doc_id
            and texts[row.doc_id][row.start : row.end] == origin
        )


@pytest.mark.parametrize("similarity", [0.5, 0.8])
def test_frequent_seed_matches_earliest_aligning_occurrence(similarity):
    contexts = SeedContexts(2, 8, 13, similarity)
    rng = np.random.default_rng(0)
    codes = rng.integers(1, 30, (12, contexts.width), np.uint32)[
        rng.integers(12, size=90)
    ]
    codes[:, 6:12] = range(1, 7)
    for row in codes:
        for side in row[7::-1], row[10:]:
            pos = rng.integers(8)
            side[pos:] = np.roll(side[pos:], rng.integers(-1, 2))
            side[rng.integers(8)] = rng.integers(1, 30)
            side[rng.integers(4, 20) :] = 0
    rows = codes.tolist()

    def list_extensions(a: list[int], b: list[int]) -> list[tuple[int, int, int]]:
        endpoints = [
            (x + 1, y + 1) for x, y in product(range(8), range(8)) if a[x] == b[y] != 0
        ]
        return [(x, y, levenshtein(a[:x], b[:y])) for x, y in [(0, 0), *endpoints]]

    def is_similar(a: list[int], b: list[int]) -> bool:
        extension_pairs = product(
            list_extensions(a[7::-1], b[7::-1]), list_extensions(a[10:], b[10:])
        )
        return any(
            x >= 13 and edits <= (1 - similarity) * max(x, y) + 1e-9
            for x, y, edits in (
                map(sum, zip(*sides, (2, 2, 0))) for sides in extension_pairs
            )
        )

    expected = {
        n: m
        for n in range(90)
        for m in reversed(range(n))
        if is_similar(rows[n], rows[m])
    }
    matches = contexts.passages(
        np.zeros(90, int), np.arange(90), np.ones(90, bool), codes
    )
    matches = np.hstack(list(matches)).T.tolist()
    assert sorted((n, m) for n, m, *_ in matches) == sorted(expected.items())
    for n, m, start, end, origin_start, origin_end, edits in matches:
        origin = rows[m][8 + origin_start : 8 + origin_end]
        assert levenshtein(rows[n][8 + start : 8 + end], origin) <= edits


def test_finds_all_duplicates_near_similarity_threshold(spark):
    texts, lengths = [], []
    for length in range(50, 101):
        interior, rng = range(1, length - 1), random.Random(length)
        evenly_spaced = [interior[step - 2 :: step] for step in (5, 6, 7)]
        for edit_positions in *evenly_spaced, rng.sample(interior, length // 5):
            passage = [f"word{len(texts)}x{pos}" for pos in range(length)]
            copy = [
                f"new{word}" if pos in edit_positions else word
                for pos, word in enumerate(passage)
            ]
            texts += [
                pad_with_unique_words(passage, len(texts), 20),
                pad_with_unique_words(copy, len(texts) + 1, 20),
            ]
            lengths.append(length)
    result = (
        PassageFinder().remove(make_documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.removed_words >= 50 for row in result] == [False, True] * len(lengths)
    assert sum(row.removed_words for row in result) > 0.95 * sum(lengths)
    for row, words in zip(result, texts):
        for match in row.passages:
            duplicate = words[match.start : match.end]
            origin = texts[match.origin_id][match.origin_start : match.origin_end]
            assert 20 <= match.start and match.end <= len(words) - 20
            assert (
                levenshtein(duplicate, origin)
                <= match.edits
                <= 0.2 * max(len(duplicate), len(origin))
            )


def test_batching_and_bucketing_do_not_change_results(spark, monkeypatch):
    passages = [[f"word{n}x{pos}" for pos in range(60)] for n in range(4)]
    texts = [
        text for words in passages for text in (words[:40], words[20:], words, words)
    ]
    batch_sizes = []
    original_earliest = PassageFinder._earliest

    def spy_earliest(finder, positions, documents):
        batch_sizes.append(positions.count())
        return original_earliest(finder, positions, documents)

    monkeypatch.setattr(PassageFinder, "_earliest", spy_earliest)
    monkeypatch.setattr(fuzzy_dedup, "BUCKET_BYTES", 2000)
    monkeypatch.setattr(fuzzy_dedup, "LEAST_WAVE_BYTES", 100_000)
    matches = PassageFinder().passages(make_documents(spark, texts))
    assert collect_sorted(matches) == [
        (4 * n + 3, 4 * n + 2, 0, 60, 0, 60, 0) for n in range(4)
    ]
    assert len(batch_sizes) > 1 and max(batch_sizes) < 0.7 * sum(batch_sizes)


@pytest.mark.parametrize("similarity", [0.5, 0.8, 0.9])
def test_shared_seeds_pass_density_filter_in_both_passages(similarity):
    contexts = SeedContexts(4, 50, 50, similarity)
    rng = random.Random(0)
    for _ in range(500):
        original = list(range(rng.randint(50, 80)))
        edited, step = original.copy(), round(1 / (1 - similarity))
        edits = len(original) // step
        for pos in sorted(
            rng.choice([original[3::step][:edits], rng.sample(original, edits)])
        )[::-1]:
            edited[pos : pos + 1] = rng.choice([[], [-1], [-1, pos]])
        ngrams = [
            [tuple(text[pos : pos + 4]) for pos in range(len(text) - 3)]
            for text in (original, edited)
        ]
        for source, target in ngrams, ngrams[::-1]:
            assert contexts.crowded(
                np.flatnonzero([ngram in target for ngram in source])
            ).all()


def test_density_filter_rejects_sparse_seeds():
    positions = np.array([0, *range(200, 206), *range(400, 407), *range(600, 900, 8)])
    assert positions[SeedContexts(4, 50, 50, 0.8).crowded(positions)].tolist() == list(
        range(400, 407)
    )


def test_context_of_common_line_is_not_shuffled_once_per_seed(spark, monkeypatch):
    line = [f"word{pos}" for pos in range(25)]
    texts = [pad_with_unique_words(line, n, 60 + n) for n in range(30)]
    shuffled_word_counts = []
    original_in_tiles = fuzzy_dedup.in_tiles

    def spy_in_tiles(df, slice_rows):
        shuffled_word_counts.extend(len(row.codes) // 4 for row in df.collect())
        return original_in_tiles(df, slice_rows)

    monkeypatch.setattr(fuzzy_dedup, "in_tiles", spy_in_tiles)
    assert PassageFinder().passages(make_documents(spark, texts)).collect() == []
    assert 0 < sum(shuffled_word_counts) < 2 * sum(map(len, texts))


def test_additional_batches_do_not_refetch_text(spark, monkeypatch):
    words = [f"word{pos}" for pos in range(60)]
    fetches = []
    original_with_excerpts = fuzzy_dedup.with_excerpts

    def spy_with_excerpts(spans, documents, **options):
        fetches.append(spans.columns)
        return original_with_excerpts(spans, documents, **options)

    monkeypatch.setattr(fuzzy_dedup, "with_excerpts", spy_with_excerpts)
    monkeypatch.setattr(fuzzy_dedup, "LEAST_WAVE_BYTES", 30_000)
    matches = PassageFinder().passages(
        make_documents(spark, [words[:40], words[20:], words, words])
    )
    assert collect_sorted(matches) == [(3, 2, 0, 60, 0, 60, 0)]
    assert len(fetches) == 2


def test_skips_alignment_for_repeated_word_runs_below_min_length(monkeypatch):
    contexts = SeedContexts(4, 50, 50, 0.8)
    codes = 2 + np.arange(45 * contexts.width, dtype=np.uint32).reshape(45, -1)
    for length, row in enumerate(codes, 4):
        row[50 : 50 + length] = 1
    monkeypatch.setattr(
        SeedContexts, "aligned", lambda *_: pytest.fail("aligned in vain")
    )
    assert not list(
        contexts.passages(np.zeros(45, int), np.arange(45), np.ones(45, bool), codes)
    )


def make_variants(
    contexts: SeedContexts, num_rows: int, num_lanes: int, vocab_size: int
) -> np.ndarray:
    """Build rows with identical seeds and randomly edited, truncated context on both sides."""
    rng, codes = random.Random(vocab_size), []
    sides = [rng.choices(range(1, vocab_size), k=contexts.reach) for _ in range(2)]
    for _ in range(num_rows):
        left, right = (side[: rng.randrange(2 * contexts.reach)] for side in sides)
        for side in left, right:
            for _ in range(rng.randrange(contexts.reach // 3)):
                pos = rng.randrange(contexts.reach)
                inserted = rng.choices(range(1, vocab_size), k=rng.randrange(3))
                side[pos : pos + rng.randrange(3)] = inserted
            side[:] = (side + [0] * contexts.reach)[: contexts.reach]
        codes.append([*left[::-1], *range(1, contexts.seed_words + num_lanes), *right])
    return np.array(codes, np.uint32)


@pytest.mark.parametrize("similarity", [0.3, 0.5, 0.7, 0.8, 0.9, 1.0])
@pytest.mark.parametrize("vocabulary", [3, 2**32])
def test_prefilters_have_no_false_negatives(similarity, vocabulary):
    contexts = SeedContexts(4, 20, 20, similarity)
    left, right = np.split(make_variants(contexts, 4000, 1, vocabulary), 2)
    aligned_indices, _ = contexts.aligned(left, right)
    assert 0 < len(aligned_indices) < len(left)
    assert (contexts.share_words(left, right) & contexts.may_align(left, right))[
        aligned_indices
    ].all()


@pytest.mark.parametrize("vocabulary", [4, 2**32])
def test_seeds_sharing_a_context_row_match_per_seed_alignment(vocabulary):
    contexts = SeedContexts(4, 50, 50, 0.8)
    num_lanes = 5
    rng = np.random.default_rng(0)
    codes, groups, ids = make_variants(contexts, 80, num_lanes, vocabulary), *np.divmod(
        np.arange(80) // 2, 20
    )
    seed_mask = rng.random((80, num_lanes)) < 0.7
    query_mask = seed_mask & (rng.random(seed_mask.shape) < 0.7)
    expected = []
    for row, lane in np.argwhere(query_mask):
        candidates = np.flatnonzero(
            seed_mask[:, lane] & (groups == groups[row]) & (ids < ids[row])
        )
        if len(candidates):
            words = codes[:, lane : lane + contexts.width]
            aligned_indices, spans = contexts.aligned(
                words[[row] * len(candidates)], words[candidates]
            )
            for origin in candidates[aligned_indices[:1]]:
                expected.append(
                    [row * num_lanes + lane, origin * num_lanes + lane, *spans[:, 0]]
                )
    actual = np.hstack(
        list(contexts.passages(groups, ids, query_mask, codes, seed_mask))
    )
    assert expected and sorted(actual.T.tolist()) == expected
