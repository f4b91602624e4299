"""Exact passage deduplication matches a brute-force sliding-window reference."""

import random

import pytest

from tallyhouse.llm import suffix_dedup
from tallyhouse.llm.suffix_dedup import remove_repeats
from tallyhouse.operators import joins
from tests.llm.corpora import (
    TEXT_SCHEMA,
    make_documents,
    edge_case_rows,
    random_words,
    split,
    with_conflicting_columns,
)
from tests.support import make_df, sort_rows, collect_sorted


def brute_force_dedup(texts: list[list[str]], window: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in texts:
        duplicate_positions = set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                duplicate_positions.update(range(start, start + window))
            seen.add(ngram)
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in duplicate_positions]
        )
    return deduplicated


def assert_matches_brute_force(spark, texts, window):
    result = (
        remove_repeats(make_documents(spark, texts), window).orderBy("doc_id").collect()
    )
    expected = brute_force_dedup(texts, window)
    assert [split(row.text) for row in result] == expected
    removed_counts = [
        len(before) - len(after) for before, after in zip(texts, expected)
    ]
    assert [row.removed_words for row in result] == removed_counts


@pytest.mark.parametrize("window, part_suffixes", [(3, 2000), (14, 2000), (14, 3)])
def test_matches_brute_force_on_two_word_vocabulary(
    spark, monkeypatch, window, part_suffixes
):
    monkeypatch.setattr(suffix_dedup, "PART_SUFFIXES", part_suffixes)
    rng = random.Random(window)
    texts = [rng.choices("ab", k=rng.randrange(150)) for _ in range(60)]
    assert_matches_brute_force(
        spark, texts + [["a"] * 300, ["a", "b", "c"] * 100], window
    )


def test_deduplicates_frequent_passage_with_broadcast_disabled(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(suffix_dedup, "PART_SUFFIXES", 8)
    monkeypatch.setattr(joins, "BROADCAST_FILE_BYTES", 0)
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    passage = random_words("shared", 70)
    texts = [
        random_words(n, n % 7)
        + (passage[n % 17 : 70 - n % 13] if n % 3 == 0 else [])
        + random_words(-n, 30)
        for n in range(150)
    ]
    assert_matches_brute_force(spark, texts, 50)


def test_requires_fifty_words_and_preserves_remaining_whitespace(spark):
    passage = random_words("passage", 50)
    full = " ".join(passage)
    truncated = " ".join(passage[1:])
    texts = [
        full,
        f"é\t{'\n'.join(passage)}  ü\n",
        f"one {truncated} two",
        f"Ende  {full}",
        full,
    ]
    assert collect_sorted(remove_repeats(make_documents(spark, texts))) == [
        (0, full, 0, []),
        (1, "é\tü\n", 50, [(1, 51)]),
        (2, texts[2], 0, []),
        (3, "Ende", 50, [(1, 51)]),
        (4, "", 50, [(0, 50)]),
    ]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    result = remove_repeats(
        with_conflicting_columns(make_df(spark, edge_case_rows(), TEXT_SCHEMA))
    )
    actual = collect_sorted(result.select("doc_id", "text", "removed_words", "spans"))
    assert actual == sort_rows((*row, 0, "extra") for row in edge_case_rows())


def test_handles_empty_input(spark):
    assert remove_repeats(make_df(spark, [], TEXT_SCHEMA)).collect() == []
