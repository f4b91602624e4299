"""Test that injected benchmark items are found with exact edit distances and clean data is kept."""

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import decontamination
from tallyhouse.llm.cgk import ItemIndex, MatchTolerance
from tallyhouse.llm.decontamination import find_contamination, decontaminate
from tests.llm.corpora import (
    TEXT_SCHEMA,
    make_documents,
    apply_random_edits,
    levenshtein,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
)
from tests.support import make_df, sort_rows, collect_sorted

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize(
    "edit_rate, least_recall", [(0, 1), (0.1, 0.98), (0.2, 0.93), (0.3, 0.9)]
)
def test_recall_against_exact_edit_distance(edit_rate, least_recall):
    items = [random_words(n, 5 + n % 60 + 150 * (n % 50 == 0)) for n in range(300)]
    texts = [
        random_words(f"a{n}", n % 9)
        + apply_random_edits(item, int(edit_rate * len(item)), n)
        + random_words(f"b{n}", n % 5)
        for n, item in enumerate(items)
    ]
    index = ItemIndex(np.arange(300), pa.array(map(" ".join, items)), MatchTolerance())
    matches = index.matches(pa.array(map(" ".join, texts))).to_pylist()
    num_within_tolerance = 0
    for n, (item, text, doc_matches) in enumerate(zip(items, texts, matches)):
        distance = levenshtein(item, text, anywhere=True)
        num_within_tolerance += distance <= len(item) // 5
        for match in doc_matches:
            assert (
                match["item_id"] == n and match["edits"] == distance <= len(item) // 5
            )
            assert levenshtein(item, text[match["start"] : match["end"]]) == distance
    assert sum(map(len, matches)) >= least_recall * num_within_tolerance > 0


def test_matching_ignores_case_and_punctuation_across_shards(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 200)
    item_a = random_words("one", 20)
    item_b = random_words("two", 30)
    items = [
        (7, " ".join(item_a)),
        (8, " ".join(item_b)),
        (8, " ".join(item_b)),
        (9, "Yes!"),
    ]
    texts = [
        "Well: " + ",\n".join(item_a).upper(),
        item_b + item_a + item_a,
        item_a[:10],
        item_a[10:],
        "oh, yes",
    ]
    matches_df = find_contamination(
        make_documents(spark, texts), make_df(spark, items, ITEM_SCHEMA)
    )
    expected = [(0, 7, 0, 1, 21), (1, 7, 0, 30, 50), (1, 8, 0, 0, 30), (4, 9, 0, 1, 2)]
    assert collect_sorted(matches_df) == expected


def test_edge_case_rows_are_dropped_only_for_matches_with_non_null_ids(spark):
    items = [(1, None), (2, " ?! "), (3, " ".join(random_words("long", 150_000)[-20:]))]
    items += [
        (4, " ".join(random_words("nameless", 20))),
        (None, " ".join(random_words("repeated", 20))),
    ]
    documents_df = with_conflicting_columns(
        make_df(spark, edge_case_rows(), TEXT_SCHEMA)
    )
    clean_df = decontaminate(documents_df, make_df(spark, items, ITEM_SCHEMA))
    assert clean_df.columns == documents_df.columns
    assert collect_sorted(clean_df.select("doc_id", "text")) == sort_rows(
        r for r in edge_case_rows() if r[0] != 104
    )


def test_handles_empty_documents_or_benchmark(spark):
    documents_df = make_documents(spark, ["a b c"])
    items_df = make_df(spark, [(1, "a b c")], ITEM_SCHEMA)
    assert find_contamination(documents_df.limit(0), items_df).collect() == []
    assert collect_sorted(decontaminate(documents_df, items_df.limit(0))) == [
        (0, "a b c")
    ]
