"""Token lookups are exact, shuffle few rows and handle skewed token frequencies."""

import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from tallyhouse.llm import vocabulary
from tallyhouse.llm.vocabulary import join_tokens, score_known_tokens
from tests.support import assert_same_rows, make_df, collect_sorted

COUNTS = {"": 7, "é": 2, "a\x00b": 3, "a\xa0b": 4, "long" * 2000: 5}
COUNTS |= {f"w{n}": n + 1 for n in range(2000)}


def make_tokens_df(spark, texts: list[list[str]]):
    strings = join_tokens(pa.array(texts, pa.list_(pa.string()))).to_pylist()
    return make_df(spark, list(enumerate(strings)), "row long, tokens string")


def assert_matches_dict_lookup(spark, texts: list[list[str]]) -> None:
    counts = make_df(spark, list(COUNTS.items()), "token string, count long")
    log_counts = [
        [math.log10(COUNTS[token] + 1) for token in text if token in COUNTS]
        for text in texts
    ]
    expected = [
        (row, len(values), sum(values))
        for row, values in enumerate(log_counts)
        if values
    ]
    assert_same_rows(
        collect_sorted(score_known_tokens(make_tokens_df(spark, texts), counts)),
        expected,
    )


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_looks_up_edge_case_tokens_across_many_buckets(
    spark, settings, monkeypatch, batch_rows
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    monkeypatch.setattr(vocabulary, "BUCKET_BYTES", 8000)
    tokens = [*COUNTS, "e", "a", "long" * 1999, *(f"new{n}" for n in range(500))]
    texts = [random.Random(seed).choices(tokens, k=seed) for seed in range(100)]
    assert_matches_dict_lookup(spark, [*texts, tokens, [], [""], ["", ""], ["new"]])


def test_known_and_unknown_hot_tokens_are_not_double_counted(spark):
    texts = [["w7", "new", ""] * 100 + [f"w{n}"] for n in range(1000)]
    assert set(vocabulary._find_hot_tokens(make_tokens_df(spark, texts))) == {
        "w7",
        "new",
        "",
    }
    assert_matches_dict_lookup(spark, texts)


def test_hot_token_is_spread_across_buckets():
    batch = pa.record_batch({"tokens": ["the the the"] * 4000, "number": range(4000)})
    bucket_sizes = Counter()
    for packed_row in pa.Table.from_batches(
        vocabulary._pack_tokens(10, ["the"], [batch])
    ).to_pylist():
        bucket_sizes[packed_row["bucket"]] += len(packed_row["numbers"])
    assert bucket_sizes.total() == 12_000
    assert max(bucket_sizes.values()) < 1500
