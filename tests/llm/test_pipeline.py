"""Each pipeline stage removes only the injected test data that it targets."""

import pytest

from corpus_pipeline import STAGES, run
from tallyhouse.sources.scratch import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    apply_random_edits,
    random_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted


def test_stages_remove_expected_documents_and_preserve_extra_columns(spark, corpus_of):
    benchmark_item = random_words("item", 30)
    passage = random_words("passage", 60)
    texts = dict(enumerate(random_words(n, 200 + n) for n in range(100)))
    # Synthetic text, deliberately corrupted for this test.
    texts |= {
        n: [f"{word.upper()}!!" for word in random_words(n, 200)]
        for n in range(100, 130)
    }
    texts |= {200: texts[0], 201: [texts[1][0].title(), *texts[1][1:]]}
    texts |= {
        300: random_words(300, 150) + passage,
        301: passage + random_words(301, 150),
        302: texts[99][:200],
    }
    texts |= {
        400: random_words(400, 200) + benchmark_item,
        401: apply_random_edits(benchmark_item, 2, 0) + random_words(401, 200),
    }
    text_by_id = {n: " ".join(words) for n, words in texts.items()}
    corpus = corpus_of(
        documents=[
            (n, text, "xx", "abc"[n % 3], len(text)) for n, text in text_by_id.items()
        ],
        labels=[(n, int(n < 100)) for n in range(20, 120)],
        benchmark=[(1, " ".join(benchmark_item))],
    )

    docs = with_conflicting_columns(spark.read.parquet(f"{corpus}/documents.parquet"))
    input_dtypes, remaining_ids = docs.dtypes, set(texts)
    for (_, stage), removed_ids in zip(
        STAGES, [range(100, 130), [200, 201], [302], [400, 401]]
    ):
        docs, remaining_ids = materialize(
            stage(spark, docs, corpus)
        ), remaining_ids - set(removed_ids)
        assert docs.dtypes == input_dtypes and collect_sorted(
            docs.select("doc_id")
        ) == list(zip(sorted(remaining_ids)))
    text_by_id[301] = " ".join(random_words(301, 150))
    expected = [
        (n, text_by_id[n], len(text_by_id[n]), *["extra"] * len(CONFLICTING_COLUMNS))
        for n in sorted(remaining_ids)
    ]
    assert (
        collect_sorted(docs.select("doc_id", "text", "n_chars", *CONFLICTING_COLUMNS))
        == expected
    )

    stream = STAGES[-1][1](spark, docs, corpus).toPandas()
    words_per_share = sum(len(text_by_id[n].split()) for n in remaining_ids) / 6
    words_by_source = stream.groupby("source").words.sum()
    assert list(words_by_source) == pytest.approx(
        [words_per_share, 2 * words_per_share, 3 * words_per_share], abs=0.5
    )
    assert stream.position.is_monotonic_increasing
    assert list(stream.text) == [text_by_id[n] for n in stream.doc_id]


def test_every_stage_handles_edge_case_rows(spark, odd_corpus):
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    results = [collect_sorted(stage(spark, docs, odd_corpus)) for _, stage in STAGES]
    quality_filtered, deduplicated, *unchanged, sampled = results
    assert {104, 106} <= {row[0] for row in quality_filtered}
    assert [row[0] for row in deduplicated] == [100, 103, 104, 105, 106, None, None]
    assert unchanged == [collect_sorted(docs)] * 2
    assert sampled and {row[0] for row in sampled} <= {103, 104, 105, 106, None}


def test_empty_corpus_returns_empty_stream(spark, empty_corpus):
    assert run(spark, empty_corpus).collect() == []
