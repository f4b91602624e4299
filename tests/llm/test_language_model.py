"""The model is a valid probability distribution and learns context that unigram counts miss."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.language_model import LanguageModel, _encode_tokens
from tallyhouse.llm.maxent import SEGMENT_SYMBOLS, MaxEnt
from tests.llm.corpora import (
    TEXT_SCHEMA,
    make_documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, make_df, collect_sorted


def test_next_symbol_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    counts = rng.zipf(1.5, 700)
    model = MaxEnt.untrained(counts, table_bits=10)
    symbols = rng.choice(700, 5000, p=counts / counts.sum())
    model.learn(np.sort(symbols), np.array([2000, 3000]), np.zeros(1024, np.float32))
    history = [5, 650, 9]
    continuations = np.array([[*history, symbol] for symbol in range(700)])
    gains = model.gains(continuations.ravel(), np.full(700, 4))
    gains -= model.gains(np.array(history), np.array([3]))
    assert gains.std() > 0.01
    assert (10**gains * counts / counts.sum()).sum() == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("distance", [1, 3])
def test_learns_dependency_on_earlier_word(spark, distance):
    def make_text(seed: int) -> list[str]:
        rng = random.Random(seed)
        word_ids = rng.choices(range(30), k=distance)
        while len(word_ids) < 100:
            follows_pattern = rng.random() < 0.8
            word_ids.append(
                word_ids[-distance] + 7 if follows_pattern else rng.randrange(30)
            )
        return [f"w{word_id % 30}" for word_id in word_ids]

    model = LanguageModel.fit(
        make_documents(spark, map(make_text, range(1500))), table_bits=14
    )
    held_out = [make_text(2000), random.Random(0).sample(make_text(2000), 100)]
    original, shuffled = (
        model.score(make_documents(spark, held_out)).orderBy("doc_id").collect()
    )
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < original.base_score < original.score - 40


def test_frequent_and_rare_token_counts_are_exact_for_edge_case_rows(spark):
    def tokenize(text: str | None) -> list[bytes]:
        return [*(text or "").encode().lower().split(), b""]

    counts = Counter(token for _, text in edge_case_rows() for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    rows = [*edge_case_rows(), (1, "Never SEEN bako BAKO")]
    train_df = with_conflicting_columns(make_df(spark, edge_case_rows(), TEXT_SCHEMA))
    model = LanguageModel.fit(train_df, symbols=50, table_bits=10)
    result = model.score(
        with_conflicting_columns(make_df(spark, rows, TEXT_SCHEMA))
    ).collect()
    freqs_by_doc = [
        (doc_id, [counts[token] for token in tokenize(text)]) for doc_id, text in rows
    ]
    expected = [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((c + 1) / smoothed_total) for c in freqs),
        )
        for doc_id, freqs in freqs_by_doc
    ]
    assert_same_rows([row[:4] for row in result], expected)
    assert all(-math.inf < row.score < 0 for row in result)


def test_handles_empty_training_set_and_empty_input(spark):
    model = LanguageModel.fit(make_df(spark, [], TEXT_SCHEMA), table_bits=8)
    assert collect_sorted(model.score(make_documents(spark, ["a b"]))) == [
        (0, 3, 0, 0.0, 0.0)
    ]
    assert model.score(make_df(spark, [], TEXT_SCHEMA)).collect() == []


def test_learns_dependencies_between_rare_words(spark):
    def make_text(seed: int) -> list[str]:
        pair_ids = random.Random(seed).choices(range(40), k=30)
        return [
            word
            for pair_id in pair_ids
            for word in ("the", f"left{pair_id}", f"right{pair_id}")
        ]

    train_df = make_documents(spark, map(make_text, range(600)))
    model = LanguageModel.fit(train_df, symbols=1, table_bits=14)
    words = make_text(2000)
    words[2::3] = words[2::3][::-1]
    held_out_df = make_documents(spark, [make_text(2000), words])
    original, swapped = model.score(held_out_df).orderBy("doc_id").collect()
    assert original.base_score == pytest.approx(swapped.base_score)
    assert swapped.score < original.score - 20

    tokens, counts = model.vocabulary.toArrow().combine_chunks().to_batches()[0].columns
    unigrams = pa.ListArray.from_arrays(range(len(tokens) + 1), tokens)
    gains = model.maxent.gains(
        *_encode_tokens(unigrams, model.frequent, model.rare_classes)
    )
    unigram_probs = (counts.to_numpy() + 1) / (
        model.train_tokens + model.distinct_tokens + 1
    )
    assert (10**gains * unigram_probs).sum() == pytest.approx(1, abs=1e-4)


def test_sequence_gain_is_independent_of_batch_position():
    symbols = np.random.default_rng(0).integers(300, size=7)
    model = MaxEnt.untrained(np.arange(1, 301), table_bits=10)
    model.weights[:] = np.random.default_rng(1).normal(size=model.weights.shape)
    gains = model.gains(
        np.tile(symbols, SEGMENT_SYMBOLS + 1), np.full(SEGMENT_SYMBOLS + 1, 7)
    )
    assert gains == pytest.approx(model.gains(symbols, np.array([7]))[0], abs=1e-4)


def test_rare_tokens_are_packed_into_few_shuffle_records(spark, settings, monkeypatch):
    def count_shuffle_records(job_group: str) -> int:
        tracker = spark.sparkContext.statusTracker()
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = {stage for job in jobs for stage in job.stageIds}
        return sum(
            context.statusStore().lastStageAttempt(s).shuffleWriteRecords()
            for s in stages
        )

    monkeypatch.setattr("tallyhouse.operators.joins.BROADCAST_FILE_BYTES", 0)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    words = [f"w{word_id}" for word_id in range(5000)]
    documents = make_documents(
        spark, [random.Random(n).choices(words, k=500) for n in range(200)]
    )
    model = LanguageModel.fit(documents, symbols=10, table_bits=8)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "scoring")
    try:
        scores = model.score(documents).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [row.n_known for row in scores] == [501] * 200
    assert 0 < count_shuffle_records("scoring") < 200 * 500 / 4
