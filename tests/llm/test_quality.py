"""The additive model learns shape functions and interactions; the classifier rejects low-quality text."""

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm.additive_model import AdditiveModel
from tallyhouse.llm.quality import FEATURES, QualityClassifier, measures
from tests.llm.corpora import (
    TEXT_SCHEMA,
    make_documents,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

LABEL_SCHEMA = "doc_id long, quality int"


def accuracy(label_fn, pairs: int) -> float:
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = label_fn(*features.T).astype(int)
    model = AdditiveModel.fit(features[:3000], labels[:3000], pairs)
    return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])


def test_main_effect_learns_an_interval():
    assert accuracy(lambda a, b, c, d: abs(b) < 0.7, pairs=0) > 0.98


def test_xor_requires_pairwise_interaction():
    def xor(a, b, c, d):
        return (b > 0.2) != (d > -0.2)

    assert accuracy(xor, pairs=0) < 0.7 and accuracy(xor, pairs=1) > 0.95


def test_features_match_hand_computed_values():
    actual = dict(zip(FEATURES, measures(pa.array(["Ab", "Ab Ab Ab Ab\n12$."]))[1]))
    expected = {
        "capitals": 4 / 16,
        "digits": 2 / 16,
        "symbols": 1 / 16,
        "line_breaks": 1 / 16,
    }
    expected |= {
        "words": 5,
        "word_length": 2.4,
        "distinct_words": 0.4,
        "doubled_words": 0.6,
    }
    expected |= {"commonest_word": 0.6, "repeated_triples": 0.2, "repeated_runs": 0}
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_classifier_fit_on_bounded_sample_rejects_held_out_corrupted_text(spark):
    # The low-quality examples are synthetic text, deliberately corrupted for this test.
    corruptions = [
        lambda words: [word.upper() + "!!" for word in words],
        lambda words: words[:3] * 30,
        lambda words: words + [f"{word} |" for word in words],
    ]
    texts = [random_words(n, 30 + n % 90) for n in range(600)]
    texts = [
        words if n % 4 else corruptions[n % 3](words) for n, words in enumerate(texts)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(400)] + [
        (5, None),
        (None, 0),
        (900, 0),
        (6, 7),
    ]
    documents = make_documents(spark, texts)
    labels = make_df(spark, labels, LABEL_SCHEMA)
    classifier = QualityClassifier.fit(documents, labels, max_examples=200)
    scored = classifier.score(documents).orderBy("doc_id").collect()
    assert [row.predicted for row in scored[400:]] == [
        int(n % 4 > 0) for n in range(400, 600)
    ]
    retrained = QualityClassifier.fit(
        documents.repartition(5), labels, max_examples=200
    )
    assert retrained.score(documents).orderBy("doc_id").collect() == scored


def test_fits_and_scores_edge_case_rows(spark):
    documents = with_conflicting_columns(make_df(spark, edge_case_rows(), TEXT_SCHEMA))
    labels = make_df(
        spark, [(n, int(n > 103)) for n in [*range(100, 107), 106]], LABEL_SCHEMA
    )
    scored = QualityClassifier.fit(documents, labels).score(documents).collect()
    scores = {row.text: row.score for row in scored}
    assert len(scored) == len(edge_case_rows()) and scores[None] == scores[""] < 0.3
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )


def test_handles_empty_training_set_and_empty_input(spark):
    classifier = QualityClassifier.fit(
        make_df(spark, [], TEXT_SCHEMA), make_df(spark, [], LABEL_SCHEMA)
    )
    assert collect_sorted(classifier.score(make_documents(spark, ["a"]))) == [
        (0, "a", 0.5, 1)
    ]
    assert classifier.score(make_df(spark, [], TEXT_SCHEMA)).collect() == []
