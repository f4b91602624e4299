"""Cross-parsing counts phrases exactly and distinguishes synthetic languages."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.language_id import (
    LanguageIdentifier,
    count_phrases,
    pack_transitions,
    build_suffix_automaton,
)
from tests.llm.corpora import (
    SYLLABLES,
    TEXT_SCHEMA,
    make_documents,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

LABELLED_SCHEMA = "text string, lang string"
# The first two languages use the same letters, so only letter order distinguishes them.
LANGUAGES = {
    "aa": SYLLABLES,
    "bb": [syllable[::-1] for syllable in SYLLABLES],
    "cc": "да ко ми ру".split(),
}


@settings(deadline=None, database=None)
@given(st.text("abcé", max_size=300), st.text("abcdé", min_size=1, max_size=80))
def test_phrase_count_matches_greedy_longest_match_parsing(reference, text):
    reference = reference.encode()
    text = text.encode()
    start = num_phrases = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in reference:
            end += 1
        start, num_phrases = end, num_phrases + 1
    padded_bytes = np.array([*text, 0, 0], np.uint32)[:, None]
    assert count_phrases(
        pack_transitions(build_suffix_automaton(reference)), padded_bytes
    ).tolist() == [num_phrases]


def test_identifies_unseen_texts_with_imbalanced_training_data(spark):
    example_counts = {"aa": 300, "bb": 10, "cc": 30}
    rows = [
        (" ".join(random_words(n, 60, LANGUAGES[lang])), lang)
        for lang, count in example_counts.items()
        for n in range(count)
    ]
    rows += [("a", "tiny"), (None, "none"), ("123", "digits"), ("unlabelled", None)]
    identifier = LanguageIdentifier.fit(
        make_df(spark, rows, LABELLED_SCHEMA), pieces_per_language=100
    )
    assert identifier.languages == ["aa", "bb", "cc", "tiny"]

    labels = list(LANGUAGES) * 30
    texts = [
        " ".join(random_words(-n - 1, 8, LANGUAGES[lang])).upper()
        for n, lang in enumerate(labels)
    ]
    texts.append(
        random_words("opening", 500, LANGUAGES["cc"])
        + random_words("body", 5000, LANGUAGES["bb"])
    )
    predictions = (
        identifier.identify(make_documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.lang_pred for row in predictions] == [*labels, "bb"]
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_handles_edge_case_rows_and_tied_languages(spark):
    text = " ".join(random_words(0, 100))
    examples = [(text, "zz"), (text, "aa"), (text, "aa")]
    labelled = with_conflicting_columns(make_df(spark, examples, LABELLED_SCHEMA))
    documents = with_conflicting_columns(
        make_df(spark, [*edge_case_rows(), (107, "12 … 🙂")], TEXT_SCHEMA)
    )
    for row in LanguageIdentifier.fit(labelled).identify(documents).collect():
        has_letters = any(character.isalpha() for character in row.text or "")
        assert (row.lang_pred, row.score) == (
            ("aa", 0.5) if has_letters else ("und", 0.0)
        )


def test_handles_empty_training_set_and_empty_input(spark):
    identifier = LanguageIdentifier.fit(make_df(spark, [], LABELLED_SCHEMA))
    assert collect_sorted(identifier.identify(make_documents(spark, ["abc"]))) == [
        (0, "abc", "und", 0.0)
    ]
    assert identifier.identify(make_df(spark, [], TEXT_SCHEMA)).collect() == []
