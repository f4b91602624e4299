"""The operators give the same results when every task that reads documents fails once."""

from tallyhouse.llm.fuzzy_dedup import PassageFinder
from tallyhouse.llm.language_model import LanguageModel
from tallyhouse.llm.simhash import near_duplicates
from tallyhouse.llm.suffix_dedup import remove_repeats
from tallyhouse.session import run_concurrently
from tests.llm.corpora import make_documents, apply_random_edits, random_words
from tests.support import assert_same_rows, collect_sorted
from tests.test_lost_work import fail_first_attempt


def unigram_scores(documents):
    return (
        LanguageModel.fit(documents, symbols=20, table_bits=8)
        .score(documents)
        .drop("score")
    )


def test_task_retries_do_not_change_results(spark):
    documents = make_documents(
        spark,
        [apply_random_edits(random_words(n % 5, 200), n % 3, n) for n in range(15)],
    )

    def assert_retry_safe(operator) -> None:
        assert_same_rows(
            collect_sorted(operator(fail_first_attempt(documents))),
            collect_sorted(operator(documents)),
        )

    operators = near_duplicates, remove_repeats, PassageFinder().remove, unigram_scores
    run_concurrently(spark, assert_retry_safe, operators)
