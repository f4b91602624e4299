"""Small test corpora with synthetic text generated from random syllables."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

TEXT_SCHEMA = "doc_id long, text string"
SYLLABLES = "ba ko mi ru sel tan vo ne dri lä".split()
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = """at cell chain codes content copies count document draws end epoch fingerprint head
    key links lot measures node of origin part passages place position predicted progress
    removed_spans removed_words row rule score seed size spans start target token verdict weights
    words _hot _salt""".split()


def random_words(seed, length: int, syllables: list[str] = SYLLABLES) -> list[str]:
    """Generate random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(length)]


def apply_random_edits(words: list[str], num_edits: int, seed) -> list[str]:
    """Return a copy with ``num_edits`` random word substitutions, deletions or insertions."""
    rng, words = random.Random(str(seed)), list(words)
    for i in range(num_edits):
        position = rng.randrange(len(words))
        edit_type = rng.randrange(3)
        words[position : position + (edit_type < 2)] = (
            [f"new{seed}x{i}"] if edit_type else []
        )
    return words


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark: SparkSession, texts) -> DataFrame:
    """Build a multi-partition DataFrame from texts or word lists, with IDs starting at 0."""
    joined_texts = [
        " ".join(text) if isinstance(text, list) else text for text in texts
    ]
    return make_df(spark, list(enumerate(joined_texts)), TEXT_SCHEMA).repartition(3)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blank and very long texts, unusual characters and a duplicate."""
    duplicate_row = (106, " ".join(random_words("repeated", 80)))
    return [
        (100, None),
        (101, ""),
        (102, " \t\r\n\x0b\x0c"),
        (103, "x" * 200_000),
        (104, " ".join(random_words("long", 150_000))),
        (105, "İstanbul\u00a0ÉCOLE \x00 \x1c 東京 🙂 12"),
        duplicate_row,
        duplicate_row,
        (None, " ".join(random_words("nameless", 80))),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def levenshtein(source, target, anywhere: bool = False) -> int:
    """Return the edit distance to ``target``, or to its best-matching substring if ``anywhere``."""
    row = [0 if anywhere else j for j in range(len(target) + 1)]
    for i, source_word in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_word in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_word != target_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]
