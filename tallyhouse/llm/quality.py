"""Score text quality with an additive model over surface features.

The features are language-independent: character classes, word and line lengths, and the amount
of repetition within a text.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.additive_model import AdditiveModel
from tallyhouse.llm.arrays import changes, run_bounds
from tallyhouse.llm.words import Words, make_text_udf

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "small_letters": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "digits": string.digits.encode(),
    "stops": b".,",
    "symbols": string.punctuation.encode().translate(None, b".,"),
    "spaces": b" \t",
    "line_breaks": b"\n",
}
FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "words",
    "word_length",
    "word_length_spread",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_triples",
    "repeated_runs",
)
NGRAM_WORDS = 8


@dataclass(frozen=True)
class QualityClassifier:
    """An additive quality model whose lookup tables are keyed by index into ``FEATURES``."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_examples: int = 30_000
    ) -> "QualityClassifier":
        """Train on the binary ``quality`` in ``labels``, joined to ``documents`` on ``doc_id``.

        At most ``max_examples`` labelled documents are sampled by id hash. Labels other than 0 or
        1, and labels with no matching document, are ignored. If there are no labels, every score
        is 0.5.
        """
        sample_key = F.xxhash64("doc_id")
        sampled_labels = (
            labels.select("doc_id", "quality")
            .filter(F.col("quality").isin(0, 1))
            .join(documents.select("doc_id"), "doc_id", "semi")
            .distinct()
            .orderBy(sample_key, "quality")
            .limit(max_examples)
        )
        features_col = make_text_udf(_compute_feature_arrays, "array<double>")(
            "text"
        ).alias("measures")
        examples = (
            documents.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .select(sample_key.alias("lot"), "quality", features_col)
            .orderBy("lot", "quality", "measures")
            .limit(max_examples)
            .toArrow()
        )
        features = examples["measures"].combine_chunks().flatten().to_numpy()
        targets = examples["quality"].to_numpy()
        return cls(AdditiveModel.fit(features.reshape(-1, len(FEATURES)), targets))

    def score(self, documents: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score`` (probability of quality 1) and ``predicted`` (1 if ``score >= threshold``).

        Only ``text`` is used. A null text is scored as an empty one, whose features are all 0.
        """
        score = make_text_udf(self._scores, "double")("text")
        predicted = (score >= threshold).cast("int")
        return documents.withColumns({"score": score, "predicted": predicted})

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.model.probabilities(measures(texts)))


def _compute_feature_arrays(texts: pa.Array) -> pa.Array:
    offsets = np.arange(len(texts) + 1) * len(FEATURES)
    return pa.ListArray.from_arrays(offsets, measures(texts).ravel())


def measures(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, computed over the full text."""
    words = Words(texts)
    features = _compute_byte_features(words) | _compute_word_features(words)
    return np.column_stack([features[name] for name in FEATURES])


def _compute_byte_features(words: Words) -> dict[str, np.ndarray]:
    counts = [
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        for text in words.texts
    ]
    counts = np.reshape(counts, (-1, 256))
    freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    entropy = -(freqs * np.log2(np.maximum(freqs, 1e-12))).sum(axis=1)
    class_freqs = {
        name: freqs[:, list(chars)].sum(axis=1) for name, chars in _BYTE_CLASSES.items()
    }
    return class_freqs | {"byte_entropy": entropy}


def _compute_word_features(words: Words) -> dict[str, np.ndarray]:
    word_text_idx = words.owners
    n_texts = len(words.counts)

    def average_per_word(
        text_idx: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_idx, values, n_texts) / np.maximum(words.counts, 1)

    def compute_repeat_ratio(size: int) -> np.ndarray:
        text_idx, counts = _count_ngrams(words, size)
        return average_per_word(text_idx, counts - 1)

    lengths = words.ends - words.starts
    mean = average_per_word(word_text_idx, lengths)
    text_idx, counts = _count_ngrams(words, 1)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, text_idx, counts - 1)
    return {
        "words": words.counts,
        "word_length": mean,
        "word_length_spread": average_per_word(
            word_text_idx, np.abs(lengths - mean[word_text_idx])
        ),
        "distinct_words": average_per_word(text_idx),
        "commonest_word": max_repeats / np.maximum(words.counts, 1),
        "doubled_words": average_per_word(
            word_text_idx[~changes(word_text_idx, words.hashes)]
        ),
        "repeated_triples": compute_repeat_ratio(3),
        "repeated_runs": compute_repeat_ratio(NGRAM_WORDS),
    }


def _count_ngrams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and count of each distinct ``size``-word n-gram in each text."""
    hashes = words.gram_hashes(size)
    text_idx = words.owners[: len(hashes)]
    keys = np.sort(
        (text_idx.view(np.uint64) << 40 | hashes >> 24)[
            text_idx == words.owners[size - 1 :]
        ]
    )
    bounds = run_bounds(changes(keys))
    return (keys[bounds[:-1]] >> 40).view(np.int64), np.diff(bounds)
