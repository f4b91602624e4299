"""Score texts with a hashed maximum-entropy language model trained on the cluster.

Texts are ASCII-lowercased, split into words and terminated with an end-of-sequence (EOS) token.
All tokens are counted exactly, and the most frequent become the model's symbols. Rare tokens are
bucketed into classes by prefix and hash. Within a class, a token's probability is proportional to
its add-one smoothed count, and all unseen tokens count as a single unknown token. Context features
distinguish all tokens, however rare.

Training uses iterative parameter mixing (McDonald, Hall and Mann, NAACL 2010). In each phase, every
task runs SGD on its partition of that phase's texts. The tasks' deltas for each weight row are then
averaged, weighted by update count. Each text is trained on exactly once.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    to_numpy_columns,
    to_list_array,
    mix64,
    expand_runs,
    to_struct_array,
)
from tallyhouse.llm.maxent import OPTIONS, MaxEnt
from tallyhouse.llm.vocabulary import join_tokens, score_known_tokens
from tallyhouse.llm.words import split_into_blocks, span_hashes, make_text_udf
from tallyhouse.sources.scratch import materialize

# Each training task shuffles a full table of weight deltas, so large inputs are coalesced.
PARTITIONS_PER_TASK = 16
SHARDS = 256
# Approximate number of tokens a task pre-aggregates before emitting partial counts.
COUNT_BATCH_SIZE = 1 << 20
CLASSES_PER_PREFIX = 64

_TRAILING_PUNCTUATION = np.uint64(
    [byte * (chr(byte) in string.punctuation) for byte in range(256)]
)
_WEIGHT_DELTAS_SCHEMA = "shard long, updates binary, change binary"
_SCORES_SCHEMA = (
    "n_tokens long, n_frequent long, frequent_logs double, gain double, rare string"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` holds each ``token`` and its ``count``; EOS is ``""``."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    frequent: pa.Table
    rare_classes: np.ndarray
    maxent: MaxEnt

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        symbols: int = 30_000,
        table_bits: int = 18,
        phases: int = 2,
    ) -> "LanguageModel":
        """Train a weight table of ``2 ** table_bits`` rows on ``text``, treating null as empty.

        Only the weight table, the ``symbols`` most frequent tokens and one count per rare-token
        class are collected to the driver.
        """
        texts = documents.select("text")
        partial_counts = texts.mapInArrow(_count_tokens, "token string, count long")
        vocabulary = materialize(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        n_tokens, n_distinct = vocabulary.select(F.sum("count"), F.count("*")).first()
        # Sort alphabetically so that tokens in the same class tend to share a stem and a language.
        frequent = _with_token_features(
            _get_top_tokens(vocabulary, symbols).sort_by("token")
        )
        smoothed_counts = frequent["count"].to_numpy() + 1
        rare_classes, rare_counts = _count_rare_classes(vocabulary, frequent)
        maxent = MaxEnt.untrained(np.append(smoothed_counts, rare_counts), table_bits)

        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        n_tasks = max(parallelism, texts.rdd.getNumPartitions() // PARTITIONS_PER_TASK)
        for phase in range(phases):
            phase_texts = texts.filter(
                F.pmod(F.xxhash64("text"), phases) == phase
            ).coalesce(n_tasks)
            maxent = _train_phase(maxent, frequent, rare_classes, phase_texts)
        return cls(
            vocabulary, n_tokens or 0, n_distinct, frequent, rare_classes, maxent
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is its log10
        probability under the add-one unigram model. ``n_known`` counts the tokens seen in training.
        A null or empty text contains only the EOS token. Rows are scored independently, even if
        their ids are duplicated or null.
        """
        score_fn = partial(_scores, self.maxent, self.frequent, self.rare_classes)
        score_col = make_text_udf(score_fn, _SCORES_SCHEMA)("text")
        scored = documents.select("doc_id", score_col.alias("scored")).select(
            "doc_id", "scored.*"
        )
        scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
        rare = scored.select("row", F.col("rare").alias("tokens"))
        rare_scores = score_known_tokens(rare, self.vocabulary).toDF(
            "row", "n_rare", "rare_logs"
        )
        log_total = math.log10(self.train_tokens + self.distinct_tokens + 1)
        base_score = (
            F.col("frequent_logs") + F.col("rare_logs") - F.col("n_tokens") * log_total
        )
        return (
            scored.join(rare_scores, "row", "left")
            .fillna(0, ["n_rare", "rare_logs"])
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_frequent") + F.col("n_rare")).alias("n_known"),
                base_score.alias("base_score"),
                (base_score + F.col("gain")).alias("score"),
            )
        )


def _get_top_tokens(vocabulary: DataFrame, k: int) -> pa.Table:
    """Return the ``k`` most frequent tokens.

    Filtering on the minimum qualifying count first stops every partition sending its own top k.
    """
    histogram = (
        vocabulary.groupBy("count").agg(F.count("*")).orderBy(F.desc("count")).take(k)
    )
    cumulative = zip(histogram, accumulate(size for _, size in histogram))
    min_count = next(
        (count for (count, _), running_total in cumulative if running_total >= k), 0
    )
    candidates = vocabulary.filter(F.col("count") >= min_count)
    return candidates.orderBy(F.desc("count"), "token").limit(k).toArrow()


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split texts into lowercase words. An appended space produces the empty EOS token."""
    padded = pc.binary_join_element_wise(texts.fill_null("").cast(pa.string()), "", " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(pc.ascii_lower(padded)))


def _extract_token_features(
    tokens: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's hash, trailing punctuation and rare-token class.

    Classes are ordered by the first two bytes, then by hash, so adjacent classes share a prefix.
    """
    data = np.frombuffer(bytes(tokens.buffers()[2] or b"") + bytes(2), np.uint8)
    dtype = np.int64 if pa.types.is_large_string(tokens.type) else np.int32
    offsets = np.frombuffer(tokens.buffers()[1] or b"", dtype)[tokens.offset :][
        : len(tokens) + 1
    ]
    starts = offsets[:-1]
    ends = offsets[1:]
    lengths = np.diff(offsets)
    hashes = mix64(span_hashes(data, starts, ends) + lengths.astype(np.uint64))
    first_byte, second_byte = (
        data[starts + i].astype(np.int64) * (lengths > i) for i in (0, 1)
    )
    hash_buckets = (hashes % CLASSES_PER_PREFIX).view(np.int64)
    classes = (
        first_byte * OPTIONS + second_byte % OPTIONS
    ) * CLASSES_PER_PREFIX + hash_buckets
    return hashes, _TRAILING_PUNCTUATION[data[ends - 1]] * (lengths > 0), classes


def _with_token_features(frequent: pa.Table) -> pa.Table:
    """Add ``hash`` and ``ending`` to frequent tokens to avoid recomputing them for every block."""
    hashes, endings, _ = _extract_token_features(frequent["token"].combine_chunks())
    with_features = frequent.append_column("hash", [hashes]).append_column(
        "ending", [endings]
    )
    return with_features.combine_chunks()


def _class_masses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        _, _, classes = _extract_token_features(batch["token"])
        yield pa.record_batch({"class": classes, "mass": pc.add(batch["count"], 1)})


def _count_rare_classes(
    vocabulary: DataFrame, frequent: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rare-token classes (at least one) and their summed add-one token counts.

    The pseudocount of one for unseen tokens is split evenly across the classes.
    """
    masses = vocabulary.mapInArrow(_class_masses, "class long, mass long")
    masses = masses.groupBy("class").agg(F.sum("mass")).toArrow().sort_by("class")
    classes, counts = (column.to_numpy().copy() for column in masses.columns)
    for batch in _class_masses(frequent.to_batches()):
        frequent_classes, frequent_counts = to_numpy_columns(batch, "class", "mass")
        np.subtract.at(
            counts, np.searchsorted(classes, frequent_classes), frequent_counts
        )
    if not counts.any():
        return np.zeros(1, np.int64), np.ones(1)
    return classes[counts > 0], counts[counts > 0] + 1 / np.count_nonzero(counts)


def _encode_tokens(
    tokens: pa.ListArray, frequent: pa.Table, rare_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened symbol ids, the length of each text and the context features.

    Rare-token classes are numbered after the frequent tokens. The context holds each token's hash
    and its trailing punctuation, which marks a sentence or clause boundary even for unseen tokens.
    """
    flat_tokens = tokens.flatten()
    frequent_idx = pc.index_in(flat_tokens, frequent["token"])
    symbols = frequent_idx.fill_null(len(frequent)).to_numpy().astype(np.int64)
    rare_idx = np.flatnonzero(symbols == len(frequent))
    hashes, endings, classes = _extract_token_features(flat_tokens.take(rare_idx))
    context = np.empty((2, len(symbols)), np.uint64)
    for feature_row, name, rare_values in zip(
        context, ("hash", "ending"), (hashes, endings)
    ):
        np.pad(frequent[name].to_numpy(), (0, 1)).take(
            symbols, out=feature_row, mode="clip"
        )
        feature_row[rare_idx] = rare_values
    symbols[rare_idx] += np.searchsorted(rare_classes[:-1], classes)
    return symbols, tokens.value_lengths().to_numpy().astype(np.int64), context


def _iter_text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        batch["text"][block]
        for batch in batches
        for block in split_into_blocks(batch["text"])
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(chunks: list[pa.Array]) -> pa.RecordBatch:
        counts = pc.value_counts(pa.chunked_array(chunks, pa.string()))
        return pa.record_batch(counts.flatten(), names=["token", "count"])

    buffer = []
    for texts in _iter_text_blocks(batches):
        buffer.append(_tokenize(texts).flatten())
        if sum(map(len, buffer)) >= COUNT_BATCH_SIZE:
            yield aggregate_counts(buffer)
            buffer = []
    yield aggregate_counts(buffer)


def _train_phase(
    maxent: MaxEnt, frequent: pa.Table, rare_classes: np.ndarray, texts: DataFrame
) -> MaxEnt:
    """Return the model after one training phase, averaging deltas per shard on the executors."""
    averaged_deltas = (
        texts.mapInArrow(
            partial(_compute_weight_deltas, maxent, frequent, rare_classes),
            _WEIGHT_DELTAS_SCHEMA,
        )
        .repartition("shard")
        .mapInArrow(_average_weight_deltas, "shard long, change binary")
    )
    weights = maxent.weights.copy()
    for shard, delta in averaged_deltas.collect():
        weights[shard::SHARDS] += np.frombuffer(delta, np.float16).reshape(-1, OPTIONS)
    return replace(maxent, weights=weights)


def _compute_weight_deltas(
    start: MaxEnt,
    frequent: pa.Table,
    rare_classes: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    local_model = MaxEnt.with_copy_of(start.classes, start.weights)
    update_counts = np.zeros(len(local_model.weights), np.float32)
    for texts in _iter_text_blocks(batches):
        symbols, lengths, context = _encode_tokens(
            _tokenize(texts), frequent, rare_classes
        )
        local_model.learn(symbols, lengths, update_counts, context)
    if update_counts.any():
        delta = (local_model.weights - start.weights).astype(np.float16)
        columns = {"updates": update_counts, "change": delta}
        sharded_columns = {
            name: [values[shard::SHARDS].tobytes() for shard in range(SHARDS)]
            for name, values in columns.items()
        }
        yield pa.record_batch({"shard": np.arange(SHARDS)} | sharded_columns)


def _average_weight_deltas(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    weighted_sums, total_updates = {}, {}
    for row in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        update_counts = np.frombuffer(row["updates"], np.float32).astype(float)[:, None]
        delta = np.frombuffer(row["change"], np.float16).reshape(-1, OPTIONS)
        weighted_sums[row["shard"]] = (
            weighted_sums.get(row["shard"], 0) + update_counts * delta
        )
        total_updates[row["shard"]] = total_updates.get(row["shard"], 0) + update_counts
    for shard, total in total_updates.items():
        delta = (weighted_sums[shard] / np.maximum(total, 1)).astype(np.float16)
        yield pa.record_batch({"shard": [shard], "change": [delta.tobytes()]})


def _scores(
    maxent: MaxEnt, frequent: pa.Table, rare_classes: np.ndarray, texts: pa.Array
) -> pa.StructArray:
    tokens = _tokenize(texts)
    symbols, lengths, context = _encode_tokens(tokens, frequent, rare_classes)
    text_idx = expand_runs(lengths)[0]
    is_rare = symbols >= len(frequent)
    log_counts = np.log10(np.append(frequent["count"].to_numpy(), 0) + 1)
    return to_struct_array(
        n_tokens=lengths,
        n_frequent=np.bincount(text_idx[~is_rare], minlength=len(texts)),
        frequent_logs=np.bincount(
            text_idx, log_counts.take(symbols, mode="clip"), len(texts)
        ),
        gain=maxent.gains(symbols, lengths, context),
        rare=join_tokens(
            to_list_array(
                text_idx[is_rare], tokens.flatten().filter(is_rare), len(texts)
            )
        ),
    )
