"""Look up the tokens of many texts in a vocabulary that is too large for one task.

Spark's per-row overhead far exceeds the cost of a token's bytes, so both sides are hash-partitioned
into buckets with many tokens packed per row, then matched by exact string comparison. Tokens contain
no whitespace, so a list of them can be shuffled as one space-delimited string.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import changes, run_bounds, stable_argsort
from tallyhouse.llm.packs import assign_buckets, repartition_by_bucket
from tallyhouse.llm.words import Words, split_into_blocks
from tallyhouse.operators.joins import (
    HOT_KEY_MIN_ROWS,
    HOT_KEY_SAMPLE_FRACTION,
    MAX_HOT_KEYS,
)

# Approximate vocabulary size per task, counting ENTRY_BYTES of overhead for each token.
BUCKET_BYTES = 24 << 20
ENTRY_BYTES = 64
PARTITIONS_PER_BUCKET = 2
ROW_BYTES = 2048

_PACK_SCHEMA = "bucket int, tokens string, numbers array<long>"


def join_tokens(tokens: pa.ListArray) -> pa.Array:
    """Join each token list with spaces. Empty lists become null, as the empty string is a token."""
    return pc.if_else(
        pc.greater(tokens.value_lengths(), 0), pc.binary_join(tokens, " "), None
    )


def score_known_tokens(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count each row's in-vocabulary tokens (``n_found``) and sum their log10(count + 1) (``logs``).

    Rows with no such tokens are omitted. ``texts`` has a numeric ``row`` id and ``tokens`` from
    ``join_tokens``; ``vocabulary`` has one row per ``token``, with its ``count``. Both inputs are
    read more than once.
    """
    vocab_bytes = (
        vocabulary.select(F.sum(F.octet_length("token") + ENTRY_BYTES)).first()[0] or 0
    )
    num_buckets = max(
        math.ceil(vocab_bytes / BUCKET_BYTES),
        texts.rdd.getNumPartitions() // PARTITIONS_PER_BUCKET,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    hot_tokens = _find_hot_tokens(texts)
    hot_vocab = (
        vocabulary.filter(F.col("token").isin(hot_tokens))
        .select("token", "count")
        .toArrow()
    )

    def pack_rows(df: DataFrame, is_probe: bool) -> DataFrame:
        packed = df.toDF("tokens", "number").mapInArrow(
            partial(_pack_tokens, num_buckets, hot_tokens), _PACK_SCHEMA
        )
        return packed.withColumn("follows", F.lit(is_probe))

    build_side = pack_rows(vocabulary.select("token", "count"), False)
    probe_side = pack_rows(texts.select("tokens", "row"), True)
    return (
        repartition_by_bucket(build_side.union(probe_side), num_buckets)
        .mapInArrow(
            partial(_look_up_tokens, hot_vocab), "row long, n_found long, logs double"
        )
        .groupBy("row")
        .agg(F.sum("n_found").alias("n_found"), F.sum("logs").alias("logs"))
    )


def _find_hot_tokens(texts: DataFrame) -> list[str]:
    """Find tokens frequent enough to skew a bucket. Sampling only affects partitioning."""
    tokens = texts.sample(HOT_KEY_SAMPLE_FRACTION, seed=0).select(
        F.explode(F.split("tokens", " "))
    )
    hot_counts = (
        tokens.groupBy("col")
        .count()
        .filter(F.col("count") >= HOT_KEY_MIN_ROWS * HOT_KEY_SAMPLE_FRACTION)
    )
    return [
        token
        for token, _ in hot_counts.orderBy(F.desc("count"), "col").take(MAX_HOT_KEYS)
    ]


def _split_tokens(tokens: pa.Array) -> pa.ListArray:
    return pc.split_pattern(tokens.cast(pa.string()), " ")


def _pack_tokens(
    num_buckets: int, hot_tokens: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack tokens by hash bucket, each with its row's ``number``.

    ``hot_tokens`` are bucketed by that number instead, to avoid skew.
    """
    for rows in (
        batch[block]
        for batch in batches
        for block in split_into_blocks(batch["tokens"])
    ):
        token_lists = _split_tokens(rows["tokens"])
        tokens = token_lists.flatten()
        numbers = rows["number"].take(token_lists.value_parent_indices())
        if not len(tokens):
            continue
        sizes = pc.binary_length(tokens).to_numpy()
        keys = np.zeros(len(tokens), np.int64)
        keys[sizes > 0] = Words(rows["tokens"]).hashes.view(np.int64)
        if hot_tokens:
            keys = np.where(pc.is_in(tokens, pa.array(hot_tokens)), numbers, keys)
        bucket_ids = assign_buckets(keys, num_buckets)
        order = stable_argsort(bucket_ids)
        bucket_ids = bucket_ids[order]
        cum_bytes = np.cumsum(sizes[order] + keys.itemsize)
        bounds = run_bounds(changes(bucket_ids, cum_bytes // ROW_BYTES))
        yield pa.record_batch(
            {
                "bucket": bucket_ids[bounds[:-1]].astype(np.int32),
                "tokens": join_tokens(
                    pa.ListArray.from_arrays(bounds, tokens.take(order))
                ),
                "numbers": pa.ListArray.from_arrays(bounds, numbers.take(order)),
            }
        )


def _look_up_tokens(
    hot_vocab: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer a bucket's vocabulary rows, which arrive first, then stream probe tokens against them."""
    vocab_tokens = hot_vocab["token"].cast(pa.string()).chunks
    vocab_counts = hot_vocab["count"].chunks
    for batch in batches:
        num_vocab_rows = batch["follows"].false_count
        if num_vocab_rows:
            vocab_tokens.append(
                _split_tokens(batch["tokens"][:num_vocab_rows]).flatten()
            )
            vocab_counts.append(batch["numbers"][:num_vocab_rows].flatten())
        if num_vocab_rows == len(batch):
            continue
        probe_tokens = _split_tokens(batch["tokens"][num_vocab_rows:]).flatten()
        vocab_indices = pc.index_in(
            probe_tokens, pa.chunked_array(vocab_tokens, pa.string())
        )
        row_ids = (
            batch["numbers"][num_vocab_rows:]
            .flatten()
            .filter(vocab_indices.is_valid())
            .to_numpy()
        )
        matched_counts = (
            pa.chunked_array(vocab_counts, pa.int64())
            .take(vocab_indices.drop_null())
            .to_numpy()
        )
        bounds = run_bounds(changes(row_ids))
        log_sums = np.add.reduceat(np.log10(matched_counts + 1), bounds[:-1])
        yield pa.record_batch(
            {"row": row_ids[bounds[:-1]], "n_found": np.diff(bounds), "logs": log_sums}
        )
