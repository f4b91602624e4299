"""Detect documents that contain an exact or approximate copy of a benchmark item.

A sliding window starts at every word of a document, for each item length. Windows that share too
few bigrams with the benchmark to match any item are skipped. The rest are embedded with CGK walks
and looked up by LSH key, and each collision is verified by exact edit distance.

The benchmark index is shipped to the executors to avoid shuffling the documents. A large benchmark
is split into shards of bounded size, and the documents are scanned once per shard.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.cgk import ItemIndex, MatchTolerance
from tallyhouse.llm.groups import join_by_document
from tallyhouse.llm.spans import select_valid_texts
from tallyhouse.llm.words import make_text_udf
from tallyhouse.sources.scratch import materialize

# A shard's index is roughly 20 times the size of its texts.
SHARD_BYTES = 4 << 20

_PASSAGES_SCHEMA = "array<struct<item_id: long, edits: long, start: long, end: long>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    Columns are ``doc_id``, ``item_id``, and the closest passage's ``edits``, ``start`` and ``end``.
    An edit inserts, deletes or substitutes one word, and matching ignores case and punctuation.
    Exact copies are always found. Reported passages need at most ``tolerance.edit_rate`` times the
    item's word count in edits.

    Documents and items with a null ID or no words never match. Duplicate rows count once.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").dropna().distinct()
    total_bytes = items.select(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(math.ceil(total_bytes / SHARD_BYTES), 1)
    shard_matches = []
    for shard in range(num_shards):
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard
        ).toArrow()
        shard_items = shard_items.sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )
        index = ItemIndex(
            shard_items["item_id"].to_numpy(),
            shard_items["text"].combine_chunks(),
            tolerance,
        )
        passages = make_text_udf(index.matches, _PASSAGES_SCHEMA)("text")
        shard_matches.append(
            materialize(
                select_valid_texts(documents).select("doc_id", F.inline(passages))
            )
        )
    closest = F.min(F.struct("edits", "start", "end")).alias("closest")
    best_matches = (
        reduce(DataFrame.unionByName, shard_matches)
        .groupBy("doc_id", "item_id")
        .agg(closest)
    )
    return best_matches.select("doc_id", "item_id", "closest.*")


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
) -> DataFrame:
    """Remove documents in which ``find_contamination`` detects a benchmark item."""
    contaminated = (
        find_contamination(documents, benchmark, tolerance).select("doc_id").distinct()
    )
    return join_by_document(documents, contaminated, "anti")
