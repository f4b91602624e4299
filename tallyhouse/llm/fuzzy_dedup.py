"""Remove near-duplicate passages across documents using seed-chain-align.

1. Every word 4-gram is a seed, since 50-word passages that are 80% similar always share one. In a
   large corpus most 4-grams have already occurred by chance, so a few long seeds are added.
2. Each seed is joined to its first occurrence in the corpus. This gives one match per seed, however
   many documents share it, and links most copies of a passage to the copy that is retained.
3. Matches between two documents are chained where their positions increase in both.
4. The words spanned by each chain are fetched from both documents, then aligned and extended.
5. A first occurrence may cover only part of a passage, so each seed not yet covered by a passage is
   checked against all its occurrences in earlier documents until one context aligns. Occurrences
   with too few shared seeds nearby can't be part of a passage and are skipped. Neighbouring seeds
   that repeat the same words are shuffled and compared as one group, called a strip.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.alignment import find_collinear_chains, find_similar_passages
from tallyhouse.llm.arrays import (
    changes,
    to_numpy_columns,
    run_bounds,
    expand_runs,
    stable_argsort,
    rebatch_by_group,
)
from tallyhouse.llm.groups import TILE_KEYS, in_tiles, with_group_aggregates
from tallyhouse.llm.packs import PACK_SCHEMA, repartition_by_bucket
from tallyhouse.llm.seed_places import (
    LANES,
    LONG,
    STRIPS_SCHEMA,
    STUTTER,
    SeedPositionTasks,
    lanes_of,
    unpack_spans_and_seeds,
)
from tallyhouse.llm.spans import select_valid_texts, with_excerpts, remove_spans
from tallyhouse.llm.surroundings import SeedContexts
from tallyhouse.llm.words import Words, split_into_blocks
from tallyhouse.operators.frames import union_all
from tallyhouse.sources.scratch import materialize_and_release

# Excerpt requests for a document with very many chains are salted into groups of this size.
PART_EXCERPTS = 2000
# Occurrences of a very common seed are compared in slices of this size.
SLICE_PLACES = 8000
# Bytes of text whose seeds go to one task. Buckets shrink if cores would otherwise be idle.
BUCKET_BYTES = 8 << 20
LEAST_BUCKET_BYTES = 64 << 10
# Strips are shuffled in waves (sequential batches) about the size of the corpus. A wave only
# justifies its job overhead if its context words, counted once per seed, take this many bytes.
LEAST_WAVE_BYTES = 128 << 20
# Strips in the same document segment of this many words share one materialized excerpt.
SEGMENT_WORDS = 512

_CHAIN_ARROW_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "origin_id": pa.int64()}
    | dict.fromkeys(["corners", "origin_corners"], pa.list_(pa.int32()))
)
_CHAIN_SCHEMA = (
    "doc_id long, origin_id long, corners array<int>, origin_corners array<int>"
)
_PASSAGE_FIELDS = (
    "doc_id",
    "origin_id",
    "start",
    "end",
    "origin_start",
    "origin_end",
    "edits",
)
_PASSAGE_SCHEMA = ", ".join(f"{name} long" for name in _PASSAGE_FIELDS)


@dataclass(frozen=True)
class PassageFinder:
    """Finds passages of at least ``min_words`` that match one in a document with a smaller id.

    Two passages match if their word-level edit distance is at most ``1 - similarity`` times the
    length of the longer one. Words are split on ASCII whitespace and compared by 32-bit hash,
    without normalisation. A seed is a run of ``seed_words`` identical words. Seeds on the same
    diagonal merge into one match if they are at most ``window_words`` apart. A chain can bridge up
    to ``max_gap`` words without a seed and is extended by that many at each end. Identical runs of
    ``min_words`` words also share a long seed, which is enough to form a chain by itself.
    """

    min_words: int = 50
    similarity: float = 0.8
    seed_words: int = 4
    window_words: int = 11
    max_gap: int = 50

    def __post_init__(self):
        if (
            not 1
            <= self.seed_words
            <= self.window_words
            <= min(self.min_words, self.max_gap)
        ):
            raise ValueError(
                "seed_words must fit window_words, and that min_words and max_gap"
            )

    @property
    def long_seed_words(self) -> int:
        """Length of a long seed: the widest span of two short seeds that merge into one match."""
        return min(self.seed_words + self.window_words, self.min_words)

    def remove(self, documents: DataFrame) -> DataFrame:
        """Remove near-duplicate passages from ``text``.

        Adds ``passages``, ``removed_words`` and ``removed_spans``. Null, empty and short texts are
        left unchanged, as are rows without an id. A document is never matched against itself, so
        duplicate rows with the same id get the same result.
        """
        return remove_spans(documents, self.passages(documents), listed_as="passages")

    def passages(self, documents: DataFrame) -> DataFrame:
        """Return each passage's ``doc_id``, ``start``, ``end``, ``origin_*`` and ``edits``."""
        texts = select_valid_texts(documents)
        total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        cores = documents.sparkSession.sparkContext.defaultParallelism
        num_buckets = math.ceil(
            max(
                total_bytes / BUCKET_BYTES, min(total_bytes / LEAST_BUCKET_BYTES, cores)
            )
        )
        tasks = SeedPositionTasks(num_buckets, self._surroundings)

        def map_buckets(packs: DataFrame, task, schema: str) -> DataFrame:
            return repartition_by_bucket(packs, num_buckets).mapInArrow(task, schema)

        seeds = texts.mapInArrow(
            lambda batches: tasks.by_seed(self._seeds(batches)), PACK_SCHEMA
        )
        shared_seeds = materialize_and_release(
            map_buckets(seeds, tasks.shared, PACK_SCHEMA)
        )
        chains = materialize_and_release(
            map_buckets(shared_seeds, self._chains, _CHAIN_SCHEMA)
        )
        chain_passages = materialize_and_release(
            self._from_first_places(chains, documents)
        )
        cells = map_buckets(
            shared_seeds.union(chain_passages.mapInArrow(tasks.spans, PACK_SCHEMA)),
            tasks.by_cell,
            PACK_SCHEMA,
        )
        unresolved = materialize_and_release(
            map_buckets(cells, tasks.unsettled, STRIPS_SCHEMA)
        )
        return chain_passages.unionByName(
            self._from_all_places(unresolved, documents, total_bytes)
        )

    def _from_first_places(self, chains: DataFrame, documents: DataFrame) -> DataFrame:
        return (
            with_excerpts(self._sides(chains), documents, part=F.col("part"))
            .repartition("chain")
            .sortWithinPartitions("chain", F.desc("doc_id"))
            .mapInArrow(self._aligned, _PASSAGE_SCHEMA)
        )

    def _from_all_places(
        self, strips: DataFrame, documents: DataFrame, size: int
    ) -> DataFrame:
        """Return the earliest-origin passage for each unresolved seed, dropping nested passages."""
        segments = materialize_and_release(self._stretches(strips, documents))
        codes = F.substring(
            "codes", 4 * (F.col("from") - F.col("start")) + 1, 4 * F.col("words")
        )
        excerpts = (
            segments.select("doc_id", "start", "codes", F.inline("strips"))
            .withColumns(self._extent())
            .select(*strips.columns, codes.alias("codes"))
        )
        num_waves = self._wave_count(strips, size)
        wave_id = F.pmod(F.xxhash64("cell"), F.lit(num_waves))
        wave_results = [
            materialize_and_release(
                self._earliest(excerpts.filter(wave_id == n), SLICE_PLACES)
            )
            for n in range(num_waves)
        ]
        window = Window.partitionBy("doc_id").orderBy(
            "start", F.desc("end"), F.struct(*_PASSAGE_FIELDS)
        )
        prev_max_end = F.max("end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            union_all(wave_results)
            .withColumn("reached", F.zeroifnull(prev_max_end))
            .filter(F.col("end") > F.col("reached"))
            .drop("reached")
        )

    def _extent(self) -> dict[str, Column]:
        """Return columns for the start (``from``) and length (``words``) of a strip's context."""
        mask = F.col("held")
        radius = self._surroundings.reach
        first = F.bit_count(mask.bitwiseXOR(mask - 1)) - 1
        last = F.length(F.bin(mask)) - 1
        start = F.greatest(F.col("at") + first - radius, F.lit(0))
        return {
            "from": start,
            "words": F.col("at") + last + self.seed_words + radius - start,
        }

    def _stretches(self, strips: DataFrame, documents: DataFrame) -> DataFrame:
        """Group ``strips`` by segment and attach word ``codes`` so waves don't reread the texts."""
        spans = (
            strips.withColumns(self._extent())
            .repartition("doc_id")
            .groupBy("doc_id", F.floor(F.col("from") / SEGMENT_WORDS).alias("stretch"))
            .agg(
                F.min("from").alias("start"),
                F.max(F.col("from") + F.col("words")).alias("end"),
                F.collect_list(F.struct(*strips.drop("doc_id").columns)).alias(
                    "strips"
                ),
            )
        )
        return with_excerpts(spans.drop("stretch"), documents)

    def _wave_count(self, strips: DataFrame, size: int) -> int:
        replicas = F.ceil(F.col("cell_rows") / SLICE_PLACES)
        word_counts = (
            self._extent()["words"],
            F.bit_count("held") * self._surroundings.width,
        )
        shuffle_bytes, context_bytes = strips.agg(
            *(F.sum(4 * replicas * n) for n in word_counts)
        ).first()
        return (
            math.ceil(min(shuffle_bytes / size, context_bytes / LEAST_WAVE_BYTES))
            if shuffle_bytes
            else 1
        )

    def _earliest(self, excerpts: DataFrame, slice_rows: int) -> DataFrame:
        passage = F.struct(*_PASSAGE_FIELDS).alias("passage")
        return (
            in_tiles(
                excerpts.withColumn("node", F.xxhash64("doc_id", "at")), slice_rows
            )
            .mapInArrow(
                self._around_seeds, f"at long, origin_at long, {_PASSAGE_SCHEMA}"
            )
            .groupBy("doc_id", "at")
            .agg(F.min(F.struct("origin_id", "origin_at", passage)).alias("earliest"))
            .select("earliest.passage.*")
        )

    @property
    def _surroundings(self) -> SeedContexts:
        radius = max(self.max_gap, self.min_words)
        return SeedContexts(self.seed_words, radius, self.min_words, self.similarity)

    def _around_seeds(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        contexts = self._surroundings
        width = contexts.width + LANES - 1
        for batch in rebatch_by_group(batches, TILE_KEYS):
            tile_ids = np.cumsum(changes(*to_numpy_columns(batch, *TILE_KEYS)))
            batch = batch.take(
                np.lexsort((*to_numpy_columns(batch, "at", "doc_id"), tile_ids))
            )
            doc_ids, offsets = to_numpy_columns(batch, "doc_id", "at")
            has_seed, is_query = map(
                lanes_of, to_numpy_columns(batch, "held", "wanted")
            )
            left_padding = np.maximum(
                contexts.reach - offsets, has_seed.argmax(axis=1)
            ).tolist()
            padded = b"".join(
                (bytes(4 * pad_words) + excerpt).ljust(4 * width, b"\0")
                for pad_words, excerpt in zip(left_padding, batch["codes"].to_pylist())
            )
            codes = np.frombuffer(padded, np.uint32).reshape(-1, width)
            if matches := list(
                contexts.passages(tile_ids, doc_ids, is_query, codes, has_seed)
            ):
                seeds, spans = np.split(np.hstack(matches), [2])
                rows, lanes = np.divmod(seeds, LANES)
                positions = offsets[rows] + lanes
                spans[:4] += np.repeat(positions, 2, axis=0)
                columns = np.array([*positions, *doc_ids[rows], *spans])
                yield pa.record_batch(
                    list(columns), names=("at", "origin_at", *_PASSAGE_FIELDS)
                )

    def _seeds(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Yield arrays of flagged seed hashes with their document ids and positions."""
        seed_specs = (self.seed_words, self.seed_words), (
            self.long_seed_words,
            self.min_words,
        )
        for rows in (
            batch[block]
            for batch in batches
            for block in split_into_blocks(batch["text"])
        ):
            words, (doc_ids,) = Words(rows["text"]), to_numpy_columns(rows, "doc_id")
            for flag, (size, window) in zip((0, LONG), seed_specs):
                seeds, text_idx, positions = self._chosen(words, size, window)
                yield np.array([seeds | flag, doc_ids[text_idx], positions])

    def _chosen(self, words: Words, size: int, window: int) -> tuple[np.ndarray, ...]:
        """Return the seed hash, text index and position of each minimiser.

        Nearby repeats of a seed within one text are numbered so that they are matched in order.
        """
        gram_hashes = words.gram_hashes(size)
        positions, _, _ = words.minimisers(gram_hashes, size, window)
        seeds = gram_hashes[positions].view(np.int64)
        text_idx = words.owners[positions]
        order = stable_argsort(seeds)
        is_first = changes(seeds[order], text_idx[order])
        is_first[1:] |= np.diff(positions[order]) >= self.min_words
        repeats = np.flatnonzero(~is_first)
        ranks = (
            1
            + expand_runs(
                np.diff(run_bounds(changes(repeats - np.arange(len(repeats)))))
            )[1]
        )
        seeds <<= 2
        seeds[order[repeats]] += ranks << 2 | STUTTER
        return seeds, text_idx, positions - words.bounds[text_idx]

    def _in_order(self, seeds: np.ndarray) -> np.ndarray:
        """Return the sorted id and position pairs of seeds that match an earlier document.

        A long seed is expanded into the two short seeds at its ends.
        """
        doc_ids, origin_ids, x, y, is_long = seeds[:, seeds[1] < seeds[0]]
        idx, endpoint = expand_runs(1 + is_long)
        shift = endpoint * (self.long_seed_words - self.seed_words)
        matches = np.array(
            [doc_ids[idx], origin_ids[idx], x[idx] + shift, y[idx] + shift]
        )
        order = stable_argsort(matches[2] << 32 | matches[3])
        for key in matches[1], matches[0]:
            order = order[stable_argsort(key[order])]
        return matches.take(order, axis=1)

    def _chains(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield chains, with the first and last seed position of each match in ``corners``."""
        doc_ids, origin_ids, x, y = self._in_order(unpack_spans_and_seeds(batches)[1])
        gaps = np.diff(x, prepend=0)
        is_group_start = changes(doc_ids, origin_ids) | (gaps > self.max_gap)
        runs = run_bounds(is_group_start | changes(y - x) | (gaps > self.window_words))
        first, last = runs[:-1], runs[1:] - 1
        matches = np.array([x[first], y[first], x[last] - x[first]]).T
        bounds = run_bounds(is_group_start[first])
        is_wide = self._is_wide(x[first[bounds[:-1]]], x[last[bounds[1:] - 1]])
        chains = []
        for low, high in zip(bounds[:-1][is_wide], bounds[1:][is_wide]):
            pair, group = (
                int(doc_ids[first[low]]),
                int(origin_ids[first[low]]),
            ), matches[low:high]
            chains += [
                (*pair, *zip(*anchors)) for anchors in self._corners(group.tolist())
            ]
        if chains:
            yield pa.record_batch(
                list(map(list, zip(*chains))), schema=_CHAIN_ARROW_SCHEMA
            )

    def _is_wide(self, first, last):
        """Check if seeds span more than one window; ``_from_all_places`` aligns narrower spans."""
        return last + self.seed_words - first > min(
            self.window_words, self.min_words // 4
        )

    def _corners(self, matches: list[list[int]]) -> Iterator[list[tuple[int, int]]]:
        for chain in find_collinear_chains(matches, self.seed_words, self.max_gap):
            chain_matches = [matches[i] for i in chain]
            anchors = [
                (x + step, y + step)
                for x, y, span in chain_matches
                for step in (0, span)
            ]
            if self._is_wide(anchors[0][0], anchors[-1][0]):
                yield anchors

    def _sides(self, chains: DataFrame) -> DataFrame:
        """Return both spans of each chain, with a ``part`` salt to split up hot documents."""

        def make_side(id_col: str, corners_col: str):
            return F.struct(
                F.col(id_col).alias("doc_id"), F.col(corners_col).alias("corners")
            )

        sides = chains.select(
            F.xxhash64(*chains.columns).alias("chain"),
            F.inline(
                F.array(
                    make_side("doc_id", "corners"),
                    make_side("origin_id", "origin_corners"),
                )
            ),
        )
        num_parts = F.ceil(F.col("requests") / PART_EXCERPTS)
        return with_group_aggregates(
            sides, "doc_id", {"requests": F.count("*")}
        ).select(
            *sides.columns,
            F.greatest(F.array_min("corners") - self.max_gap, F.lit(0)).alias("start"),
            (F.array_max("corners") + self.seed_words + self.max_gap).alias("end"),
            F.pmod("chain", num_parts).alias("part"),
        )

    def _aligned(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Align each chain's excerpts, given as two consecutive rows: document, then origin."""
        for batch in rebatch_by_group(batches, ("chain",)):
            passages = []
            for doc, origin in pairwise(batch.to_pylist()):
                if (
                    doc["chain"] == origin["chain"]
                    and doc["doc_id"] != origin["doc_id"]
                ):
                    passages += self._passages_between(doc, origin)
            columns = np.array(passages, np.int64).reshape(-1, len(_PASSAGE_FIELDS)).T
            yield pa.record_batch(list(columns), names=_PASSAGE_FIELDS)

    def _passages_between(self, *sides: dict) -> Iterator[tuple[int, ...]]:
        doc_ids = [side["doc_id"] for side in sides]
        offset, origin_offset = (side["start"] for side in sides)
        texts = [np.frombuffer(side["codes"], np.uint32).tolist() for side in sides]
        anchors = [
            [min(anchor - side["start"], len(text)) for anchor in side["corners"]]
            for side, text in zip(sides, texts)
        ]
        shifts = offset, offset, origin_offset, origin_offset, 0
        passages = find_similar_passages(
            *texts, list(zip(*anchors)), self.min_words, self.similarity
        )
        for passage in passages:
            yield *doc_ids, *map(sum, zip(passage, shifts))
