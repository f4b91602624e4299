"""Near-duplicate vector detection with spherical-cap locality-sensitive filters.

Based on Becker, Ducas, Gama and Laarhoven (SODA 2016). A filter is a direction, and a vector
passes it if their inner product exceeds a fixed cap height. The directions are codewords of random
product codes, so list decoding finds the few filters a vector passes without testing millions of
others. Vectors that pass the same filter form a cell (a candidate bucket) and are compared exactly.

Exact duplicates are collapsed first. Vectors are shuffled only to cells that may produce new
candidate pairs. Each pair is counted only in its first shared cell, so pairs never have to be
materialized.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    changes,
    to_numpy_columns,
    to_list_array,
    run_bounds,
    expand_runs,
    union_nodes,
    rebatch_by_group,
)
from tallyhouse.llm.groups import (
    TILE_KEYS,
    filter_shared_cells,
    in_tiles,
    assign_component_ids,
    with_group_aggregates,
)
from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.scratch import materialize

BLOCKS = 3
MIN_BLOCK_WIDTH = 16
MIN_CODEWORDS = 32
# With this many directions per vector in a code, most filters match at most one vector.
DIRECTIONS_PER_VECTOR = 16
# Fraction of vectors that pass any filter of one code. A lower rate gives shorter filter lists
# but requires more codes.
PASS_RATE = 0.2
TRIAL_PAIRS = 2000
SLICE_ROWS = 1000
SCORES_PER_BATCH = 1 << 19
CELLS_PER_BATCH = 1024


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, recall: float = 0.9999, seed: int = 0
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``, ``label``) with the same label by cosine similarity.

    Returns, for each row, ``vec_id``, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the smallest id in its connected component) and ``kept``. Pairs below
    ``threshold`` are never linked. A pair at the threshold is found with probability ``recall``,
    and more similar pairs with higher probability.

    A row stays unlinked if its id, label or vector is null, or if its vector is empty, zero or has
    a null or non-finite element. Vectors of different dimensions aren't compared. Duplicate rows
    are linked to each other like any other exact copies.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    rows = rows.withColumn("content", _content_hash())
    distinct_vectors = materialize(
        rows.filter(F.col("content").isNotNull())
        .groupBy("content")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
            F.first(F.xxhash64("label", F.size("embedding"))).alias("space"),
        )
    )
    num_vectors, width = distinct_vectors.select(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    filters = CapFilters.reaching(recall, threshold, num_vectors, width or 1, seed)
    matches = materialize(
        in_tiles(
            _assign_shared_cells(distinct_vectors, filters), SLICE_ROWS
        ).mapInArrow(
            partial(_verified, threshold=threshold), "node long, root long, links long"
        )
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = assign_component_ids(matches.select("node", "root").toDF("a", "b"))
    by_content = distinct_vectors.join(
        link_counts.join(components, "node"), "node", "left"
    ).select(
        "content",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "node").alias("component_id"),
    )
    row_hashes = materialize(rows.select("vec_id", "content"))
    component_id = F.coalesce("component_id", "vec_id")
    return join_dimension(row_hashes, materialize(by_content), ["content"]).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _content_hash() -> Column:
    """Return a 128-bit hash of the label and embedding, or null for an invalid row."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & is_nonzero
    )
    hashes = [
        F.xxhash64(F.lit(salt), "label", "embedding").alias(salt) for salt in ("a", "b")
    ]
    return F.when(is_valid, F.struct(*hashes))


@dataclass(frozen=True)
class ProductCode:
    """Directions formed by concatenating one codeword per block of a randomly rotated space."""

    rotation: np.ndarray
    codewords: np.ndarray

    @classmethod
    def drawn(
        cls, rng: np.random.Generator, block_width: int, size: int
    ) -> "ProductCode":
        rotation, _ = np.linalg.qr(rng.normal(size=(BLOCKS * block_width,) * 2))
        codewords = _l2_normalise(
            rng.normal(size=(BLOCKS, size, block_width))
        ) / math.sqrt(BLOCKS)
        return cls(rotation.astype(np.float32), codewords.astype(np.float32))

    def scores(self, unit_vecs: np.ndarray) -> np.ndarray:
        """Return inner products indexed by block, vector and codeword."""
        rotated = (unit_vecs.astype(np.float32) @ self.rotation).reshape(
            len(unit_vecs), BLOCKS, -1
        )
        return rotated.transpose(1, 0, 2) @ self.codewords.transpose(0, 2, 1)

    def decode(
        self, unit_vecs: np.ndarray, height: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (vector, direction) index pairs whose inner product is at least ``height``.

        Directions are built block by block. A prefix is pruned as soon as it can't reach ``height``
        even with the best remaining codewords, so every surviving prefix yields a result.
        """
        scores = self.scores(unit_vecs)
        score_gaps = scores.max(axis=2, keepdims=True) - scores
        slack = scores.max(axis=2).sum(axis=0) - height
        vector_idx = np.arange(len(unit_vecs))
        direction_idx = np.zeros(len(unit_vecs), np.int64)
        for block_gaps in score_gaps:
            remaining_slack = slack[:, None] - block_gaps[vector_idx]
            prefix_idx, codeword_idx = np.nonzero(remaining_slack >= 0)
            vector_idx = vector_idx[prefix_idx]
            slack = remaining_slack[prefix_idx, codeword_idx]
            direction_idx = (
                direction_idx[prefix_idx] * block_gaps.shape[1] + codeword_idx
            )
        return vector_idx, direction_idx


@dataclass(frozen=True)
class CapFilters:
    """Spherical-cap filters of equal height for all directions of several independent codes."""

    codes: list[ProductCode]
    height: float

    @classmethod
    def reaching(
        cls, recall: float, cosine: float, rows: int, width: int, seed: int
    ) -> "CapFilters":
        """Build enough codes for a pair at ``cosine`` to collide with probability ``recall``.

        Under a random rotation, all pairs with this similarity are equally likely to share a
        filter, so the collision probability can be estimated from random pairs.
        """
        rng = np.random.default_rng(seed)
        block_width = max(math.ceil(width / BLOCKS), MIN_BLOCK_WIDTH)
        size = max(
            math.ceil((DIRECTIONS_PER_VECTOR * rows) ** (1 / BLOCKS)), MIN_CODEWORDS
        )
        anchors, noise = _l2_normalise(
            rng.normal(size=(2, TRIAL_PAIRS, BLOCKS * block_width))
        )
        noise = _l2_normalise(
            noise - anchors * (anchors * noise).sum(axis=1, keepdims=True)
        )
        neighbours = cosine * anchors + math.sqrt(1 - cosine**2) * noise

        trial = ProductCode.drawn(rng, block_width, size)
        height = float(
            np.quantile(trial.scores(anchors).max(axis=2).sum(axis=0), 1 - PASS_RATE)
        )
        hits = [trial.decode(unit_vecs, height) for unit_vecs in (anchors, neighbours)]
        collisions = np.intersect1d(
            *[direction * TRIAL_PAIRS + pair for pair, direction in hits]
        )
        collision_prob = max(len(np.unique(collisions % TRIAL_PAIRS)), 1) / TRIAL_PAIRS
        num_codes = math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
        return cls(
            [ProductCode.drawn(rng, block_width, size) for _ in range(num_codes)],
            height,
        )

    def passed_by(self, vectors: pa.Array) -> pa.Array:
        """Return the ids of all filters that each vector passes."""
        batch_size = max(
            SCORES_PER_BATCH // (BLOCKS * self.codes[0].codewords.shape[1]), 1
        )
        chunks = []
        for start in range(0, len(vectors), batch_size):
            batch = _pad_and_normalise(
                vectors[start : start + batch_size], len(self.codes[0].rotation)
            )
            row_idx, directions = zip(
                *[code.decode(batch, self.height) for code in self.codes]
            )
            filter_ids = [ids * len(self.codes) + i for i, ids in enumerate(directions)]
            row_idx = np.concatenate(row_idx)
            filter_ids = np.concatenate(filter_ids)
            order = np.argsort(row_idx)
            chunks.append(
                to_list_array(row_idx[order], pa.array(filter_ids[order]), len(batch))
            )
        return pa.concat_arrays(chunks)


def _assign_shared_cells(distinct_vectors: DataFrame, filters: CapFilters) -> DataFrame:
    """Return one row per vector and shared ``cell``, with its preceding cells in ``earlier``."""

    def get_filter_ids(vectors: pa.Array) -> pa.Array:
        return filters.passed_by(vectors)

    filter_ids = F.arrow_udf(get_filter_ids, "array<long>")("embedding")
    cells = distinct_vectors.select(
        "node", "space", F.explode(filter_ids).alias("filter")
    )
    cells = materialize(
        cells.select("node", F.xxhash64("space", "filter").alias("cell"))
    )
    sorted_cells = F.sort_array(F.collect_set(F.struct("cell", "cell_rows"))).alias(
        "cells"
    )
    return (
        _drop_contained_cells(filter_shared_cells(cells))
        .groupBy("node")
        .agg(sorted_cells)
        .join(distinct_vectors, "node")
        .select("*", F.posexplode("cells").alias("place", "shared"))
        .withColumn("earlier", F.slice("cells.cell", 1, F.col("place")))
        .select("node", "copies", "embedding", "earlier", "shared.*")
    )


def _drop_contained_cells(shared_cells: DataFrame) -> DataFrame:
    """Drop each cell whose vectors all have the same other cell as their largest.

    That cell already covers all of its pairs, so a tight cluster is compared once instead of once
    per filter.
    """
    largest = F.max_by("cell", F.struct("cell_rows", "cell")).over(
        Window.partitionBy("node")
    )
    min_max = {"one": F.min("largest"), "other": F.max("largest")}
    cells = with_group_aggregates(
        materialize(shared_cells.withColumn("largest", largest)), "cell", min_max
    )
    return cells.filter(
        (F.col("one") != F.col("other")) | (F.col("one") == F.col("cell"))
    )


def _verified(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Verify candidates per tile and yield each linked vector's link count and union-find root."""
    for batch in rebatch_by_group(batches, TILE_KEYS):
        nodes, copies = to_numpy_columns(batch, "node", "copies")
        slices, low, high = to_numpy_columns(batch, "slice", "low", "high")
        unit_vecs = _pad_and_normalise(batch["embedding"])
        link_counts = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for start, end in pairwise(
            run_bounds(changes(*to_numpy_columns(batch, *TILE_KEYS)))
        ):
            left = np.flatnonzero(slices[start:end] == low[start])
            right = np.flatnonzero(slices[start:end] == high[start])
            is_match = unit_vecs[start + left] @ unit_vecs[start + right].T >= threshold
            is_match &= left[:, None] < right
            if not is_match.any():
                continue
            is_match &= ~_share_earlier_cell(batch["earlier"][start:end], left, right)
            link_counts[start + left] += is_match @ copies[start + right]
            link_counts[start + right] += copies[start + left] @ is_match
            a, b = np.nonzero(is_match)
            tile_roots = np.arange(end - start)
            union_nodes(tile_roots, left[a], right[b])
            roots[start:end] = start + tile_roots
        result = pa.record_batch(
            {"node": nodes, "root": nodes[roots], "links": link_counts}
        )
        yield result.filter(link_counts > 0)


def _share_earlier_cell(
    earlier: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs in a tile that share an earlier cell."""
    row_idx, _ = expand_runs(earlier.value_lengths().to_numpy())
    cells, cell_idx = np.unique(earlier.flatten().to_numpy(), return_inverse=True)
    shares_cell = np.zeros((len(left), len(right)), bool)
    for start in range(0, len(cells), CELLS_PER_BATCH):
        membership = np.zeros(
            (len(earlier), min(CELLS_PER_BATCH, len(cells) - start)), np.float32
        )
        in_batch = (start <= cell_idx) & (cell_idx < start + CELLS_PER_BATCH)
        membership[row_idx[in_batch], cell_idx[in_batch] - start] = 1
        shares_cell |= membership[left] @ membership[right].T > 0
    return shares_cell


def _pad_and_normalise(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Zero-pad vectors to a common width and L2-normalise them in double precision."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width or lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return _l2_normalise(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)
