"""Detect near-duplicate documents using SimHash fingerprints and pivot-based filtering.

A distance table holds each fingerprint's Hamming distances to a few dozen reference fingerprints,
the pivots. By the triangle inequality, the difference between two fingerprints' distances to any
pivot is a lower bound on their distance. Candidate pairs are pruned by this bound, and only the
remaining pairs are compared exactly.

The table also provides the blocking keys, called cells. Pivots are grouped into families whose
members differ only within one block of bits. Fingerprints that match on that block have the same
distances to the whole family, up to a constant. A near-duplicate pair differs in at most
``max_distance`` blocks, so it shares a cell for some combination of the other families, and no
pair is missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    changes,
    to_numpy_columns,
    mix64,
    split_by_size,
    expand_runs,
    union_nodes,
    rebatch_by_group,
)
from tallyhouse.llm.groups import (
    TILE_KEYS,
    filter_shared_cells,
    in_tiles,
    assign_component_ids,
)
from tallyhouse.llm.words import Words, make_text_udf
from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.scratch import materialize

BITS = 64
SHINGLE_SEED = 42
FAMILY_PIVOTS = 9
MAX_FAMILIES = 16
# Families are added until a cell holds at most this many unrelated fingerprints on average.
CELL_ROWS = 128
SLICE_ROWS = 2000
PAIRS_PER_BATCH = 1 << 18

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a signed long) and ``component_id`` for each document.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Null and blank texts have
    fingerprint 0 and are matched like any other. Duplicate rows get identical results. A row with
    a null id adds no edges; it takes the component of its exact fingerprint, or null if none exists.
    """
    signature = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select(F.col("doc_id").cast("long"), signature)
    )
    nodes = materialize(
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = nodes.join(
        assign_component_ids(find_near_duplicate_edges(nodes, max_distance)),
        "node",
        "left",
    )
    component_id = F.coalesce("component_id", "node").alias("component_id")
    components = components.select("fingerprint", component_id)
    labelled = join_dimension(fingerprints, materialize(components), ["fingerprint"])
    return labelled.select("doc_id", "fingerprint", "component_id")


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash: the bits set in over half of the XXH64 hashes of a text's word shingles.

    Text is ASCII-lowercased. A text shorter than ``shingle_words`` is treated as a single shingle.
    """
    return make_text_udf(partial(_compute_fingerprints, size=shingle_words), "long")(
        text
    )


def _compute_fingerprints(texts: pa.Array, size: int) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    normalised, offsets = words.spaced()
    shingle_counts = np.maximum(words.counts - size + 1, words.counts > 0)
    text_idx, positions = expand_runs(shingle_counts)
    start_word = words.bounds[text_idx] + positions
    end_word = np.minimum(start_word + size, words.bounds[text_idx + 1])
    slices = map(slice, offsets[start_word].tolist(), (offsets[end_word] - 1).tolist())
    shingles = map(normalised.tobytes().__getitem__, slices)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None]).view(np.int64)
    )


def find_near_duplicate_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``a``, ``b``) connecting each ``node`` to its ``fingerprint`` near-duplicates.

    Each task emits a spanning forest of the pairs it finds rather than every pair.
    """
    pivots = Pivots.for_rows(nodes.count(), max_distance)
    cells = nodes.mapInArrow(
        partial(_cells, pivots), "node long, fingerprint long, cell long"
    )
    tiles = in_tiles(filter_shared_cells(materialize(cells)), SLICE_ROWS)
    return tiles.mapInArrow(partial(_find_edges, pivots), "a long, b long")


class Pivots:
    """Families of reference fingerprints, one family for each block of bits."""

    def __init__(self, n_families: int, max_distance: int):
        if not 0 <= max_distance < n_families <= MAX_FAMILIES:
            raise ValueError(f"max_distance must be from 0 to {MAX_FAMILIES - 1}")
        self.max_distance = max_distance
        random_uint64 = partial(
            np.random.default_rng(0).integers, 1 << BITS, dtype=np.uint64
        )
        masks = [
            [sum(1 << bit for bit in range(i, BITS, n_families))]
            for i in range(n_families)
        ]
        bit_flips = random_uint64(size=(n_families, FAMILY_PIVOTS)) & np.array(
            masks, np.uint64
        )
        self.families = random_uint64(size=(n_families, 1)) ^ bit_flips
        self._multipliers = random_uint64(size=(n_families, FAMILY_PIVOTS, 1))

    @classmethod
    def for_rows(cls, rows: int, max_distance: int) -> "Pivots":
        """Choose the fewest families that keep cells small. Any count finds the same pairs."""
        n_families = max_distance + 1
        while n_families < MAX_FAMILIES:
            if rows <= CELL_ROWS * 2 ** (BITS * (1 - max_distance / n_families)):
                break
            n_families += 1
        return cls(n_families, max_distance)

    def table(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return Hamming distances indexed by family, pivot and fingerprint."""
        return np.bitwise_count(self.families[:, :, None] ^ fingerprints).view(np.int8)

    def cells(self, fingerprints: np.ndarray) -> Iterator[np.ndarray]:
        """Yield blocking keys for each combination of families that near-duplicates may share."""
        distances = self.table(fingerprints)
        relative_distances = (distances - distances[:, :1]).astype(np.uint64) + BITS
        family_hashes = mix64((relative_distances * self._multipliers).sum(axis=1))
        for subset in combinations(
            family_hashes, len(family_hashes) - self.max_distance
        ):
            yield np.sum(subset, axis=0).view(np.int64)


def _cells(
    pivots: Pivots, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, fingerprints = to_numpy_columns(batch, "node", "fingerprint")
        for cells in pivots.cells(fingerprints.view(np.uint64)):
            yield pa.record_batch(
                {"node": nodes, "fingerprint": fingerprints, "cell": cells}
            )


def _find_edges(
    pivots: Pivots, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the near-duplicate pairs in each tile.

    Pivot distances are several times larger than a fingerprint, so they are recomputed here
    instead of shuffled.
    """
    radius = pivots.max_distance
    for batch in rebatch_by_group(batches, TILE_KEYS):
        nodes, fingerprints = to_numpy_columns(batch, "node", "fingerprint")
        fingerprints = fingerprints.view(np.uint64)
        # Pivots from different families are independent and prune the most, so check them first.
        distance_table = (
            pivots.table(fingerprints).transpose(1, 0, 2).reshape(-1, len(batch))
        )
        tile_ids = np.cumsum(changes(*to_numpy_columns(batch, *TILE_KEYS)))
        roots = np.arange(len(batch))
        for a, b in _find_pairs_within_radius(
            tile_ids * 2 * BITS + distance_table[0], radius
        ):
            is_disconnected = roots[a] != roots[b]
            a, b = a[is_disconnected], b[is_disconnected]
            for distances in distance_table[1:]:
                candidate_idx = np.flatnonzero(
                    np.abs(distances[a] - distances[b]) <= radius
                )
                a, b = a[candidate_idx], b[candidate_idx]
            is_match = np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= radius
            union_nodes(roots, a[is_match], b[is_match])
        yield pa.record_batch({"a": nodes, "b": nodes[roots]}).filter(
            nodes != nodes[roots]
        )


def _find_pairs_within_radius(
    values: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row index pairs whose values differ by at most ``radius``."""
    order = np.argsort(values)
    next_idx = np.arange(1, len(values) + 1)
    pair_counts = (
        np.searchsorted(values[order], values[order] + radius, "right") - next_idx
    )
    for chunk in split_by_size(pair_counts, PAIRS_PER_BATCH):
        row_idx, offsets = expand_runs(pair_counts[chunk])
        yield order[chunk][row_idx], order[next_idx[chunk][row_idx] + offsets]
