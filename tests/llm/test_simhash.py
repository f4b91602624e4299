"""SimHash fingerprints and near-duplicate clusters match a brute-force, all-pairs reference."""

import random

import pytest
import xxhash

from tallyhouse.llm import simhash
from tallyhouse.llm.groups import assign_component_ids
from tests.llm.corpora import (
    TEXT_SCHEMA,
    apply_random_edits,
    edge_case_rows,
    random_words,
    with_conflicting_columns,
)
from tests.support import make_df, sort_rows, collect_sorted


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(words[pos : pos + 4]), 42):064b}"
        for pos in starts
    ]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def brute_force_components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    components = {}
    for root in sorted(fingerprints):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += [
                    n
                    for n in fingerprints
                    if (fingerprints[node] ^ fingerprints[n]).bit_count() <= radius
                ]
    return components


def test_matches_brute_force_on_near_duplicates_and_edge_case_rows(spark):
    texts = [
        " ".join(apply_random_edits(random_words(n % 10, 400), n % 7, n))
        for n in range(70)
    ]
    rows = [
        *enumerate(texts + ["A b", "a\tB", "a b c d", "a b c d e"]),
        *edge_case_rows(),
    ]
    fingerprints = {text: reference_fingerprint(text) for _, text in rows}
    components = brute_force_components(
        {n: fingerprints[text] for n, text in rows if n is not None}, 4
    )
    component_by_fingerprint = {
        fingerprints[text]: components[n] for n, text in rows if n is not None
    }
    result = simhash.near_duplicates(
        with_conflicting_columns(make_df(spark, rows, TEXT_SCHEMA))
    )
    expected = [
        (
            n,
            signed(fingerprints[text]),
            component_by_fingerprint.get(fingerprints[text]),
        )
        for n, text in rows
    ]
    assert collect_sorted(result) == sort_rows(expected)
    assert len(set(components.values())) < len(component_by_fingerprint) - 10


@pytest.mark.parametrize(
    "radius, cell_rows, slice_rows", [(4, 128, 2000), (4, 0.0001, 10), (6, 1, 50)]
)
def test_components_match_brute_force_regardless_of_bucketing_and_tiling(
    spark, monkeypatch, radius, cell_rows, slice_rows
):
    monkeypatch.setattr(simhash, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(simhash, "SLICE_ROWS", slice_rows)
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    while len(fingerprints) < 600:
        flipped_bits = rng.sample(range(64), radius + rng.randrange(2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    nodes = make_df(
        spark, list(enumerate(map(signed, fingerprints))), "node long, fingerprint long"
    )
    components = dict(
        assign_component_ids(simhash.find_near_duplicate_edges(nodes, radius)).collect()
    )
    assert {n: components.get(n, n) for n in range(600)} == brute_force_components(
        dict(enumerate(fingerprints)), radius
    )


def test_handles_empty_input(spark):
    assert simhash.near_duplicates(make_df(spark, [], TEXT_SCHEMA)).collect() == []
