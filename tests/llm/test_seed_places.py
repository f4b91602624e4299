"""Packed seeds are compact and still resolve to their first occurrence."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm import packs
from tallyhouse.llm.arrays import stable_argsort
from tallyhouse.llm.seed_places import SeedPositionTasks, unpack_spans_and_seeds
from tallyhouse.llm.surroundings import SeedContexts

PLACES = SeedPositionTasks(3, SeedContexts(4, 50, 50, 0.8))


def shuffle_by_bucket(batches) -> list[list[pa.RecordBatch]]:
    table = pa.Table.from_batches(list(batches)).sort_by("follows")
    return [
        table.filter(pc.field("bucket") == n).to_batches()
        for n in range(PLACES.buckets)
    ]


def test_packed_seed_takes_less_than_ten_bytes():
    seeds = np.random.default_rng(0).integers(2**62, size=100_000) << 2
    table = np.array([seeds, *np.divmod(np.arange(len(seeds)), 500)])
    assert sum(batch.nbytes for batch in PLACES.by_seed([table])) < 10 * len(seeds)


def test_shared_seeds_resolve_to_first_occurrence_across_chunks(monkeypatch):
    monkeypatch.setattr(packs, "PORTION_ROWS", 100)
    rng = np.random.default_rng(0)
    seeds = (rng.integers(2**62, size=500) << 2)[rng.zipf(1.3, 1000) % 500]
    table = np.array([seeds, rng.integers(-9, 9, 1000) << 59, rng.permutation(1000)])
    rows = table.T.tolist()
    expected = []
    for seed, doc_id, pos in rows:
        occurrences = [row[1:] for row in rows if row[0] == seed]
        origin_id, origin_pos = min(occurrences)
        if origin_id < max(occurrences)[0]:
            expected.append([doc_id, origin_id, pos, origin_pos, 0])

    by_seed = shuffle_by_bucket(PLACES.by_seed(np.hsplit(table, 20)))
    by_document = shuffle_by_bucket(
        batch for bucket in by_seed for batch in PLACES.shared(bucket)
    )
    actual = np.hstack([unpack_spans_and_seeds(bucket)[1] for bucket in by_document])
    assert sorted(actual.T.tolist()) == sorted(expected)


def test_argsort_is_stable_over_full_int64_range():
    rng = np.random.default_rng(0)
    values = rng.choice([-(2**63), -1, 0, 2**63 - 4], 1000) + rng.integers(4, size=1000)
    assert stable_argsort(values).tolist() == np.argsort(values, kind="stable").tolist()
