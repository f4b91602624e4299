"""Numpy and Arrow idioms that the operators share inside their tasks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, by the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def offsets(counts: np.ndarray) -> np.ndarray:
    """Where runs of the given lengths start when laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of the given lengths: the run of each element, and its place in that run."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - offsets(counts)[run]


def changes(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before them; the first does."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed


def run_bounds(opens: np.ndarray) -> np.ndarray:
    """The rows that open a run, followed by the number of rows."""
    return np.append(np.flatnonzero(opens), len(opens))


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """The stable order of 64-bit integers. A plain sort of their leading bits does most of it."""
    if not len(values):
        return np.arange(0)
    bits = len(values).bit_length()
    above = (values - values.min()).view(np.uint64)
    leading = above >> max(int(above.max()).bit_length() + bits - 64, 0) << bits
    order = np.sort(leading | np.arange(len(values), dtype=np.uint64)).view(np.int64)
    order &= (1 << bits) - 1
    return order[np.argsort(values[order], kind="stable")]


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Cut rows into stretches whose sizes, without the first, add up to less than ``limit``."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return [slice(*ends) for ends in pairwise([0, *cuts.tolist(), len(sizes)])]


def merge_spans(
    owners: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite the spans of each owner that overlap or touch, and sort them."""
    order = np.lexsort((starts, owners))
    owners = owners[order]
    starts = starts[order]
    ends = ends[order]
    apart = np.cumsum(changes(owners)) << 32
    reach = np.maximum.accumulate(apart + ends)
    opens = np.ones(len(owners), bool)
    opens[1:] = (apart + starts)[1:] > reach[:-1]
    return owners[opens], starts[opens], (reach - apart)[run_bounds(opens)[1:] - 1]


def union_nodes(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Link the nodes ``a`` and ``b``, so that ``roots`` names each node's least relative."""
    while (apart := roots[a] != roots[b]).any():
        a, b = roots[a[apart]], roots[b[apart]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(higher := roots[roots], roots):
            roots[:] = higher


def to_numpy_columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Columns without nulls as numpy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def to_struct_array(**fields) -> pa.StructArray:
    """An array of structs from one array per field."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list_array(owners: np.ndarray, values: pa.Array, rows: int) -> pa.ListArray:
    """For each of ``rows`` rows the list of its values, which are sorted by their ``owners``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(rows + 1)), values
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Recut sorted batches so that no group spans two. Groups must be of a bounded size."""
    held = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*held, batch])
        last = int(np.flatnonzero(changes(*to_numpy_columns(batch, *keys)))[-1])
        held = [batch.slice(last)]
        if last:
            yield batch.slice(0, last)
    yield from held
