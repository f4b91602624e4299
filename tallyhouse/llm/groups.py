"""Group operations for skewed data, where one key may hold a large share of the rows."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import to_numpy_columns, union_nodes
from tallyhouse.operators import joins
from tallyhouse.operators.components import connected_components
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.storage import input_bytes_within

# Any group outside the largest MAX_HOT_GROUPS holds less than 1 / MAX_HOT_GROUPS of the rows.
MAX_HOT_GROUPS = 10_000
HOT_GROUP_ROWS = 1000
SAMPLE_FRACTION = 0.01
# Maximum number of edges that one task resolves in memory, at 16 bytes each.
TASK_LINKS = 200_000

TILE_KEYS = ("cell", "low", "high")


def with_group_aggregates(
    rows: DataFrame, key: str, aggs: Mapping[str, Column]
) -> DataFrame:
    """Add per-group aggregates to each row, shuffling the rows once.

    Regular groups are aggregated with a window function. Hot keys are pre-aggregated map-side and
    their rows are salted to avoid skew. They are detected by sampling, which doesn't affect the
    result. ``rows`` is read up to three times, and ``key`` must be a non-null integer column.
    """
    hot_keys = (
        rows.sample(SAMPLE_FRACTION, seed=0)
        .groupBy(key)
        .count()
        .filter(F.col("count") >= HOT_GROUP_ROWS * SAMPLE_FRACTION)
        .orderBy(F.desc("count"), key)
        .take(MAX_HOT_GROUPS)
    )
    if not hot_keys:
        window = Window.partitionBy(key)
        return rows.withColumns({name: agg.over(window) for name, agg in aggs.items()})
    agg_struct = F.struct(*[agg.alias(name) for name, agg in aggs.items()]).alias(
        "_hot"
    )
    hot_keys_sql = ", ".join(str(row[key]) for row in hot_keys)
    hot_aggregates = (
        rows.filter(f"{key} IN ({hot_keys_sql})").groupBy(key).agg(agg_struct)
    )
    is_hot = F.col("_hot").isNotNull()
    window = Window.partitionBy(key, "_salt")
    return (
        rows.join(F.broadcast(hot_aggregates), key, "left")
        .withColumn("_salt", F.when(is_hot, F.hash(*rows.columns)))
        .withColumns(
            {
                name: F.when(is_hot, F.col("_hot")[name]).otherwise(agg.over(window))
                for name, agg in aggs.items()
            }
        )
        .drop("_hot", "_salt")
    )


def filter_shared_cells(rows: DataFrame) -> DataFrame:
    """Keep rows whose ``cell`` has more than one row, adding its row count as ``cell_rows``."""
    with_counts = with_group_aggregates(rows, "cell", {"cell_rows": F.count("*")})
    return with_counts.filter(F.col("cell_rows") > 1)


def in_tiles(rows: DataFrame, slice_rows: int) -> DataFrame:
    """Replicate rows into tiles of bounded size so that every pair in a ``cell`` shares a tile.

    Each cell is hash-partitioned by ``node`` into slices of about ``slice_rows`` rows. A tile holds
    the slices ``low`` and ``high``, sorted in that order by each row's ``slice`` column. Nearly all
    cells fit in a single slice, and therefore a single tile.
    """
    num_slices = F.ceil(F.col("cell_rows") / slice_rows)
    return (
        rows.withColumn("slice", F.pmod(F.xxhash64("node"), num_slices).cast("int"))
        .withColumn(
            "_other", F.explode(F.sequence(F.lit(0), (num_slices - 1).cast("int")))
        )
        .withColumns(
            {"low": F.least("slice", "_other"), "high": F.greatest("slice", "_other")}
        )
        .drop("_other", "cell_rows")
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "slice")
    )


def assign_component_ids(links: DataFrame) -> DataFrame:
    """Return each ``node`` in the edge list (``a``, ``b``) with its ``component_id``.

    The graph is contracted on the cluster until the remaining edges fit in one task.
    """
    components = connected_components(links, _finish_components, TASK_LINKS)
    with_ids = with_group_aggregates(
        components, "component", {"component_id": F.min("node")}
    )
    return with_ids.drop("component")


def _finish_components(links: DataFrame) -> DataFrame:
    def run_union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = np.concatenate(
            to_numpy_columns(pa.concat_batches(list(batches)), "a", "b")
        )
        nodes, node_idx = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(nodes))
        union_nodes(roots, *node_idx.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "leader": nodes[roots]})

    return links.coalesce(1).mapInArrow(run_union_find, "node long, leader long")


def join_by_document(documents: DataFrame, details: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id``, broadcasting ``details`` when it is small to avoid shuffling the text."""
    details = materialize(details)
    if input_bytes_within(details, joins.BROADCAST_FILE_BYTES):
        details = F.broadcast(details)
    return joins.join_on(documents, details, ["doc_id"], how, null_safe=False)
