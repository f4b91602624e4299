"""Cube aggregation with exact distinct counts, using one shuffle per counted column.

``cube().agg(count_distinct(a), count_distinct(b))`` replicates every row once per grouping set and
aggregate before the shuffle: 48 times for four dimensions. This module instead reduces rows to a
few hashes and groups them by the counted ID before expanding them into grouping sets.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_cube(
    df: DataFrame,
    group_keys: Sequence[str],
    dimensions: Sequence[str],
    sums: Mapping[str, Column],
    distinct_counts: Mapping[str, str],
) -> DataFrame:
    """Group by ``group_keys`` and each subset of ``dimensions``, which should be low-cardinality.

    ``rolled_up`` has a bit set for each dimension outside the grouping set, with the first as the
    most significant bit. ``df`` is scanned once for the sums and once per distinct count.
    """
    hashes = F.array(
        *[F.xxhash64(F.lit(name), name) for name in (*dimensions, *group_keys)]
    )

    def expand_to_cells(base_cell: Column) -> Column:
        return _cell_keys(base_cell, len(dimensions), len(group_keys))

    masked_dimensions = {
        name: F.when(F.bit_get("rolled_up", F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    cube_df = _assert_unique_keys(
        df.groupBy(*group_keys, *dimensions)
        .agg(*[F.sum(value).alias(name) for name, value in sums.items()])
        .select("*", F.posexplode(expand_to_cells(hashes)).alias("rolled_up", "_cell"))
        .withColumns(masked_dimensions)
        .groupBy("_cell", *group_keys, "rolled_up", *dimensions)
        .agg(*[F.sum(name).alias(name) for name in sums])
    )
    for name, id_column in distinct_counts.items():
        distinct_cells = F.array_distinct(
            F.flatten(F.transform("_finest", expand_to_cells))
        )
        counts_df = (
            df.dropna(subset=[id_column])
            .groupBy(id_column, *group_keys)
            # The set size is bounded by the cube's finest grain, regardless of rows per ID.
            .agg(F.collect_set(hashes).alias("_finest"))
            .select(F.explode_outer(distinct_cells).alias("_cell"))
            .groupBy("_cell")
            .agg(F.count("*").alias(name))
        )
        cube_df = cube_df.join(counts_df, "_cell", "left").fillna(0, subset=[name])
    return cube_df.drop("_cell")


def _cell_keys(hashes: Column, dimension_count: int, group_key_count: int) -> Column:
    """Return the keys of all cube cells a row contributes to, ordered by ``rolled_up``.

    ``hashes`` has one hash per column: dimensions first, then group keys. A cell's key is the XOR
    of the hashes of its grouping columns.
    """
    group_hashes = [hashes[dimension_count + i] for i in range(group_key_count)]
    keys = [
        reduce(lambda acc, x: acc.bitwiseXOR(x), group_hashes, F.lit(0).cast("long"))
    ]
    for i in reversed(range(dimension_count)):
        keys = [key.bitwiseXOR(hashes[i]) for key in keys] + keys
    return F.array(*keys)


def _assert_unique_keys(cells_df: DataFrame) -> DataFrame:
    """Fail on a 64-bit cell key collision rather than return incorrect counts."""
    key_count = F.count("*").over(Window.partitionBy("_cell"))
    unique_check = F.assert_true(
        F.col("_sharing") == 1, "two cells of the cube share a key"
    )
    return (
        cells_df.withColumn("_sharing", key_count)
        .filter(unique_check.isNull())
        .drop("_sharing")
    )
