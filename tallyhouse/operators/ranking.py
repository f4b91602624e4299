"""Ranking, running totals and lead values that scale to groups of any size.

A window function processes an entire group in one task. To avoid this, these operators
range-partition the rows evenly, apply the window within each partition, and then combine the
results across partitions using one summary row each.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_on
from tallyhouse.sources.scratch import materialize


def top_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based row number in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so no range partitioning is needed.
    """
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def with_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column | str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add per-group running totals of non-null expressions, including the current row.

    ``order`` must be unique within a group. Summing the constant 1 produces row numbers.
    """
    partitioned_df = _range_partition(df, groups, order)
    partition_cols = ["_slice", *groups]
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset_window = (
        _partition_summary_window(groups)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = {name: f"_before_{name}" for name in totals}
    offsets_df = partitioned_df.groupBy(*partition_cols).agg(
        *[
            F.coalesce(F.sum(F.sum(value)).over(offset_window), F.lit(0)).alias(
                offset_cols[name]
            )
            for name, value in totals.items()
        ]
    )
    local_totals_df = partitioned_df.withColumns(
        {name: F.sum(value).over(running_window) for name, value in totals.items()}
    )
    return (
        join_on(local_totals_df, offsets_df, partition_cols, "inner")
        .withColumns({name: F.col(name) + F.col(offset_cols[name]) for name in totals})
        .drop("_slice", *offset_cols.values())
    )


def with_next_row(
    df: DataFrame, groups: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``next`` struct with the ``order`` and ``columns`` values of the group's next row.

    ``order`` must be unique within a group. ``next`` is null for the last row of each group.
    """
    partitioned_df = _range_partition(df, groups, order)
    group_key = F.struct(*groups)
    row_struct = F.struct(*order, *columns)
    # Only a partition's last group can continue into a later partition, starting at its first row.
    first_row = F.min(F.struct(group_key.alias("group"), row_struct.alias("row")))
    boundaries_df = partitioned_df.groupBy("_slice").agg(
        F.lead(first_row)
        .over(_partition_summary_window([]).orderBy("_slice"))
        .alias("_following")
    )
    local_lead = F.lead(row_struct).over(
        Window.partitionBy("_slice", *groups).orderBy(*order)
    )
    boundary_lead = F.when(
        F.col("_following.group") == group_key, F.col("_following.row")
    )
    return (
        partitioned_df.withColumn("next", local_lead)
        .join(F.broadcast(boundaries_df), "_slice")
        .withColumn("next", F.coalesce("next", boundary_lead))
        .drop("_slice", "_following")
    )


def _range_partition(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and materialize the rows, as sampled bounds can change on recomputation."""
    partitioned_df = df.repartitionByRange(*groups, *order)
    return materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))


def _partition_summary_window(groups: Sequence[str]) -> WindowSpec:
    """Return a window over a group's summary rows, at most one per shuffle partition."""
    return Window.partitionBy(*groups)
