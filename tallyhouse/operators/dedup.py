"""Deduplicate rows by key, using an explicit sort order for deterministic results.

Spark plans ``row_number() = 1`` as a group limit on both sides of the shuffle. Each task
therefore shuffles at most one row per key, even when keys are heavily skewed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the row with the lowest ``order`` for each key, sorting nulls last."""
    return _first_row_per_key(rows, keys, [F.asc_nulls_last(name) for name in order])


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``order`` for each key."""
    return _first_row_per_key(rows, keys, [F.desc_nulls_last(name) for name in order])


def _first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_place", row_number)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )
