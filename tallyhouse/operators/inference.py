"""Infer CSV column types from their values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.parsing import parse_strict

# A column gets the first type that all its values parse as, falling back to string.
INFERRED_TYPES = ("bigint", "double", "date", "timestamp")


def count_type_matches(
    records_df: DataFrame, headers_df: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Count the values that parse as each type, per group and column name.

    Also returns each column's position (``place``) and ``value_count``. ``records_df`` must have
    ``fields`` and ``header`` columns. ``headers_df`` supplies headers that have no records.
    """
    header_only_df = headers_df.select(
        *group_keys, "header", F.array().cast("array<string>").alias("fields")
    )
    value = F.col("value")
    return (
        records_df.select(*header_only_df.columns)
        .unionByName(header_only_df)
        .select(
            *group_keys, "fields", F.posexplode("header").alias("place", "column_name")
        )
        .withColumn("value", F.nullif(F.get("fields", F.col("place")), F.lit("")))
        .groupBy(*group_keys, "column_name")
        .agg(
            F.min("place").alias("place"),
            F.count(value).alias("value_count"),
            *[
                F.count(parse_strict(value, name)).alias(name)
                for name in INFERRED_TYPES
            ],
        )
    )


def narrowest_type() -> Column:
    """Return the inferred type for a row of ``count_type_matches``, or a sum of such rows."""
    value_count = F.col("value_count")
    matching_types = [
        F.when((value_count > 0) & (F.col(name) == value_count), name)
        for name in INFERRED_TYPES
    ]
    return F.coalesce(*matching_types, F.lit("string"))
