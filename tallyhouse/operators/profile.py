"""Data profiling. Each profile scans the table once, regardless of the number of columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.functions.columns import named


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, blank string count and null fraction."""

    def build_column_stats(name: str) -> Column:
        column = named(name)
        is_string = isinstance(df.schema[name].dataType, StringType)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(column)).alias("null_count"),
            F.count_if(F.trim(column) == "" if is_string else F.lit(False)).alias(
                "blank_count"
            ),
        )

    return (
        df.agg(F.array(*map(build_column_stats, df.columns)).alias("columns"))
        .select(F.inline("columns"))
        .withColumn("null_share", F.try_divide("null_count", "row_count"))
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return row, null, distinct and character counts for each column of an all-string table."""
    column_map = F.create_map(
        *[expr for name in df.columns for expr in (F.lit(name), named(name))]
    )
    value_counts_df = (
        df.select(F.explode(column_map).alias("column_name", "value"))
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero-count row per column so that an empty table still produces a profile.
    column_names = F.explode(F.lit(df.columns))
    zero_counts_df = df.sparkSession.range(0, 1, 1, 1).select(
        column_names, F.lit(None), F.lit(0)
    )
    count = F.col("count")
    return (
        value_counts_df.union(zero_counts_df)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), count)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.sum(count * F.coalesce(F.length("value"), F.lit(0))).alias("total_chars"),
        )
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with total and distinct row counts, ignoring keys with any null."""
    versions_df = df.dropna(subset=list(keys)).groupBy(*df.columns).count()
    return (
        versions_df.groupBy(*keys)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("version_count"))
        .filter(F.col("row_count") > 1)
    )


def build_value_map(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Map each distinct value of the string columns in ``rules`` to its cleaned value and count.

    Values are aggregated first, so each rule runs once per distinct value instead of once per row.
    """
    values_df = df.unpivot([], list(rules), "column_name", "raw_value")
    values_df = values_df.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("row_count")
    )
    clean_value = F.coalesce(
        *[F.when(F.col("column_name") == name, rules[name]) for name in rules]
    )
    return values_df.withColumns(dict.fromkeys(rules, F.col("raw_value"))).select(
        "column_name", "raw_value", clean_value.alias("clean_value"), "row_count"
    )
