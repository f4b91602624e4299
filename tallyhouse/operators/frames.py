"""Helpers for DataFrame unions and schema alignment."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.parsing import parse_strict, format_feed_value


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def labelled_union(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).filter(F.lit(False))


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Align ``df`` to ``schema``, filling missing columns with null and placing new ones last."""
    if schema.names == df.columns:
        return df
    return empty_dataframe(df.sparkSession, schema).unionByName(
        df, allowMissingColumns=True
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> list[Column]:
    """Cast columns to ``types``, using null if missing and reparsing if the source type differs."""
    source_types = dict(df.dtypes)

    def cast_column(name: str, type_name: str) -> Column:
        if name not in source_types:
            return F.lit(None).cast(type_name)
        if source_types[name] == type_name:
            return F.col(name)
        return parse_strict(
            format_feed_value(F.col(name), source_types[name]), type_name
        )

    return [
        cast_column(name, type_name).alias(name) for name, type_name in types.items()
    ]


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that grouping produces a grand total even for empty input."""
    return df.unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )
