"""Find a column's heavy hitters without shuffling all of its distinct values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, columns: Sequence[str], one_in: int) -> DataFrame:
    """Return the non-null values of string columns that occur in at least 1 / ``one_in`` of rows.

    The first pass counts hash buckets. A heavy hitter must fall in a heavy bucket, and a column has
    at most ``one_in`` of those, so the second pass counts only the values in these buckets.
    """
    values_df = (
        df.unpivot([], list(columns), "column_name", "key_value")
        .dropna(subset=["key_value"])
        .withColumn("bucket", F.pmod(F.hash("key_value"), F.lit(100 * one_in)))
    )
    is_heavy = F.col("count") * one_in >= df.count()
    heavy_buckets_df = (
        values_df.groupBy("column_name", "bucket").count().filter(is_heavy)
    )
    return (
        values_df.join(
            F.broadcast(heavy_buckets_df), ["column_name", "bucket"], "left_semi"
        )
        .groupBy("column_name", "key_value")
        .count()
        .filter(is_heavy)
    )
