"""Derive and summarise change data capture (CDC) feeds.

A change feed has ``commit_version`` and ``change_type`` in addition to its table's columns. If a
key can change more than once in a version, ``change_id`` orders those changes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import concat_matching_names
from tallyhouse.operators.dedup import last_per_key
from tallyhouse.operators.ranking import with_next_row
from tallyhouse.operators.upsert import DELETE, INSERT, NEW_IMAGES, POSTIMAGE, PREIMAGE

CHANGE_ORDER = ("commit_version", "change_id")


def derive_change_feed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Derive, in one pass, the change feed of upserting each landing date's rows in order.

    Each date is one version, starting at 0. Rows are deduplicated per key and date, keeping the
    highest ``row_id``, which also bounds each window partition by the number of dates.
    """
    value_columns = [
        name for name in df.columns if name not in (*keys, "landed_on", "row_id")
    ]
    # One row per date is small enough for an unpartitioned window and a broadcast join.
    version = F.row_number().over(Window.orderBy("landed_on")).cast("long") - 1
    versions_df = (
        df.select("landed_on").distinct().withColumn("commit_version", version)
    )

    daily_df = last_per_key(
        df.dropna(subset=list(keys)), [*keys, "landed_on"], ["row_id"]
    )
    images_df = daily_df.select(
        *keys, "landed_on", F.struct(*value_columns).alias("after")
    ).withColumn(
        "before", F.lag("after").over(Window.partitionBy(*keys).orderBy("landed_on"))
    )
    changes = F.when(
        F.col("before").isNull(), F.create_map(F.lit(INSERT), "after")
    ).otherwise(F.create_map(F.lit(PREIMAGE), "before", F.lit(POSTIMAGE), "after"))
    return (
        images_df.join(F.broadcast(versions_df), "landed_on")
        .select(
            "commit_version", *keys, F.explode(changes).alias("change_type", "image")
        )
        .select("commit_version", "change_type", *keys, "image.*")
    )


def compute_net_changes(
    changes_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one net insert, update or delete per key, with before and after ``columns`` values.

    Keys whose first change is an insert and whose last is a delete are omitted.
    """
    change = F.struct(*CHANGE_ORDER, "change_type", *columns)
    first_last_df = (
        changes_df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            F.min(change).alias("first"),
            F.max(change).alias("last"),
            F.count("*").alias("rows"),
        )
    )
    existed = F.col("first.change_type") != INSERT
    exists = F.col("last.change_type") != DELETE
    net_change = (
        F.when(existed & exists, "update").when(exists, INSERT).otherwise(DELETE)
    )
    return first_last_df.filter(existed | exists).select(
        *keys,
        net_change.alias("net_change"),
        F.col("rows").alias("change_rows"),
        F.col("last.commit_version").alias("last_version"),
        *[
            F.when(existed, F.col("first")[name]).alias(f"{name}_before")
            for name in columns
        ],
        *[
            F.when(exists, F.col("last")[name]).alias(f"{name}_after")
            for name in columns
        ],
    )


def build_version_history(
    changes_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history per key, with validity ranges given as commit versions."""
    events_df = (
        changes_df.dropna(subset=list(keys))
        .filter(F.col("change_type").isin(*NEW_IMAGES, DELETE))
        .select(*keys, *CHANGE_ORDER, "change_type", *columns)
    )
    return (
        with_next_row(events_df, keys, CHANGE_ORDER, ["change_type"])
        .filter(F.col("change_type") != DELETE)
        .select(
            "change_id",
            *keys,
            F.col("commit_version").alias("valid_from"),
            F.col("next.commit_version").alias("valid_to"),
            F.col("next.change_type").alias("ended_by"),
            *columns,
        )
    )


def as_of(history_df: DataFrame, version: int) -> DataFrame:
    """Return the history rows that were valid at ``version``."""
    still_valid = F.col("valid_to").isNull() | (F.col("valid_to") > version)
    return history_df.filter((F.col("valid_from") <= version) & still_valid)


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys added, removed or changed between snapshots, with the changed columns."""
    columns = sorted(name for name in old_df.columns if name not in keys)
    joined_df = old_df.select(*keys, F.struct(*columns).alias("old")).join(
        new_df.select(*keys, F.struct(*columns).alias("new")), list(keys), "full"
    )
    before, after = F.col("old"), F.col("new")
    kind = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_columns = concat_matching_names(
        {name: ~before[name].eqNullSafe(after[name]) for name in columns}
    )
    return joined_df.filter(~before.eqNullSafe(after)).select(
        *keys,
        kind.alias("change_kind"),
        F.when(kind == "changed", changed_columns).alias("changed_columns"),
    )
