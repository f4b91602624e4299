"""Publish the gold tables as plain Parquet for tools that don't use this library.

Each table's directory contains exactly its current rows. Facts and the summary are partitioned by
month, and only changed partitions are rewritten. New files are written to a staging directory and
renamed into place. Replaced files are moved to ``_retired`` rather than deleted.
"""

import uuid
from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.bookkeeping import drop_metadata_columns
from tallyhouse.functions.columns import any_of
from tallyhouse.layers.dimensions import GOLD_DIMENSIONS
from tallyhouse.layers.summary import DAILY_SUMMARY, GROUP_KEYS, TOTALS
from tallyhouse.operators.frames import labelled_union, align_to_schema
from tallyhouse.operators.joins import join_on
from tallyhouse.operators.upsert import COMMIT_VERSION, ENDINGS, NEW_IMAGES
from tallyhouse.session import run_concurrently
from tallyhouse.sources.storage import Location
from tallyhouse.sources.table import Table
from tallyhouse.sources.versions import Commit
from tallyhouse.upkeep import DATED_TABLES
from tallyhouse.warehouse import GOLD, Warehouse

PUBLISHED_TABLES = (*GOLD_DIMENSIONS, *DATED_TABLES)
# Partition column for dated tables, formatted as yyyyMM.
MONTH_COLUMN = "month_id"
# The column summed as each table's control total, so consumers can check for data loss.
CONTROL_COLUMNS = {
    "order_items": "quantity",
    "order_returns": "return_days",
    DAILY_SUMMARY: "total_quantity",
}
# Tolerance for floating-point error from summation order, relative to max(abs(total), 1000).
ROUNDING_TOLERANCE = 1e-12

# How Spark and other Parquet readers represent a null partition value in a directory name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

type Months = Collection[int | None]


def publish_gold(warehouse: Warehouse, place: Location) -> None:
    """Sync the published tables under ``place`` with gold. Safe to retry after a failure."""
    run_id = uuid.uuid4().hex

    def publish_table(name: str) -> None:
        table = warehouse.table(GOLD, name)
        folder = place / name
        staged, retired = (
            place / subdir / run_id / name for subdir in ("_staged", "_retired")
        )
        if name in DATED_TABLES:
            _publish_months(
                table, folder, staged, retired, is_summary=name == DAILY_SUMMARY
            )
        else:
            drop_metadata_columns(table.read()).write.parquet(staged.path)
            _swap(folder, staged, retired)

    run_concurrently(warehouse.spark, publish_table, PUBLISHED_TABLES)


def summarize_published_months(warehouse: Warehouse, place: Location) -> DataFrame:
    """Return row count, distinct key count, control total and first file name per table and month.

    Files are read as plain Parquet, as an external tool would; the warehouse only supplies metadata.
    """

    def read_annotated_rows(name: str) -> DataFrame:
        commit = warehouse.table(GOLD, name).commit()
        keys = commit.keys or commit.columns.names[:1]
        control_value = (
            F.col(CONTROL_COLUMNS[name]) if name in CONTROL_COLUMNS else F.lit(None)
        )
        # Keep the file name only on each file's first row to reduce shuffle size.
        file_name = F.when(
            F.col("_metadata.row_index") == 0, F.col("_metadata.file_name")
        )
        row_number = F.row_number().over(
            Window.partitionBy(*keys, MONTH_COLUMN).orderBy(MONTH_COLUMN)
        )
        return (
            _read_published(place / name, commit.columns)
            .select(
                MONTH_COLUMN,
                *keys,
                control_value.cast("long").alias("total"),
                file_name.alias("file"),
            )
            .select(
                MONTH_COLUMN,
                "file",
                "total",
                (row_number == 1).alias("is_first_of_key"),
            )
        )

    rows = labelled_union(
        "table_name", {name: read_annotated_rows(name) for name in PUBLISHED_TABLES}
    )
    # Pre-aggregate, because taking the minimum file name directly would sort all rows again.
    counts_df = rows.groupBy("table_name", MONTH_COLUMN, "file").agg(
        F.count("*").alias("rows"),
        F.count_if("is_first_of_key").alias("keys"),
        F.sum("total").alias("total"),
    )
    return counts_df.groupBy("table_name", MONTH_COLUMN).agg(
        F.sum("rows").alias("row_count"),
        F.sum("keys").alias("key_count"),
        F.sum("total").alias("control_total"),
        F.min("file").alias("first_file"),
    )


def _read_published(folder: Location, columns: StructType) -> DataFrame:
    """Read a published table. Dimensions are unpartitioned, so their month column is null."""
    schema = StructType(list(columns)).add(MONTH_COLUMN, "integer")
    return folder.spark.read.schema(schema).parquet(folder.pattern)


def _publish_months(
    table: Table,
    folder: Location,
    staged: Location,
    retired: Location,
    is_summary: bool,
) -> None:
    commit = table.commit()
    marker_dir = folder / "_published"
    success_marker = marker_dir / f"_{commit.version:010d}_{commit.origin}"
    if success_marker.exists():
        return
    folder.make_folder()
    rows = drop_metadata_columns(table.read(commit.version))
    if folder.last_name(f"{MONTH_COLUMN}=") is None:
        # There are no published partitions to compare against, so write every month.
        _write_by_month(rows, staged)
        partitions = [
            name for name in staged.names() if name.startswith(f"{MONTH_COLUMN}=")
        ]
    else:
        # Always diff the summary: it is small, and only its published totals reveal rounding drift.
        changed_months = (
            None
            if is_summary
            else _months_changed_since_publish(table, commit, marker_dir.last_name())
        )
        if changed_months is None:
            changed_months = _find_changed_months(rows, folder, is_summary)
        if changed_months:
            _write_by_month(rows.filter(_in_months(changed_months)), staged)
        partitions = [
            f"{MONTH_COLUMN}={_HIVE_DEFAULT_PARTITION if month is None else month}"
            for month in changed_months
        ]
    # Until the success marker is written, this tells later runs that partition versions may be mixed.
    if not (start_marker := marker_dir / f"_{commit.version:010d}").exists():
        start_marker.write_text("")
    for partition in partitions:
        _swap(folder / partition, staged / partition, retired / partition)
    success_marker.write_text("")


def _find_changed_months(rows: DataFrame, folder: Location, is_summary: bool) -> Months:
    """Return the months whose published data differs from ``rows``."""
    published_df = _read_published(folder, rows.schema)
    rows = rows.withColumn(MONTH_COLUMN, _month_id())
    combined_df = labelled_union("side", {"gold": rows, "published": published_df})
    return _collect_months(
        _find_mismatched_totals(combined_df)
        if is_summary
        else _unequal_digests(combined_df)
    )


def _write_by_month(rows: DataFrame, staged: Location) -> None:
    # Rebalancing merges the rows of a small month into one file, and splits a large month.
    rebalanced_df = rows.withColumn(MONTH_COLUMN, _month_id()).hint(
        "rebalance", MONTH_COLUMN
    )
    rebalanced_df.sortWithinPartitions(MONTH_COLUMN, "date_id").write.partitionBy(
        MONTH_COLUMN
    ).parquet(staged.path)


def _months_changed_since_publish(
    table: Table, commit: Commit, last_marker: str | None
) -> Months | None:
    """Use the change feed to find the months with net changes since the last publish.

    Return None if that publish is missing or incomplete, or the table has since been rebuilt.
    """
    if last_marker is None or not last_marker.endswith(commit.origin):
        return None
    published_version = int(last_marker.split("_")[1])
    upserted_df = table.changes(published_version, commit.version, NEW_IMAGES)
    if commit.only_inserts:
        return _collect_months(upserted_df.withColumn(MONTH_COLUMN, _month_id()))

    join = partial(join_on, keys=commit.keys, null_safe=commit.null_safe)
    stale_keys_df = table.changes(published_version, commit.version, ENDINGS).select(
        *commit.keys
    )
    removed_df = join(
        table.read_around(stale_keys_df, commit.keys, published_version),
        stale_keys_df,
        how="left_semi",
    )
    later_changes_df = table.changes(
        published_version + 1, commit.version, ENDINGS
    ).select(*commit.keys, F.col(COMMIT_VERSION).alias("_ended_in"))
    is_superseded = F.col(COMMIT_VERSION) < F.col("_ended_in")
    added_df = join(
        upserted_df, later_changes_df, how="left_anti", condition=is_superseded
    )
    change_dfs = {
        "gained": added_df.select(*commit.columns.names),
        "lost": align_to_schema(removed_df, commit.columns),
    }
    combined_df = drop_metadata_columns(labelled_union("side", change_dfs)).withColumn(
        MONTH_COLUMN, _month_id()
    )
    return _collect_months(_unequal_digests(combined_df))


def _unequal_digests(combined_df: DataFrame) -> DataFrame:
    """Find months whose 128-bit digests differ between the two sides, without shuffling the rows."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [
        expr
        for name in combined_df.columns[1:]
        for expr in (F.col(name), F.col(name).isNull())
    ]
    digest = F.struct(
        F.count("*"),
        *[F.bit_xor(F.xxhash64(F.lit(salt), *hash_inputs)) for salt in range(2)],
    )
    digests_df = combined_df.groupBy(MONTH_COLUMN, "side").agg(digest.alias("digest"))
    return (
        digests_df.groupBy(MONTH_COLUMN, "digest").count().filter(F.col("count") == 1)
    )


def _find_mismatched_totals(combined_df: DataFrame) -> DataFrame:
    """Return summary groups that are missing from one side or whose totals differ beyond tolerance."""
    mismatch_conditions = [F.count("*") == 1]
    for name in TOTALS:
        min_total, max_total = F.min(name), F.max(name)
        is_double = dict(combined_df.dtypes)[name] == "double"
        tolerance = (
            ROUNDING_TOLERANCE * F.greatest(F.abs(max_total), F.lit(1000))
            if is_double
            else 0
        )
        mismatch_conditions += [F.count(name) == 1, max_total > min_total + tolerance]
    return (
        combined_df.groupBy(MONTH_COLUMN, *GROUP_KEYS)
        .agg(any_of(mismatch_conditions).alias("differs"))
        .filter("differs")
    )


def _month_id() -> Column:
    return F.floor(F.col("date_id") / 100).cast("int")


def _collect_months(rows: DataFrame) -> Months:
    return [month for (month,) in rows.select(MONTH_COLUMN).distinct().collect()]


def _in_months(months: Months) -> Column:
    """Build a month filter: the date range enables file skipping and the month list makes it exact."""
    date_id = F.col("date_id")
    month_ids = [month for month in months if month is not None]
    in_range = date_id.between(
        100 * min(month_ids, default=0), 100 * max(month_ids, default=0) + 99
    )
    return (in_range & _month_id().isin(month_ids)) | (
        date_id.isNull() & (None in months)
    )


def _swap(folder: Location, staged: Location, retired: Location) -> None:
    """Move ``folder`` to ``retired``, then ``staged`` to ``folder``. Either source may be missing."""
    if folder.exists():
        folder.publish_as(retired)
    if staged.exists():
        staged.publish_as(folder)
