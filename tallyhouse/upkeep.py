"""Table maintenance: row counts, per-run change metrics, compaction and file layout."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.bookkeeping import drop_metadata_columns
from tallyhouse.layers.summary import DAILY_SUMMARY
from tallyhouse.operators.frames import labelled_union, union_all
from tallyhouse.operators.upsert import (
    CHANGE_TYPE,
    COMMIT_VERSION,
    DELETE,
    INSERT,
    POSTIMAGE,
    MergeRule,
)
from tallyhouse.session import aggregate_pushdown_session, run_concurrently
from tallyhouse.sources.storage import Location
from tallyhouse.sources.table import Table
from tallyhouse.sources.versions import ORIGIN, Commit
from tallyhouse.warehouse import GOLD, LAYERS, Warehouse

log = logging.getLogger(__name__)

DATED_TABLES = ("order_items", "order_returns", "order_shipments", DAILY_SUMMARY)

# A table is compacted once a read scans this many folders and it has grown by this factor.
# The growth threshold bounds write amplification: total bytes rewritten stay within 5x table size.
FRAGMENTED_FOLDERS = 30
COMPACTION_GROWTH_FACTOR = 1.25


def row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the row count of every bronze, silver and gold table.

    Tables with no superseded or deleted rows can be counted from their Parquet footers.
    """
    zero_counts = []
    count_dfs = []
    commits_by_layer = defaultdict(dict)
    for layer, name, table in warehouse.tables():
        if layer not in LAYERS:
            continue
        labels = F.lit(layer).alias("layer"), F.lit(name).alias("table_name")
        zero_counts.append(F.struct(*labels, F.lit(0).alias("row_count")))
        commit = table.commit()
        has_duplicate_origin = any(
            commit.origin == other.origin
            for other in commits_by_layer.get(layer, {}).values()
        )
        if commit.ending_folders or has_duplicate_origin:
            count_dfs.append(table.read().agg(*labels, F.count("*").alias("row_count")))
        else:
            commits_by_layer[layer][name] = commit

    session = aggregate_pushdown_session(warehouse.spark)
    for layer, commits in commits_by_layer.items():
        footer_counts_df = _footer_counts(session, warehouse.folder(layer), commits)
        count_dfs.append(footer_counts_df.withColumn("layer", F.lit(layer)))
    # An empty table produces no footer count, so default every table to zero.
    all_tables_df = warehouse.spark.range(0, 1, 1, 1).select(
        F.inline(F.array(*zero_counts))
    )
    return (
        union_all([all_tables_df, *count_dfs])
        .groupBy("layer", "table_name")
        .agg(F.zeroifnull(F.sum("row_count")).alias("row_count"))
        .coalesce(1)
        .sortWithinPartitions(
            F.array_position(F.lit(list(LAYERS)), F.col("layer")), "table_name"
        )
    )


def _footer_counts(
    spark: SparkSession, layer: Location, tables: Mapping[str, Commit]
) -> DataFrame:
    """Count the rows in each data folder in a single scan, identifying tables by their origin."""
    paths = [
        (layer / name / folder).pattern
        for name, commit in tables.items()
        for folder in commit.image_folders
    ]
    scan_df = (
        spark.read.options(basePath=layer.path, ignoreInvalidPartitionPaths=True)
        .schema(f"{COMMIT_VERSION} long, {ORIGIN} string, {CHANGE_TYPE} string")
        .parquet(*paths)
    )
    # Spark pushes the count down to the footers only when grouping by all partition columns.
    counts_df = scan_df.groupBy(*scan_df.columns).agg(F.count("*").alias("row_count"))
    origin_to_name = [
        F.lit(value)
        for name, commit in tables.items()
        for value in (commit.origin, name)
    ]
    return counts_df.select(
        F.create_map(*origin_to_name)[F.col(ORIGIN)].alias("table_name"), "row_count"
    )


def growth_by_run(table: Table, versions: Sequence[int]) -> DataFrame:
    """Return each run's row count, net growth and updated key count, given its final version."""
    change_type = F.col(CHANGE_TYPE)
    row_delta = F.when(change_type == INSERT, 1).when(change_type == DELETE, -1)
    counts_by_version = {
        version: F.coalesce(
            F.sum(F.when(F.col(COMMIT_VERSION) <= version, row_delta)), F.lit(0)
        )
        for version in {-1, *versions}
    }
    run_stats = [
        F.struct(
            F.lit(run_no).alias("run_no"),
            counts_by_version[after].alias("row_count"),
            (counts_by_version[after] - counts_by_version[before]).alias("inserted"),
        )
        for run_no, (before, after) in enumerate(pairwise([-1, *versions]), start=1)
    ]
    update_counts = [
        F.when(
            F.col("run_no") == run_no,
            _scalar_row_count(changed_keys(table, before, after)),
        )
        for run_no, (before, after) in enumerate(pairwise(versions), start=2)
        if before != after and table.commit(after).keys
    ]
    return (
        table.changes(up_to=versions[-1])
        .agg(F.array(*run_stats).alias("runs"))
        .select(F.inline("runs"))
        .withColumn("updated", F.coalesce(*update_counts, F.lit(0).cast("long")))
    )


def changed_keys(table: Table, before: int, after: int) -> DataFrame:
    """Return the keys present in both versions whose values differ, ignoring metadata columns."""
    commit = table.commit(after)
    rule = MergeRule(tuple(commit.keys), COMMIT_VERSION, "last", commit.null_safe)
    old_df = drop_metadata_columns(table.read(before))
    new_df = rule.winners(table.changes(before, after, [POSTIMAGE]))
    values = F.struct(*old_df.columns)
    joined_df = rule.join(
        old_df.select(*rule.keys, values.alias("old")),
        new_df.select(*rule.keys, values.alias("new")),
        "inner",
    )
    return joined_df.filter(F.col("old") != F.col("new")).select(*rule.keys)


def compact_fragmented(tables: Iterable[Table]) -> None:
    """Compact keyed tables that have reached the fragmentation and growth thresholds."""
    for table in tables:
        commit = table.commit()
        is_fragmented = (
            len(commit.image_folders) >= FRAGMENTED_FOLDERS
            and commit.size >= COMPACTION_GROWTH_FACTOR * commit.compact_size
        )
        if is_fragmented and commit.keys:
            log.info("compacting %s", table.folder)
            table.compact(_clustering_columns(table))


def unused_folders(warehouse: Warehouse) -> DataFrame:
    """List data folders used only by earlier versions, which a retention policy may remove."""
    tables = [table for _, _, table in warehouse.tables()]
    paths = [path for table in tables for path in table.versions.unused_folders()]
    paths_array = F.lit(paths).cast("array<string>")
    return warehouse.spark.range(1).select(F.explode(paths_array).alias("folder"))


def cluster_by_date(
    warehouse: Warehouse, names: Sequence[str] = DATED_TABLES
) -> DataFrame:
    """Compact gold tables, clustering by date, and return their file layout before and after."""

    def cluster_table(name: str) -> DataFrame:
        table = warehouse.table(GOLD, name)
        before_df = describe_file_layout(table)
        table.compact(_clustering_columns(table))
        return labelled_union(
            "stage", {"before": before_df, "after": describe_file_layout(table)}
        )

    layouts = run_concurrently(warehouse.spark, cluster_table, names)
    return labelled_union("table_name", dict(zip(names, layouts, strict=True)))


def describe_file_layout(table: Table) -> DataFrame:
    """Return one row with the stored and current row counts, file count and mean files per day."""
    file_day_counts_df = table.stored_rows().groupBy("file", "date_id").count()
    return file_day_counts_df.agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("stored_rows"),
        F.count_distinct("file").alias("file_count"),
        F.try_divide(F.count("date_id"), F.count_distinct("date_id")).alias(
            "files_per_day"
        ),
    ).withColumn("row_count", _scalar_row_count(table.read()))


def _clustering_columns(table: Table) -> list[str]:
    """Return ``date_id`` if present, then the keys, so skewed dates split evenly across files."""
    commit = table.commit()
    date_columns = ["date_id"] if "date_id" in commit.columns.names else []
    return list(dict.fromkeys([*date_columns, *commit.keys]))


def _scalar_row_count(rows: DataFrame) -> Column:
    return rows.groupBy().count().scalar()
