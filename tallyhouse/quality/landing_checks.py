"""Data quality checks for landing files, either archived or still in the landing directory.

Each check takes lines with ``feed``, ``file_name``, ``line_text`` and a ``line_id`` sort key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import FACT_FEEDS, Feed
from tallyhouse.functions.csv_fields import split_fields
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.frames import labelled_union
from tallyhouse.operators.inference import (
    INFERRED_TYPES,
    narrowest_type,
    count_type_matches,
)
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ranking import with_running_totals
from tallyhouse.operators.rescue import apply_schema, with_header_layout
from tallyhouse.operators.upsert import MergeRule
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import Table

FILE_KEYS = ["feed", "file_name"]
COLUMN_KEYS = ["feed", "column_name"]

# The audit table that holds the inferred type of each feed's columns.
SCHEMAS_TABLE = "landing_schemas"


def _csv_headers(lines: DataFrame) -> DataFrame:
    """Return one row per .csv file with its ``header``, header line id and data row count."""
    is_non_empty = F.col("line_text") != ""
    # Spark's text reader drops a byte-order mark, so the loader never sees one.
    header = F.regexp_replace(
        F.min_by("line_text", "line_id"), "^\N{BYTE ORDER MARK}", ""
    )
    return materialize(
        lines.filter(F.col("file_name").endswith(".csv"))
        .groupBy(*FILE_KEYS)
        .agg(
            F.min("line_id").alias("header_id"),
            split_fields(header).alias("header"),
            (
                F.count_if(is_non_empty) - F.min_by(is_non_empty.cast("int"), "line_id")
            ).alias("data_rows"),
        )
    )


def _parse_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Split each data row into ``fields`` and attach its file's metadata from ``headers``."""
    return (
        join_dimension(
            lines.filter(F.col("line_text") != ""), headers, FILE_KEYS, "inner"
        )
        .filter(F.col("line_id") != F.col("header_id"))
        .withColumn("fields", split_fields(F.col("line_text")))
        .drop("line_id", "line_text", "header_id", "data_rows")
    )


def header_drift(lines: DataFrame) -> DataFrame:
    """Return files whose header differs from their feed's first file, with the differences."""
    headers = _csv_headers(lines)
    baselines = headers.groupBy("feed").agg(
        F.min_by("header", "file_name").alias("baseline")
    )
    header = F.col("header")
    baseline = F.col("baseline")

    def format_column_diff(names: Column, other_names: Column) -> Column:
        return F.array_join(
            F.filter(names, lambda name: ~F.array_contains(other_names, name)), ","
        )

    is_reordered = F.array_intersect(header, baseline) != F.array_intersect(
        baseline, header
    )
    return (
        join_dimension(headers, baselines, ["feed"], "inner")
        .filter(header != baseline)
        .select(
            *FILE_KEYS,
            format_column_diff(header, baseline).alias("new_columns"),
            format_column_diff(baseline, header).alias("missing_columns"),
            is_reordered.alias("reordered"),
            "data_rows",
        )
    )


def rescued_fields(lines: DataFrame) -> DataFrame:
    """Summarise the values rescued by the fact loaders, by feed, field name and cause."""
    headers = _csv_headers(lines)
    return labelled_union(
        "feed", {f.name: _count_rescued_fields(lines, headers, f) for f in FACT_FEEDS}
    )


def _count_rescued_fields(
    lines: DataFrame, headers: DataFrame, feed: Feed
) -> DataFrame:
    feed_filter = F.col("feed") == feed.name
    layouts = with_header_layout(headers.filter(feed_filter), feed.types)
    return (
        apply_schema(_parse_records(lines.filter(feed_filter), layouts), feed.types)
        # Use inline_outer so the optimiser doesn't repeat the whole parse in a filter.
        .select("file_name", F.inline_outer("rescued"))
        .dropna(subset=["cause"])
        .groupBy(F.col("name").alias("field_name"), "cause")
        .agg(
            F.count("*").alias("value_count"),
            F.count_distinct("file_name").alias("file_count"),
            F.min("file_name").alias("first_file"),
            F.min("value").alias("least_value"),
        )
    )


def infer_schemas(lines: DataFrame, schema_table: Table) -> DataFrame:
    """Store new columns' inferred types in ``schema_table`` and count mismatches in all files.

    A column's type is inferred from the first file that contains it. Later runs never change it.
    """
    headers = _csv_headers(lines)
    type_matches = materialize(
        count_type_matches(_parse_records(lines, headers), headers, FILE_KEYS)
    )
    first_seen = first_per_key(type_matches, COLUMN_KEYS, ["file_name"]).select(
        *COLUMN_KEYS,
        F.col("file_name").alias("first_file"),
        narrowest_type().alias("kept_type"),
    )
    if schema_table.exists():
        first_seen = first_seen.join(schema_table.read(), COLUMN_KEYS, "left_anti")
    schema_table.merge(first_seen, MergeRule(tuple(COLUMN_KEYS)))

    count_cols = ["value_count", *INFERRED_TYPES]
    totals = type_matches.groupBy(*COLUMN_KEYS).agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )
    match_counts = [
        F.when(F.col("kept_type") == name, F.col(name)) for name in INFERRED_TYPES
    ]
    return totals.join(schema_table.read(), COLUMN_KEYS).select(
        *COLUMN_KEYS,
        "first_file",
        "kept_type",
        narrowest_type().alias("overall_type"),
        "value_count",
        (F.col("value_count") - F.coalesce(*match_counts, "value_count")).alias(
            "misfit_count"
        ),
    )


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Find line-for-line duplicates within a feed, treating the first file by name as the original.

    Files are never collected onto a single node. An order-independent checksum rules out most
    files without shuffling their lines. Only the remaining candidates have their lines numbered
    and are compared by a 180-bit fingerprint of the numbered lines.
    """
    checksums = materialize(
        lines.groupBy(*FILE_KEYS).agg(
            F.count("*").alias("line_count"),
            F.bit_xor(F.xxhash64("line_text")).alias("checksum"),
        )
    )
    candidates = _find_duplicates_by(
        checksums, ["feed", "line_count", "checksum"]
    ).select(*FILE_KEYS)
    hashed = join_dimension(lines, candidates, FILE_KEYS, "inner").select(
        *FILE_KEYS, "line_id", F.sha2("line_text", 256).alias("line_hash")
    )
    numbered = with_running_totals(hashed, FILE_KEYS, ["line_id"], {"number": F.lit(1)})
    digests = numbered.select(
        *FILE_KEYS, F.sha2(F.concat("line_hash", "number"), 256).alias("digest")
    )
    digest_chunks = [
        F.conv(F.substring("digest", pos, 15), 16, 10).cast("long")
        for pos in (1, 16, 31)
    ]
    fingerprints = materialize(
        digests.groupBy(*FILE_KEYS).agg(
            F.count("*").alias("line_count"),
            F.array(*map(F.bit_xor, digest_chunks)).alias("fingerprint"),
        )
    )
    return (
        _find_duplicates_by(fingerprints, ["feed", "line_count", "fingerprint"])
        .filter(F.col("file_name") != F.col("original_file"))
        .select(*FILE_KEYS, "original_file", "line_count")
    )


def _find_duplicates_by(files: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return files that match another file on ``key_cols``, with each group's first file name."""
    duplicate_groups = (
        files.groupBy(*key_cols)
        .agg(F.min("file_name").alias("original_file"), F.count("*").alias("files"))
        .filter(F.col("files") > 1)
    )
    return join_dimension(files, duplicate_groups, key_cols, "inner")
