"""Read CSV files from a landing folder, handling schema drift between files.

Spark's CSV reader matches columns by position, so it would silently misread reordered columns.
This module reads files as text and parses each line against its own file's header. Large files
are still read in parallel: tasks share only one metadata row per input split.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.bookkeeping import (
    ARRIVAL,
    METADATA_COLUMNS,
    INGESTED_AT,
    RESCUED_DATA,
    SOURCE_FILE,
)
from tallyhouse.feeds import Feed
from tallyhouse.functions.csv_fields import has_open_quote, split_fields
from tallyhouse.operators.rescue import apply_schema, with_header_layout
from tallyhouse.sources.broken_records import merge_multiline_records
from tallyhouse.sources.file_stream import Stream, file_reader
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.storage import Location

FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class LandingFolder:
    """A folder that receives a feed's CSV files, delivered in file name order.

    With ``multiline``, quoted fields may contain line breaks; otherwise every line is a row. With
    ``infer_types``, the bronze schema is inferred from the first file, not taken from the feed.
    With ``in_parts``, there is one subfolder per delivery, and each file in it is itself a folder
    of part files with headers, as produced by a distributed writer.
    """

    folder: Location
    multiline: bool = False
    infer_types: bool = False
    in_parts: bool = False
    files_per_batch: int = FILES_PER_BATCH

    def line_stream(self) -> Stream:
        """Stream the lines of all .csv files in the folder, recursively, with split metadata."""
        reader = file_reader(self.folder.spark).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return Stream(self._lines(reader))

    def first_file_lines(self) -> DataFrame | None:
        """Return the lines of the first non-empty file by name, or None if there is none yet."""
        if not self.folder.names():
            return None
        spark = self.folder.spark
        file_name = F.regexp_extract(
            _relative_path(self.folder, F.col("path")), r"(?s).*?\.csv(/|\z)", 0
        )
        listing = self._files(spark.read.format("binaryFile")).filter(
            F.col("length") > 0
        )
        paths = listing.select(F.col("_metadata.file_path").alias("path"))
        (first_file,) = paths.agg(F.min(file_name)).first()
        return first_file and self._lines(spark.read).filter(file_name == first_file)

    def records(self, raw_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return CSV records and per-split metadata. The input must come directly from the scan."""
        lines = number_lines(raw_lines)
        splits = materialize(_describe_splits(lines, self.folder))
        if self.multiline and not splits.filter(F.col("open_quotes") > 0).isEmpty():
            return merge_multiline_records(lines, splits), splits
        return lines, splits

    def _lines(self, reader) -> DataFrame:
        return lines_with_split_info(
            self._files(reader.format("text").option("lineSep", "\n"))
        )

    def _files(self, reader) -> DataFrame:
        reader = reader.option("recursiveFileLookup", True)
        if self.in_parts:
            return reader.load(f"{self.folder.pattern}/*/*.csv")
        return reader.option("pathGlobFilter", "*.csv").load(self.folder.pattern)


def read_lines(root: Location) -> DataFrame:
    """Read all lines under ``root``, which has one subfolder per feed, for the landing checks."""
    scan = root.spark.read.text(root.pattern, lineSep="\n", recursiveFileLookup=True)
    path_parts = F.split(_relative_path(root, F.col("path")), "/", 2)
    return number_lines(lines_with_split_info(scan)).select(
        path_parts[0].alias("feed"),
        F.get(path_parts, 1).alias("file_name"),
        F.struct("split", "line").alias("line_id"),
        _strip_carriage_return(F.col("text")).alias("line_text"),
    )


def lines_with_split_info(scan: DataFrame) -> DataFrame:
    """Select each line's ``text``, file ``path`` and input ``split`` offset from a text scan."""
    return scan.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("text"),
    )


def number_lines(batch: DataFrame) -> DataFrame:
    """Add a ``line`` ID that is consecutive within each split. The batch must be unshuffled."""
    return batch.withColumn("line", F.monotonically_increasing_id())


def with_fields(records: DataFrame, splits: DataFrame) -> DataFrame:
    """Parse records into ``fields`` and join split metadata, skipping headers and empty lines."""
    is_header = (F.col("split") == 0) & (F.col("line") == F.col("first_line"))
    return (
        records.filter(~F.col("text").isin("", "\r"))
        .join(splits, ["path", "split"])
        .filter(~is_header)
        .withColumn("fields", _parse_fields(F.col("text")))
    )


def bronze_rows(records: DataFrame, splits: DataFrame, feed: Feed) -> DataFrame:
    """Convert each non-empty data record to a typed row with rescued data and provenance columns.

    A column whose name isn't a plain lowercase identifier, or matches a metadata column, is stored
    as ``_column_<index>`` to avoid name collisions.
    """
    types = {
        f"_column_{index}": dtype for index, dtype in enumerate(feed.types.values())
    }
    columns = [
        F.col(safe_name).alias(name if _is_safe_column_name(name) else safe_name)
        for safe_name, name in zip(types, feed.types)
    ]
    return apply_schema(
        with_fields(records, with_header_layout(splits, feed.types)), types
    ).select(
        *columns,
        F.to_json("rescued").alias(RESCUED_DATA),
        SOURCE_FILE,
        F.current_timestamp().alias(INGESTED_AT),
        F.struct(SOURCE_FILE, "split", "line").alias(ARRIVAL),
    )


def summarize_loaded_files(splits: DataFrame) -> DataFrame:
    """Return one summary row per file, including header-only files.

    ``open_quotes`` counts the lines that end inside a quoted field. Unless the file was read in
    multiline mode, these indicate records that were split across rows.
    """
    return (
        splits.groupBy(SOURCE_FILE, "header")
        .agg(*[F.sum(name).alias(name) for name in ("line_count", "open_quotes")])
        .withColumn(INGESTED_AT, F.current_timestamp())
    )


def _describe_splits(lines: DataFrame, folder: Location) -> DataFrame:
    """Return one row per input split with its file name, file header and open quote count."""
    splits = lines.groupBy("path", "split").agg(
        F.min("line").alias("first_line"),
        F.min_by("text", "line").alias("first_text"),
        F.count("*").alias("line_count"),
        F.count_if(has_open_quote(F.col("text"))).alias("open_quotes"),
    )
    file_window = Window.partitionBy("path").orderBy("split")
    return splits.withColumns(
        {
            SOURCE_FILE: _relative_path(folder, F.col("path")),
            "header": _parse_fields(F.first("first_text").over(file_window)),
            "lines_before": F.sum("line_count").over(file_window) - F.col("line_count"),
        }
    ).drop("first_text")


def _is_safe_column_name(name: str) -> bool:
    return bool(re.fullmatch("[a-z][a-z0-9_]*", name)) and name not in METADATA_COLUMNS


def _strip_carriage_return(line: Column) -> Column:
    return F.when(
        line.endswith("\r"), F.substring(line, 1, F.length(line) - 1)
    ).otherwise(line)


def _parse_fields(record: Column) -> Column:
    return split_fields(_strip_carriage_return(record))


def _relative_path(folder: Location, uri: Column) -> Column:
    encoded_path = F.regexp_replace(
        uri, f"^[^:/]+:(//[^/]*)?(/[^/]+){{{folder.depth()}}}/", ""
    )
    return percent_decode(encoded_path)


def percent_decode(path: Column) -> Column:
    """Decode a percent-encoded path. Unlike form decoding, this preserves plus signs."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
