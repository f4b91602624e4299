"""Rebuild a landing folder from its archived lines so that it can be re-ingested."""

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ranking import with_running_totals
from tallyhouse.sources.landing import LandingFolder, percent_decode
from tallyhouse.sources.scratch import materialize, scratch_folder

# The target part size is the total line count divided by the core count, clamped to these bounds.
LEAST_PART_LINES = 10_000
MOST_PART_LINES = 1_000_000
# Lines are counted in chunks spanning this many IDs. IDs are unique, so this caps the chunk size.
LINE_IDS_PER_CHUNK = 1000

_FILE_KEYS = ["feed", "file_name"]

type Schedule = Callable[[Column, Column], Column]


class FileReplay:
    """Replays archived text lines into a landing folder as their original files.

    Executors stage all deliveries up front, so landing one is a single rename. ``schedule`` maps
    a file's 1-based rank by name and its feed's file count to a delivery number.

    Each file lands as a folder of evenly sized parts that each start with the header. The folder
    name is prefixed with the file's rank, so escaping can't change the original sort order.
    """

    def __init__(
        self,
        lines: DataFrame,
        schedule: Schedule | None = None,
        lines_per_part: int | None = None,
    ):
        self._folder = scratch_folder(lines.sparkSession)
        chunk_size = min(LINE_IDS_PER_CHUNK, lines_per_part or LINE_IDS_PER_CHUNK)
        lines = lines.withColumn(
            "stretch", F.col("line_id") - F.pmod("line_id", F.lit(chunk_size))
        )
        chunks = materialize(
            lines.groupBy(*_FILE_KEYS, "stretch").agg(
                F.min(F.struct("line_id", "line_text")).alias("first"),
                F.count("*").alias("lines"),
            )
        )
        self.files = chunks.select(*_FILE_KEYS).distinct()
        parts = _assign_parts(chunks, lines_per_part or _target_lines_per_part(chunks))
        delivery = F.lit(0)
        if schedule:
            parts = join_dimension(parts, self.files.groupBy("feed").count(), ["feed"])
            delivery = schedule(F.col("rank"), F.col("count")).cast("int")
        self._stage(lines, materialize(parts.withColumn("delivery", delivery)))

    def land(self, feed: str, delivery: int = 0) -> LandingFolder:
        """Publish a delivery (possibly empty) to the feed's landing folder and return the folder."""
        feed_hash = hashlib.sha1(feed.encode()).hexdigest()
        landing = self._folder / f"landing-{feed_hash}"
        landing.make_folder()
        if (
            staged := self._folder / f"staged/feed={feed_hash}/delivery={delivery}"
        ).exists():
            staged.publish_as(landing / f"{delivery:06d}")
        return LandingFolder(landing, in_parts=True)

    def _stage(self, lines: DataFrame, parts: DataFrame) -> None:
        partition_cols = [
            F.sha1("feed").alias("feed"),
            "delivery",
            F.format_string("%012d-%s", "rank", "file_name").alias("file"),
            F.format_string("%012d", "part").alias("part"),
        ]
        data_lines = join_dimension(lines, parts, [*_FILE_KEYS, "stretch"], "inner")
        data_lines = data_lines.filter(F.col("line_id") > F.col("header.line_id"))
        headers = parts.select(*partition_cols, "header.*").distinct()
        (
            data_lines.select(*partition_cols, "line_id", "line_text")
            .union(headers)
            .repartition("feed", "part")
            .sortWithinPartitions("feed", "delivery", "file", "part", "line_id")
            .drop("line_id")
            .write.partitionBy("feed", "delivery", "file", "part")
            .option("maxRecordsPerFile", 0)
            .text((self._folder / "staged").path, lineSep="\r\n")
        )


def archived_name(source_file: Column) -> Column:
    """Extract the original file name from the path of a part written by ``FileReplay``."""
    return percent_decode(F.regexp_extract(source_file, "/file=[0-9]+-([^/]*)", 1))


def _assign_parts(chunks: DataFrame, lines_per_part: int) -> DataFrame:
    """Assign each chunk a ``part`` within its feed, and add its file's ``rank`` and ``header``."""
    headers = chunks.groupBy(*_FILE_KEYS).agg(F.min("first").alias("header"))
    sum_exprs = {
        "up_to": F.col("lines"),
        "rank": (F.col("first") == F.col("header")).cast("long"),
    }
    running_totals = with_running_totals(
        join_dimension(chunks, headers, _FILE_KEYS),
        ["feed"],
        ["file_name", "stretch"],
        sum_exprs,
    )
    part = F.floor((F.col("up_to") - F.col("lines")) / lines_per_part)
    return running_totals.select(
        *_FILE_KEYS, "stretch", "rank", "header", part.alias("part")
    )


def _target_lines_per_part(chunks: DataFrame) -> int:
    (total_lines,) = chunks.agg(F.sum("lines")).first()
    lines_per_core = (
        total_lines or 0
    ) // chunks.sparkSession.sparkContext.defaultParallelism
    return min(max(lines_per_core, LEAST_PART_LINES), MOST_PART_LINES)
