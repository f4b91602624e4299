"""Reassemble multiline CSV records that were split at line breaks inside quoted fields.

Only lines with an unpaired quote (markers) can start or end such a record. Markers are processed
per input split, without their text, so a file is never shuffled into a single task and ordinary
lines aren't sorted.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.csv_fields import (
    closes_field,
    has_open_quote,
    has_unpaired_quote,
)
from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.scratch import materialize

# A quote that stays open for more lines than this is treated as a stray quote.
MOST_RECORD_LINES = 10_000

_SPLIT_KEYS = ["path", "split"]


def merge_multiline_records(lines: DataFrame, splits: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record into one row, positioned at its first line.

    A multiline record must open with a quote at the start of a field and close with a quote at the
    end of one. Otherwise its lines remain separate rows, so a stray quote can't corrupt other rows.
    """
    file_open_quotes = F.sum("open_quotes").over(Window.partitionBy("path"))
    affected_splits = splits.withColumn("in_file", file_open_quotes).filter(
        F.col("in_file") > 0
    )
    offset = F.col("lines_before") - F.col("first_line")
    offsets = affected_splits.select(*_SPLIT_KEYS, offset.alias("offset"))
    numbered = join_dimension(lines, offsets, _SPLIT_KEYS).withColumn(
        "number", F.col("line") + F.col("offset")
    )
    line_to_record = materialize(
        _map_lines_to_records(numbered.dropna(subset=["number"]))
    )
    tagged_lines = join_dimension(numbered, line_to_record, ["path", "number"])
    fragments = F.sort_array(
        F.collect_list(F.struct("number", "split", "line", "text"))
    )
    merged_records = (
        tagged_lines.filter(F.col("record").isNotNull())
        .groupBy("path", "record")
        .agg(
            fragments[0]["split"].alias("split"),
            fragments[0]["line"].alias("line"),
            F.array_join(fragments["text"], "\n").alias("text"),
        )
    )
    single_lines = tagged_lines.filter(F.col("record").isNull())
    return single_lines.select(*lines.columns).unionByName(
        merged_records.select(*lines.columns)
    )


def _map_lines_to_records(lines: DataFrame) -> DataFrame:
    """Map each line (``path``, ``number``) of a multiline record to the record's first line number.

    Each marker either sets the in-quotes state regardless of earlier lines, preserves it, or
    toggles it. The current state is therefore the last one set, with all later toggles applied.
    """
    text = F.col("text")
    opens = has_open_quote(text)
    closes = closes_field(text)
    stays_open = F.when(closes, has_open_quote(F.concat(F.lit('"'), text))).otherwise(
        opens
    )
    markers = materialize(
        lines.filter(has_unpaired_quote(text)).select(
            *_SPLIT_KEYS,
            "number",
            opens.alias("opens"),
            closes.alias("closes"),
            stays_open.alias("stays"),
        )
    )
    line_no, opens, closes, stays_open = map(
        F.col, ["number", "opens", "closes", "stays"]
    )
    markers = _with_preceding_aggregate(
        markers, "flips", (opens & ~stays_open).cast("long"), F.sum, _null_safe_add
    )
    toggled = F.col("flips") % 2 == 1
    state_reset = F.when(
        opens == stays_open, F.struct(line_no, (opens != toggled).alias("open"))
    )
    markers = _with_preceding_aggregate(
        markers, "decided", state_reset, F.max, F.greatest
    )
    is_continuation = (F.coalesce("decided.open", F.lit(False)) != toggled) & closes
    markers = _with_preceding_aggregate(
        markers, "record", F.when(opens & ~is_continuation, line_no), F.max, F.greatest
    )
    record_ends = markers.filter(
        is_continuation & ~stays_open & (line_no - F.col("record") < MOST_RECORD_LINES)
    )
    return record_ends.select(
        "path", F.explode(F.sequence("record", line_no)).alias("number"), "record"
    )


def _with_preceding_aggregate(
    markers: DataFrame,
    name: str,
    value: Column,
    agg_fn: Callable[[Column], Column],
    combine_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add an aggregate of a file's preceding markers, from earlier splits and the current one."""
    frame_bounds = Window.unboundedPreceding, -1
    file_window = Window.partitionBy("path").orderBy("split").rowsBetween(*frame_bounds)
    split_window = (
        Window.partitionBy(*_SPLIT_KEYS).orderBy("number").rowsBetween(*frame_bounds)
    )
    prefix_aggs = markers.groupBy(*_SPLIT_KEYS).agg(
        agg_fn(agg_fn(value)).over(file_window).alias(name)
    )
    combined = combine_fn(F.col(name), agg_fn(value).over(split_window))
    return markers.join(materialize(prefix_aggs), _SPLIT_KEYS).withColumn(
        name, combined
    )


def _null_safe_add(one: Column, other: Column) -> Column:
    return F.zeroifnull(one) + F.zeroifnull(other)
