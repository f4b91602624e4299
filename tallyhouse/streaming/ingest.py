"""Exactly-once ingestion of new files from a landing folder into a bronze table."""

from dataclasses import replace

from pyspark.sql import DataFrame

from tallyhouse.feeds import Feed
from tallyhouse.operators.inference import narrowest_type, count_type_matches
from tallyhouse.sources import landing
from tallyhouse.sources.file_stream import Batch
from tallyhouse.sources.landing import LandingFolder
from tallyhouse.sources.table import Table
from tallyhouse.streaming.runner import Progress, process_pending_batches


def ingest_files(
    source: LandingFolder, feed: Feed, bronze: Table, ledger: Table, progress: Progress
) -> None:
    """Append rows from all new files to ``bronze`` and record the files in ``ledger``."""

    def write_batch(lines: DataFrame, batch: Batch | None) -> None:
        records, splits = source.records(lines)
        bronze.append(landing.bronze_rows(records, splits, feed), batch)
        ledger.append(landing.summarize_loaded_files(splits), batch)

    process_pending_batches(
        source.line_stream(), write_batch, [bronze, ledger], progress, replayable=False
    )


def with_stored_schema(feed: Feed, source: LandingFolder, schema_table: Table) -> Feed:
    """Return the feed with its first file's schema, or an empty schema if no file has landed.

    The schema is inferred once and persisted in ``schema_table`` for later runs.
    """
    if not schema_table.exists():
        if (lines := source.first_file_lines()) is None:
            return replace(feed, types={})
        records, splits = source.records(lines)
        type_counts = count_type_matches(landing.with_fields(records, splits), splits)
        schema_table.replace(
            type_counts.select(
                "place", "column_name", narrowest_type().alias("kept_type")
            )
        )
    columns = sorted(schema_table.read().collect())
    return replace(
        feed, types={column.column_name: column.kept_type for column in columns}
    )
