"""Replay archived feeds into a landing folder, one delivery at a time.

Used to backfill a new warehouse from the archive with the same jobs that run daily,
and to test recovery against real historical data.
"""

from collections.abc import Iterator, Sequence
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.bookkeeping import with_provenance
from tallyhouse.feeds import FACT_FEEDS, Feed
from tallyhouse.operators.frames import union_all
from tallyhouse.session import run_concurrently
from tallyhouse.sources.archive import (
    LANDING_COLUMNS,
    Archive,
    repartition_if_small,
    with_arrival,
)
from tallyhouse.sources.csv_exports import write_export
from tallyhouse.sources.file_stream import Stream, file_reader
from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.sources.storage import Location

CATCH_UP_DAYS = 14


def catch_up_cutoff(*feeds: DataFrame, days: int = CATCH_UP_DAYS) -> date:
    """Return the last landing date before the catch-up window of the most recent ``days`` days."""
    _, max_date = _bounds("landed_on", feeds)
    return (max_date or date.today()) - timedelta(days=days)


def weekly_cutoffs(weeks: int, *feeds: DataFrame) -> list[date]:
    """Return landing date cutoffs separating the history and each of the last ``weeks`` weeks."""
    history_end = catch_up_cutoff(*feeds, days=7 * weeks)
    return [history_end + timedelta(weeks=week) for week in range(weeks)]


def even_cutoffs(column: str, num_deliveries: int, *feeds: DataFrame) -> list:
    """Return cutoffs that divide a date or version column into equal-width ranges."""
    low, high = _bounds(column, feeds)
    if low is None:
        return []
    return [
        low + (high - low) * step // num_deliveries for step in range(1, num_deliveries)
    ]


def _bounds(column: str, feeds: Sequence[DataFrame]) -> Row:
    values = union_all(feed.select(column) for feed in feeds)
    return values.agg(F.min(column), F.max(column)).first()


def split_at_cutoffs(
    rows: DataFrame, column: str, cutoffs: Sequence
) -> list[DataFrame]:
    """Split rows into consecutive ranges of a column. Each cutoff is an inclusive upper bound."""
    subsets = []
    for lower, upper in pairwise([None, *cutoffs, None]):
        subset = rows if lower is None else rows.filter(F.col(column) > lower)
        subsets.append(
            subset if upper is None else subset.filter(F.col(column) <= upper)
        )
    return subsets


def export_as_csv(archive: Archive, feeds: Sequence[Feed]) -> Location:
    """Export full feeds in the source system's CSV format and return the new landing folder.

    Fact rows are written in arrival order so that the loader reads them in that order.
    """
    landing = scratch_folder(archive.spark)

    def export_feed(feed: Feed) -> None:
        rows = archive.raw(feed)
        if feed in FACT_FEEDS:
            rows = rows.orderBy(*LANDING_COLUMNS).drop(*LANDING_COLUMNS)
        write_export(rows, landing / feed.name)

    run_concurrently(archive.spark, export_feed, feeds)
    return landing


class RowReplay:
    """Replays an archived table as Parquet files. Each iteration publishes one delivery."""

    def __init__(self, rows: DataFrame, column: str, cutoffs: Sequence):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._folder = scratch_folder(self._spark)
        deliveries = dict(enumerate(split_at_cutoffs(rows, column, cutoffs)))
        self._waiting = list(deliveries)

        def stage_delivery(index: int) -> None:
            delivery = repartition_if_small(
                deliveries[index], rows, 1 / len(deliveries)
            )
            delivery.write.parquet((self._folder / f"staged-{index}").path)

        run_concurrently(self._spark, stage_delivery, deliveries)

    def __iter__(self) -> Iterator[int]:
        return self

    def __next__(self) -> int:
        if not self._waiting:
            raise StopIteration
        index = self._waiting.pop(0)
        (self._folder / f"staged-{index}").publish_as(
            self._folder / f"delivery-{index}"
        )
        return index

    def stream(self) -> Stream:
        """Stream the published deliveries with the archive's schema."""
        reader = file_reader(self._spark).schema(self._schema)
        return Stream(reader.parquet(f"{self._folder.pattern}/delivery-*"))

    def fact_stream(self) -> Stream:
        """Stream the published deliveries as bronze rows."""
        return self.stream().transform(with_provenance).transform(with_arrival)
