"""Load the warehouse: full refresh of dimensions, incremental facts, then the daily summary."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import upkeep
from tallyhouse.bookkeeping import ARRIVAL
from tallyhouse.feeds import CALENDAR, CATEGORIES, CUSTOMERS, DIMENSION_FEEDS, Feed
from tallyhouse.layers import summary
from tallyhouse.layers.dimensions import CLEANERS, COLUMN_RULES, GOLD_DIMENSIONS
from tallyhouse.layers.facts import (
    CORRECTED_ITEMS,
    FACTS,
    ITEMS,
    RETURN_POLICY_DAYS,
    SHIPMENTS,
    Fact,
    build_returns_fact,
)
from tallyhouse.operators.profile import null_profile, find_duplicate_keys
from tallyhouse.operators.upsert import MergeRule
from tallyhouse.session import run_concurrently
from tallyhouse.sources.archive import with_arrival
from tallyhouse.sources.csv_exports import read_export
from tallyhouse.sources.file_stream import Stream
from tallyhouse.sources.landing import LandingFolder
from tallyhouse.sources.storage import Location
from tallyhouse.sources.table import Table
from tallyhouse.streaming.fact_job import FactJob
from tallyhouse.streaming.live_sales import EXACT_DAILY_SUMMARY
from tallyhouse.streaming.runner import Progress
from tallyhouse.streaming.totals import update_totals
from tallyhouse.warehouse import BRONZE, GOLD, SILVER, Warehouse


@dataclass(frozen=True)
class Settings:
    """Configuration for a warehouse load.

    ``apply_corrections`` lets a later record of an order line replace the first, and
    ``policy_days`` is the return window; changing either requires rebuilding the fact table.
    ``window_days`` is the number of recent days the summary recomputes, or None to apply all
    changes incrementally. ``multiline`` allows line breaks in quoted CSV fields. With
    ``infer_types``, a fact's bronze schema is inferred from the feed's first file and then fixed.
    """

    apply_corrections: bool = False
    policy_days: int = RETURN_POLICY_DAYS
    window_days: int | None = summary.WINDOW_DAYS
    multiline: bool = True
    infer_types: bool = False

    @property
    def facts(self) -> list[Fact]:
        items = CORRECTED_ITEMS if self.apply_corrections else ITEMS
        return [items, build_returns_fact(self.policy_days), SHIPMENTS]

    def fact(self, name: str) -> Fact:
        (fact,) = [fact for fact in self.facts if fact.name == name]
        return fact


DEFAULT_SETTINGS = Settings()


def load_warehouse(
    spark: SparkSession,
    landing_path: str,
    tables_path: str,
    checkpoints_path: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> Warehouse:
    """Build or update the warehouse from ``landing_path``, which has one CSV folder per feed.

    Safe to rerun at any time, including after a failure: only new fact files are read.
    """
    warehouse = Warehouse.at(spark, tables_path, checkpoints_path)
    root = Location(spark, landing_path)
    sources = {
        fact.name: LandingFolder(
            root / fact.name, settings.multiline, settings.infer_types
        )
        for fact in FACTS
    }

    def read_feed(feed: Feed) -> DataFrame:
        return read_export(root / feed.name, settings.multiline)

    steps = [
        partial(refresh_dimensions, warehouse, read_feed),
        partial(load_facts, warehouse, sources, settings.facts),
    ]
    run_concurrently(spark, call, steps)
    update_summary(warehouse, settings.window_days)
    upserted = [
        table for fact in FACTS for table in FactJob(warehouse, fact).upserted_tables
    ]
    upkeep.compact_fragmented([*upserted, warehouse.table(GOLD, summary.DAILY_SUMMARY)])
    return warehouse


def load_facts(
    warehouse: Warehouse,
    sources: Mapping[str, LandingFolder | Stream],
    facts: Sequence[Fact] = FACTS,
) -> None:
    """Incrementally load each fact's source through bronze, silver and gold."""

    def load_fact(fact: Fact) -> None:
        FactJob(warehouse, fact).run(sources[fact.name])

    run_concurrently(warehouse.spark, load_fact, facts)


def update_summary(
    warehouse: Warehouse, window_days: int | None = summary.WINDOW_DAYS
) -> None:
    """Recompute the summary's last ``window_days`` days, or apply all line changes if None."""
    table = warehouse.table(GOLD, summary.DAILY_SUMMARY)
    progress = Progress(warehouse.checkpoints / GOLD / summary.DAILY_SUMMARY)
    if window_days is None:
        update_totals(
            warehouse.table(SILVER, ITEMS.name), table, EXACT_DAILY_SUMMARY, progress
        )
    else:
        # Invalidate the checkpoint so a later incremental run does not double-count these lines.
        progress.abandon()
        summary.refresh_summary(
            warehouse.gold(ITEMS.name), table, window_days, drop_emptied=True
        )


def rebuild_fact(
    warehouse: Warehouse, name: str, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Rebuild a fact's silver and gold tables and their downstream aggregates from bronze."""
    FactJob(warehouse, settings.fact(name)).rebuild()
    if name == ITEMS.name:
        update_summary(warehouse, window_days=None)


def withdraw_deliveries(
    warehouse: Warehouse,
    name: str,
    deliveries: Collection[date | str],
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Roll back a fact's bad deliveries from silver, gold and the summary, regardless of age."""
    FactJob(warehouse, settings.fact(name)).withdraw(deliveries)
    if name == ITEMS.name:
        update_summary(warehouse, window_days=None)


def backfill_gold(target: Table, archive_df: DataFrame) -> None:
    """Upsert archived order lines directly into a gold table that has no streaming writer.

    Intended for one-off backfills, as it avoids writing bronze and silver copies of the archive.
    """
    gold_df = ITEMS.to_gold(ITEMS.to_silver(with_arrival(archive_df)), ARRIVAL)
    target.merge(
        gold_df, MergeRule(ITEMS.gold_keys, ARRIVAL, ITEMS.keep, deduplicated=True)
    )


def refresh_dimensions(
    warehouse: Warehouse,
    export: Callable[[Feed], DataFrame],
    dimensions: Sequence[str] = tuple(GOLD_DIMENSIONS),
) -> None:
    """Fully refresh the given gold dimensions and their bronze and silver tables from exports."""

    def refresh_feed(feed: Feed) -> None:
        bronze_table = warehouse.table(BRONZE, feed.name)
        bronze_table.replace(export(feed))
        refresh_silver(warehouse, feed, bronze_table.read())

    def refresh_dimension(name: str) -> None:
        build, feeds = GOLD_DIMENSIONS[name]
        run_concurrently(warehouse.spark, refresh_feed, feeds)
        warehouse.table(GOLD, name).replace(
            build(*[warehouse.silver(feed.name) for feed in feeds])
        )

    run_concurrently(warehouse.spark, refresh_dimension, dimensions)


def load_bronze_dimensions(warehouse: Warehouse, landing: Location) -> None:
    """Overwrite the five bronze dimension tables with the raw data in their CSV folders."""

    def load_feed(feed: Feed) -> None:
        warehouse.table(BRONZE, feed.name).replace(read_export(landing / feed.name))

    run_concurrently(warehouse.spark, load_feed, DIMENSION_FEEDS)


def refresh_silver(warehouse: Warehouse, feed: Feed, bronze_df: DataFrame) -> None:
    """Overwrite a silver dimension table and its ``<feed>_findings`` audit table, if any."""
    writes = [
        partial(
            warehouse.table(SILVER, feed.name).replace, CLEANERS[feed.name](bronze_df)
        )
    ]
    if (findings_df := _findings(feed, bronze_df)) is not None:
        writes.append(
            partial(warehouse.audit(f"{feed.name}_findings").replace, findings_df)
        )
    run_concurrently(warehouse.spark, call, writes)


def _findings(feed: Feed, bronze_df: DataFrame) -> DataFrame | None:
    """Report issues masked by cleaning: duplicate codes or dates, null customer IDs or phones."""
    if feed in (CATEGORIES, CALENDAR):
        cleaned_df = bronze_df.select(*feed.columns).withColumns(
            COLUMN_RULES[feed.name]()
        )
        return find_duplicate_keys(cleaned_df, feed.keys)
    if feed == CUSTOMERS:
        return null_profile(bronze_df.select("customer_id", "phone"))
    return None
