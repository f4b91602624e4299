"""Jobs that load the three fact feeds from the archive into silver, gold and the daily summary."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.bookkeeping import drop_metadata_columns
from tallyhouse.layers.facts import CORRECTED_ITEMS, ITEMS, RETURNS, SHIPMENTS, Fact
from tallyhouse.layers.summary import DAILY_SUMMARY, WINDOW_DAYS, refresh_summary
from tallyhouse.loading import backfill_gold
from tallyhouse.sources.archive import Archive
from tallyhouse.sources.replay import (
    RowReplay,
    catch_up_cutoff,
    split_at_cutoffs,
    even_cutoffs,
)
from tallyhouse.streaming.fact_job import FactJob
from tallyhouse.warehouse import GOLD, Warehouse


def silver_order_items(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stream order lines into silver, keeping the first row per line and parsing numeric fields."""
    return _stream_to_silver(spark, archive_dir, ITEMS)


def silver_order_returns(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stream returns into silver, keeping the latest return per order and ignoring redeliveries."""
    return _stream_to_silver(spark, archive_dir, RETURNS)


def silver_order_shipments(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stream cleaned shipments into silver, keeping the first row per order and shipment."""
    return _stream_to_silver(spark, archive_dir, SHIPMENTS)


def gold_order_items(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stream order lines through all layers into the sales fact, with gross, discount and net."""
    return _stream_to_gold(spark, archive_dir, ITEMS)


def gold_order_returns(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stream returns through all layers, adding the days to return and the policy flags."""
    return _stream_to_gold(spark, archive_dir, RETURNS)


def gold_order_shipments(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stream shipments through all layers, adding the carrier group and a weekend flag."""
    return _stream_to_gold(spark, archive_dir, SHIPMENTS)


def order_items_upsert_corrections(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Stream order lines in two deliveries, upserting corrections over the existing rows."""
    raw_df = Archive(spark, archive_dir).raw(ITEMS.feed)
    warehouse = Warehouse.scratch(spark)
    replay = RowReplay(raw_df, "landed_on", even_cutoffs("landed_on", 2, raw_df))
    for _ in replay:
        FactJob(warehouse, CORRECTED_ITEMS).run(replay.fact_stream())
    return drop_metadata_columns(warehouse.gold(ITEMS.name))


def daily_summary(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Create the daily sales summary per currency from the full history."""
    return _build_rolling_summary(
        spark, [Archive(spark, archive_dir).raw(ITEMS.feed)], WINDOW_DAYS
    )


def daily_summary_rolling(
    spark: SparkSession, archive_dir: str, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Create the summary as of two weeks ago, then refresh only its last ``window_days`` days."""
    raw_df = Archive(spark, archive_dir).raw(ITEMS.feed)
    return _build_rolling_summary(
        spark,
        split_at_cutoffs(raw_df, "landed_on", [catch_up_cutoff(raw_df)]),
        window_days,
    )


def _stream_to_silver(spark: SparkSession, archive_dir: str, fact: Fact) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    FactJob(warehouse, fact).load_silver(
        Archive(spark, archive_dir).fact_stream(fact.feed)
    )
    return drop_metadata_columns(warehouse.silver(fact.name))


def _stream_to_gold(spark: SparkSession, archive_dir: str, fact: Fact) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    FactJob(warehouse, fact).run(Archive(spark, archive_dir).fact_stream(fact.feed))
    return drop_metadata_columns(warehouse.gold(fact.name))


def _build_rolling_summary(
    spark: SparkSession, batches: list[DataFrame], window_days: int
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    order_items_table = warehouse.table(GOLD, ITEMS.name)
    summary_table = warehouse.table(GOLD, DAILY_SUMMARY)
    for batch_df in batches:
        backfill_gold(order_items_table, batch_df)
        refresh_summary(order_items_table.read(), summary_table, window_days)
    return summary_table.read()
