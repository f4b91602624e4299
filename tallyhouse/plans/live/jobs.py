"""Streaming jobs, run after each of several deliveries replayed from the archive."""

from collections.abc import Sequence
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import ORDER_ITEMS, ORDER_SHIPMENTS
from tallyhouse.layers.facts import ITEMS, RETURNS
from tallyhouse.layers.views import Views
from tallyhouse.operators.rollup import Rollup
from tallyhouse.session import run_concurrently
from tallyhouse.sources.archive import Archive
from tallyhouse.sources.replay import RowReplay, catch_up_cutoff, even_cutoffs
from tallyhouse.sources.scratch import materialize
from tallyhouse.streaming import live_sales, refunds
from tallyhouse.streaming.alerts import raise_unshipped_alerts
from tallyhouse.streaming.bounded_dedup import deduplicate_stream
from tallyhouse.streaming.fact_job import FactJob
from tallyhouse.streaming.runner import Progress
from tallyhouse.warehouse import SILVER, Warehouse

NUM_DELIVERIES = 3


def stream_hourly_sales(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Incrementally aggregate sales by order hour, including late-arriving lines."""
    return _stream_totals(
        Archive(spark, archive_dir), "hourly_sales", live_sales.HOURLY_SALES
    )


def stream_sales_by_region_category(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Maintain running sales totals by customer region and product category."""
    views = Views(spark, archive_dir)
    dimensions = [
        views.gold("dim_customers").select("customer_id", "region"),
        views.gold("dim_products").select("product_id", "category_name"),
    ]
    rollup = live_sales.sales_by_region_and_category(
        *run_concurrently(spark, materialize, dimensions)
    )
    return _stream_totals(views.archive, "sales_by_region_category", rollup)


def stream_returned_lines(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Join returns to order lines, regardless of arrival order, to list the lines to refund."""
    archive = Archive(spark, archive_dir)
    warehouse = Warehouse.scratch(spark)
    facts = [ITEMS.only(refunds.LINE_COLUMNS), RETURNS]
    replays = _build_aligned_replays([archive.raw(fact.feed) for fact in facts])
    for _ in zip(*replays, strict=True):
        load_tasks = [
            partial(FactJob(warehouse, fact).load_silver, replay.fact_stream())
            for fact, replay in zip(facts, replays, strict=True)
        ]
        run_concurrently(spark, call, load_tasks)
        returned_lines = refunds.update_returned_lines(warehouse)
    return returned_lines.read()


def stream_unshipped_orders(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Raise an alert for each order that has no shipment seven days after it landed."""
    archive = Archive(spark, archive_dir)
    warehouse = Warehouse.scratch(spark)
    raw_dfs = [archive.raw(ORDER_ITEMS), archive.raw(ORDER_SHIPMENTS)]
    lines, shipments = _build_aligned_replays(
        [df.select("order_id", "landed_on") for df in raw_dfs]
    )
    last_landing_date = catch_up_cutoff(*raw_dfs, days=0)
    for delivery_index, _ in zip(lines, shipments, strict=True):
        # After the final delivery, a feed that ends earlier is known to be idle, not delayed.
        complete_through = (
            last_landing_date if delivery_index == NUM_DELIVERIES - 1 else None
        )
        alerts = raise_unshipped_alerts(
            warehouse, lines.stream(), shipments.stream(), complete_through
        )
    return alerts.read()


def stream_dedup_bounded(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Deduplicate a stream of order lines, retaining each key's state for only seven days."""
    raw_df = Archive(spark, archive_dir).raw(ORDER_ITEMS)
    warehouse = Warehouse.scratch(spark)
    (replay,) = _build_aligned_replays(
        [
            raw_df.select(
                "row_id", "landed_on", *ORDER_ITEMS.keys, "quantity", "unit_price"
            )
        ]
    )
    output_table = warehouse.table(SILVER, "fresh_lines")
    state_table = warehouse.audit("recent_lines")
    progress = Progress(warehouse.checkpoints / SILVER / "fresh_lines")
    for _ in replay:
        deduplicate_stream(
            replay.stream(), ORDER_ITEMS.keys, output_table, state_table, progress
        )
    return output_table.read()


def _build_aligned_replays(raw_dfs: Sequence[DataFrame]) -> list[RowReplay]:
    spark = raw_dfs[0].sparkSession
    cutoffs = even_cutoffs("landed_on", NUM_DELIVERIES, *raw_dfs)
    return run_concurrently(
        spark, lambda df: RowReplay(df, "landed_on", cutoffs), raw_dfs
    )


def _stream_totals(archive: Archive, name: str, rollup: Rollup) -> DataFrame:
    warehouse = Warehouse.scratch(archive.spark)
    (replay,) = _build_aligned_replays([archive.raw(ITEMS.only(rollup.reads).feed)])
    for _ in replay:
        totals = live_sales.aggregate_order_line_stream(
            warehouse, name, rollup, replay.fact_stream()
        )
    return totals.read()
