"""Jobs for upsert-generated change feeds and the upstream ``order_item_changes`` feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.bookkeeping import drop_metadata_columns
from tallyhouse.feeds import FACT_FEEDS, ORDER_ITEMS
from tallyhouse.layers.facts import CORRECTED_ITEMS, ITEMS
from tallyhouse.layers.summary import DAILY_SUMMARY
from tallyhouse.loading import update_summary
from tallyhouse.operators import change_feed
from tallyhouse.operators.frames import labelled_union
from tallyhouse.quality.feed_checks import delivery_metrics
from tallyhouse.sources.archive import Archive
from tallyhouse.sources.replay import RowReplay, catch_up_cutoff, even_cutoffs
from tallyhouse.streaming.fact_job import FactJob
from tallyhouse.streaming.live_sales import EXACT_DAILY_SUMMARY
from tallyhouse.streaming.upstream import as_table_changes, update_upstream_summary
from tallyhouse.warehouse import SILVER, Warehouse

UPSTREAM_FEED = "order_item_changes"


def order_items_change_feed(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Write the inserts and updates from daily order line upserts to a streamable table."""
    raw_df = Archive(spark, archive_dir).raw(ORDER_ITEMS)
    changes_df = change_feed.derive_change_feed(raw_df, ORDER_ITEMS.keys)
    feed_table = Warehouse.scratch(spark).table(SILVER, "order_items_change_feed")
    feed_table.append(changes_df.withColumns(ITEMS.column_rules()))
    return feed_table.read()


def upsert_metrics_by_delivery(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count new, matched, duplicate and null-key rows per fact feed and delivery."""
    archive = Archive(spark, archive_dir)
    return labelled_union(
        "feed",
        {feed.name: delivery_metrics(archive.raw(feed), feed) for feed in FACT_FEEDS},
    )


def gold_from_change_feed(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Run only the gold job on the upstream feed, pricing and upserting inserts and postimages."""
    warehouse = Warehouse.scratch(spark)
    changes_df = (
        Archive(spark, archive_dir).stream(UPSTREAM_FEED).transform(as_table_changes)
    )
    FactJob(warehouse, ITEMS).load_gold(changes_df)
    return drop_metadata_columns(warehouse.gold(ITEMS.name))


def change_feed_net_effect(
    spark: SparkSession, archive_dir: str, versions_behind: int = 26
) -> DataFrame:
    """Collapse the versions that a consumer has missed into one net change per order line."""
    changes_df = Archive(spark, archive_dir).table(UPSTREAM_FEED)
    (latest_version,) = changes_df.agg(F.max("commit_version")).first()
    pending_df = changes_df.filter(
        F.col("commit_version") > (latest_version or 0) - versions_behind
    )
    return change_feed.compute_net_changes(
        pending_df, ORDER_ITEMS.keys, ["dt", "quantity"]
    )


def order_item_version_history(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build a history from the upstream feed that supports reading the table at any version."""
    tracked_cols = ["dt", "quantity", "unit_price", "discount_pct", "tax_amount"]
    changes_df = Archive(spark, archive_dir).table(UPSTREAM_FEED)
    return change_feed.build_version_history(changes_df, ORDER_ITEMS.keys, tracked_cols)


def daily_summary_from_changes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Maintain an exact daily summary from the upstream feed, handling moved and deleted lines."""
    changes_df = Archive(spark, archive_dir).table(UPSTREAM_FEED)
    warehouse = Warehouse.scratch(spark)
    replay = RowReplay(
        changes_df, "commit_version", even_cutoffs("commit_version", 2, changes_df)
    )
    for _ in replay:
        summary_table = update_upstream_summary(warehouse, replay.stream())
    return summary_table.read()


def daily_summary_with_corrections(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Maintain an exact daily summary as the last two weeks of data correct lines of any age."""
    fact = CORRECTED_ITEMS.only(EXACT_DAILY_SUMMARY.reads)
    warehouse = Warehouse.scratch(spark)
    raw_df = Archive(spark, archive_dir).raw(fact.feed)
    replay = RowReplay(raw_df, "landed_on", [catch_up_cutoff(raw_df)])
    for _ in replay:
        FactJob(warehouse, fact).load_silver(replay.fact_stream())
        update_summary(warehouse, window_days=None)
    return warehouse.gold(DAILY_SUMMARY)
