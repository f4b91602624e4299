"""Consume the change feed of an order-line table maintained and cleaned by an upstream system."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.bookkeeping import SOURCE_VERSION
from tallyhouse.feeds import ORDER_ITEMS
from tallyhouse.operators.upsert import (
    CHANGE_TYPE,
    COMMIT_VERSION,
    DELETE,
    NEW_IMAGES,
    MergeRule,
)
from tallyhouse.sources.file_stream import Stream
from tallyhouse.sources.table import Table
from tallyhouse.streaming.live_sales import EXACT_DAILY_SUMMARY
from tallyhouse.streaming.runner import Progress
from tallyhouse.streaming.totals import upsert_and_aggregate
from tallyhouse.warehouse import GOLD, SILVER, Warehouse

_LINES = "upstream_order_items"
_SUMMARY = "upstream_daily_summary"


def as_table_changes(feed: DataFrame) -> DataFrame:
    """Map an upstream feed to this library's change type and commit version columns.

    One upstream commit may change a line several times, so the version includes ``change_id``.
    """
    return feed.select(
        *ORDER_ITEMS.columns,
        F.col("change_type").alias(CHANGE_TYPE),
        F.struct("commit_version", "change_id").alias(COMMIT_VERSION),
    )


def update_upstream_summary(warehouse: Warehouse, feed: Stream) -> Table:
    """Upsert new upstream changes into a replica of the order lines and update the daily summary.

    The replica supplies each line's previous date and currency, so the feed's preimages may be
    unreliable or missing. Deleted lines are kept as tombstones so that an older, late-arriving
    change can't restore them.
    """
    replica = warehouse.table(SILVER, _LINES)
    summary = warehouse.table(GOLD, _SUMMARY)

    def prepare_upserts(changes_df: DataFrame) -> DataFrame:
        return changes_df.filter(F.col(CHANGE_TYPE).isin(*NEW_IMAGES, DELETE)).select(
            *ORDER_ITEMS.keys,
            *EXACT_DAILY_SUMMARY.reads,
            (F.col(CHANGE_TYPE) == DELETE).alias("is_deleted"),
            F.col(COMMIT_VERSION).alias(SOURCE_VERSION),
        )

    def get_active_contributions(df: DataFrame) -> DataFrame:
        return EXACT_DAILY_SUMMARY.contributions(df.filter(~F.col("is_deleted")))

    upsert_and_aggregate(
        feed.transform(as_table_changes).transform(prepare_upserts),
        MergeRule(ORDER_ITEMS.keys, SOURCE_VERSION, "last"),
        replica,
        summary,
        replace(EXACT_DAILY_SUMMARY, contributions=get_active_contributions),
        Progress(warehouse.checkpoints / GOLD / _SUMMARY),
    )
    return summary
