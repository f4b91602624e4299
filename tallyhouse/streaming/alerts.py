"""Alerts for orders that have no shipment within a given number of days of landing.

Time is based on the data's landing date, not the wall clock, so a backfill raises the same alerts
as daily runs would have. Each feed must arrive in landing date order, but one may be ahead of the
other: each has its own watermark, and orders are evaluated against the minimum of the two.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.upsert import MergeRule
from tallyhouse.sources.file_stream import Batch, Stream
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import Table
from tallyhouse.streaming.runner import Progress, process_pending_batches
from tallyhouse.warehouse import GOLD, Warehouse

DAYS_TO_SHIP = 7

_NAME = "unshipped_orders"
_FIRST_SEEN_RULE = MergeRule(("order_id", "is_shipment"), "landed_on", "first")


def raise_unshipped_alerts(
    warehouse: Warehouse,
    lines: Stream,
    shipments: Stream,
    complete_before: date | None = None,
    days_to_ship: int = DAYS_TO_SHIP,
) -> Table:
    """Append exactly one alert for each order whose deadline has passed without a shipment.

    A feed is assumed complete before its watermark, the latest landing date seen. If a feed is
    idle, pass ``complete_before`` to declare both feeds complete before a later date. A delivery
    with rows older than the previous run's cutoff is rejected.

    Each order's first-seen date in each feed is retained indefinitely: a shipment may arrive
    any time before its order, and a resent order must never reset the deadline.
    """
    first_seen = warehouse.audit("order_sightings")
    watermarks = warehouse.audit(f"{_NAME}_clocks")
    alerts = warehouse.table(GOLD, _NAME)
    cutoff_table = warehouse.audit(f"{_NAME}_judged")
    last_cutoff = (
        cutoff_table.read().first()[0]
        if cutoff_table.exists() and alerts.exists()
        else None
    )

    def tag_events(feed: Stream, is_shipment: bool) -> Stream:
        shipment_flag = F.lit(is_shipment).alias("is_shipment")
        return feed.transform(
            lambda df: df.select("order_id", shipment_flag, "landed_on")
        )

    def write_batch(df: DataFrame, batch: Batch | None) -> None:
        landing_dates = df.drop("order_id")
        if watermarks.continues(batch) and not watermarks.holds(batch):
            if not landing_dates.filter(
                F.col("landed_on") < F.lit(last_cutoff)
            ).isEmpty():
                raise ValueError(
                    f"a delivery holds rows that landed before {last_cutoff}"
                )
            landing_dates = landing_dates.unionByName(watermarks.read())
        first_seen.merge(df, _FIRST_SEEN_RULE, batch)
        latest = landing_dates.groupBy("is_shipment").agg(
            F.max("landed_on").alias("landed_on")
        )
        watermarks.replace(latest, batch)

    source = tag_events(lines, False).union(tag_events(shipments, True))
    process_pending_batches(
        source,
        write_batch,
        [first_seen, watermarks],
        Progress(warehouse.checkpoints / GOLD / _NAME),
    )

    watermark_dates = [row.landed_on for row in watermarks.read().collect()]
    min_watermark = min(watermark_dates) if len(watermark_dates) == 2 else None
    cutoff = max(
        filter(None, [min_watermark, complete_before, last_cutoff]), default=None
    )
    if cutoff != last_cutoff or not alerts.exists():
        _append_new_alerts(
            alerts, _find_overdue_orders(first_seen, last_cutoff, cutoff, days_to_ship)
        )
    if cutoff != last_cutoff:
        cutoff_table.replace(
            warehouse.spark.range(0, 1, 1, 1).select(F.lit(cutoff).alias("before"))
        )
    return alerts


def _find_overdue_orders(
    first_seen: Table, since: date | None, cutoff: date | None, days: int
) -> DataFrame:
    """Return orders that missed a shipping deadline in the range ``[since, cutoff)``."""
    landed_on = F.col("landed_on")
    orders = first_seen.read().filter(~F.col("is_shipment"))
    due = orders.filter(landed_on < F.date_sub(F.lit(cutoff), days))
    if since is not None:
        due = due.filter(landed_on >= F.date_sub(F.lit(since), days))
    shipped = first_seen.read_around(due, ["order_id"]).filter("is_shipment")
    shipped = shipped.select(F.col("order_id").alias("shipped_order"), "landed_on")
    deadlines = due.select(
        "order_id",
        landed_on.alias("first_landed_on"),
        F.date_add(landed_on, days).alias("deadline"),
    )
    shipped_on_time = [
        F.col("order_id") == F.col("shipped_order"),
        landed_on <= F.col("deadline"),
    ]
    return deadlines.join(shipped, shipped_on_time, "left_anti")


def _append_new_alerts(alerts: Table, overdue: DataFrame) -> None:
    """Append alerts, skipping any written by a run that stopped before saving its cutoff."""
    if alerts.exists():
        existing = alerts.read_around(overdue, ["order_id"])
        overdue = materialize(overdue.join(existing, "order_id", "left_anti"))
        if overdue.isEmpty():
            return
    alerts.append(overdue)
