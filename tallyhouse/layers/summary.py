"""The daily sales summary: one row per day and currency, never aggregated across currencies."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import date_key
from tallyhouse.operators.upsert import MergeRule
from tallyhouse.sources.table import Table

DAILY_SUMMARY = "daily_summary"
WINDOW_DAYS = 30

GROUP_KEYS = ("date_id", "currency")
MERGE_RULE = MergeRule(GROUP_KEYS, null_safe=True)

# Maps each total to the gold order line column that it sums.
TOTALS = {
    "total_quantity": "quantity",
    "total_gross_amount": "gross_amount",
    "total_discount_amount": "discount_amount",
    "total_tax_amount": "tax_amount",
    "total_amount": "net_amount",
}
SOURCE_COLUMNS = {"date_id": "date_id", "currency": "unit_price_currency"} | TOTALS


def summarise(order_lines: DataFrame) -> DataFrame:
    """Sum gold order lines by day and currency. Integer totals are null on 64-bit overflow."""
    group_columns = [F.col(SOURCE_COLUMNS[name]).alias(name) for name in GROUP_KEYS]
    return order_lines.groupBy(*group_columns).agg(
        *[F.try_sum(SOURCE_COLUMNS[name]).alias(name) for name in TOTALS]
    )


def high_water_mark(order_lines: DataFrame, summary: DataFrame) -> date | None:
    """Return the latest transaction date, or None if no order line has a date.

    The search starts at the last summarized date so that the scan can skip older data. It falls
    back to a full scan only if no lines remain from that date on, as can happen after corrections.
    """
    (max_date_id,) = summary.agg(F.max("date_id")).first()
    for candidates in (
        order_lines.filter(F.col("date_id") >= F.lit(max_date_id)),
        order_lines,
    ):
        (latest_date,) = candidates.agg(F.max("transaction_date")).first()
        if latest_date is not None:
            return latest_date
    return None


def refresh_summary(
    order_lines: DataFrame,
    summary: Table,
    window_days: int = WINDOW_DAYS,
    *,
    drop_emptied: bool = False
) -> None:
    """Create the summary from the full history, or recompute its last ``window_days`` days.

    Late-arriving lines dated before this lookback window are ignored. With ``drop_emptied``, groups
    in the window that have no lines left after corrections are deleted.
    """
    if not summary.exists():
        summary.merge(summarise(order_lines), MERGE_RULE)
        return
    latest_date = high_water_mark(order_lines, summary.read())
    if latest_date is None:
        return
    window_start = latest_date - min(
        timedelta(days=window_days), latest_date - date.min
    )

    def filter_to_window(target: DataFrame) -> DataFrame:
        return target.filter(F.col("date_id") >= date_key(F.lit(window_start)))

    recent_lines = order_lines.filter(F.col("transaction_date") >= window_start)
    summary.merge(
        summarise(recent_lines),
        MERGE_RULE,
        covers=filter_to_window if drop_emptied else None,
    )
