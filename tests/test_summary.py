"""Tests for daily summary updates, using a rolling window or the order line change feed."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallyhouse import loading
from tallyhouse.functions.columns import build_date_range_filter
from tallyhouse.layers.facts import CORRECTED_ITEMS
from tallyhouse.layers.summary import DAILY_SUMMARY
from tallyhouse.operators.upsert import MergeRule
from tallyhouse.warehouse import GOLD, SILVER
from tests.support import make_df, collect_sorted

JAN_1, JAN_30, JAN_31, MAR_2 = (
    date(2025, 1, 1) + timedelta(days=n) for n in (0, 29, 30, 60)
)


@pytest.fixture
def units_after(spark, warehouse):
    """Upsert (order, day, units) order lines, update the summary, and return its units by day."""
    fact = CORRECTED_ITEMS
    null_columns = {
        name: F.lit(None).cast(dtype) for name, dtype in fact.feed.types.items()
    }
    overrides = {
        "order_id": F.col("id"),
        "dt": F.col("day"),
        "quantity": F.col("units").cast("string"),
    }

    def upsert_and_summarize(*order_lines, window_days=30):
        lines_df = make_df(spark, order_lines, "id long, day date, units int")
        cleaned_df = fact.clean(
            lines_df.withColumns(
                null_columns | overrides | {"item_seq": F.lit(1), "arrival": F.lit(0)}
            )
        )
        warehouse.table(SILVER, fact.name).merge(cleaned_df, MergeRule(fact.feed.keys))
        warehouse.table(GOLD, fact.name).merge(
            fact.to_gold(cleaned_df), MergeRule(fact.gold_keys)
        )
        loading.update_summary(warehouse, window_days)
        return collect_sorted(
            warehouse.gold(DAILY_SUMMARY).select("date_id", "total_quantity")
        )

    return upsert_and_summarize


def test_refresh_updates_only_dates_within_window(units_after):
    assert units_after((1, JAN_1, 1), (2, None, 2)) == [(20250101, 1), (None, 2)]
    refreshed = units_after((3, JAN_30, 3), (4, JAN_31, 4), (5, MAR_2, 5), (6, None, 6))
    assert refreshed == [(20250101, 1), (20250131, 4), (20250302, 5), (None, 2)]
    assert units_after() == refreshed


def test_window_shifts_back_when_correction_empties_latest_date(units_after):
    units_after((1, JAN_1, 1), (2, MAR_2, 2))
    assert units_after((2, JAN_30, 2), (3, JAN_1, 10)) == [
        (20250101, 11),
        (20250130, 2),
    ]


def test_refresh_without_dated_lines_is_noop(units_after):
    assert units_after() == []
    assert units_after((1, None, 1)) == []


def test_switching_between_rolling_and_exact_modes_counts_each_line_once(units_after):
    units_after((1, MAR_2, 1), window_days=None)
    assert units_after((2, MAR_2, 2), (3, JAN_1, 3)) == [(20250302, 3)]
    assert units_after((4, MAR_2, 4), window_days=None) == [
        (20250101, 3),
        (20250302, 7),
    ]


@pytest.mark.parametrize(
    ("wanted", "ranges", "passing"),
    [([], 2, []), ([9, 1, 2, 4], 3, [1, 2, 4, 9]), ([9, 1, 2, 4], 2, [1, 2, 3, 4, 9])],
)
def test_date_range_filter_splits_at_largest_gaps(spark, wanted, ranges, passing):
    date_col = F.date_add(F.lit(JAN_1), F.col("id").cast("int"))
    dates = [JAN_1 + timedelta(days=offset) for offset in wanted]
    assert collect_sorted(
        spark.range(12).filter(build_date_range_filter(date_col, dates, ranges))
    ) == list(zip(passing))
