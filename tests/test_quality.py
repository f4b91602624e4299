"""Tests for the tables that data quality checks write: accepted rows, quarantine and findings."""

from collections import Counter

import pytest

from tallyhouse import feeds, loading
from tallyhouse.bookkeeping import INGESTED_AT, SOURCE_FILE, with_provenance
from tallyhouse.layers.dimensions import GOLD_DIMENSIONS
from tallyhouse.quality import validation
from tallyhouse.sources.archive import Archive
from tests.support import assert_same_rows, collect_sorted


@pytest.fixture
def archive(spark, awkward_archive):
    return Archive(spark, awkward_archive)


@pytest.mark.parametrize(
    "feed", [feeds.CALENDAR, feeds.PRODUCTS], ids=lambda feed: feed.name
)
def test_dimension_rows_are_cast_to_schema_or_quarantined_unchanged(
    archive, warehouse, feed
):
    raw_counts = Counter(collect_sorted(archive.raw(feed)))
    result = validation.enforce_schema(archive.raw(feed), feed).store(
        warehouse, feed.name
    )
    quarantined_counts = Counter(
        collect_sorted(result.quarantined.filter("size(faults) > 0").drop("faults"))
    )

    assert dict(result.accepted.dtypes) == feed.types
    assert Counter() < quarantined_counts < raw_counts
    assert result.accepted.count() + quarantined_counts.total() == raw_counts.total()


def test_accepted_and_quarantined_order_lines_reconcile_with_source(archive, warehouse):
    raw_df = archive.raw(feeds.ORDER_ITEMS)
    result = validation.validate_order_items(raw_df).store(warehouse, "lines")
    combined_df = result.accepted.unionByName(result.quarantined.drop("reasons"))
    assert_same_rows(collect_sorted(combined_df), collect_sorted(raw_df))


def test_dimension_refresh_preserves_provenance_and_audits_nulls_and_duplicates(
    archive, warehouse
):
    loading.refresh_dimensions(
        warehouse, lambda feed: with_provenance(archive.raw(feed))
    )

    for name, (_, (main_feed, *_)) in GOLD_DIMENSIONS.items():
        ((source_file, ingested_at),) = (
            warehouse.gold(name).select(SOURCE_FILE, INGESTED_AT).distinct().collect()
        )
        assert source_file.endswith(f"raw_{main_feed.name}.parquet")
        assert ingested_at is not None

    customer_rows = archive.raw(feeds.CUSTOMERS).collect()
    null_counts_df = (
        warehouse.audit("customers_findings").read().select("column_name", "null_count")
    )
    assert dict(collect_sorted(null_counts_df)) == {
        name: sum(row[name] is None for row in customer_rows)
        for name in ("customer_id", "phone")
    }

    calendar_rows = archive.raw(feeds.CALENDAR).collect()
    raw_date_counts = Counter(row.date.strip(" ") for row in calendar_rows if row.date)
    silver_dates = {str(row.date) for row in warehouse.silver("calendar").collect()}
    duplicate_findings = warehouse.audit("calendar_findings").read().collect()
    assert {str(row.date): row.row_count for row in duplicate_findings} == {
        day: raw_date_counts[day] for day in silver_dates if raw_date_counts[day] > 1
    }
