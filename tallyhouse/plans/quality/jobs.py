"""Data-quality reports on the archived feeds and the silver and gold data derived from them."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.feeds import DIMENSION_FEEDS, FACT_FEEDS, FEEDS, ORDER_ITEMS, Feed
from tallyhouse.layers.views import Views
from tallyhouse.operators import profile
from tallyhouse.operators.frames import labelled_union
from tallyhouse.operators.heavy_hitters import heavy_hitters
from tallyhouse.quality import feed_checks, validation, warehouse_checks
from tallyhouse.session import run_concurrently
from tallyhouse.sources.archive import Archive
from tallyhouse.sources.replay import catch_up_cutoff
from tallyhouse.warehouse import BRONZE, SILVER, Warehouse


def dimension_schema_rejects(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Enforce the dimension feeds' schemas, quarantine invalid rows, and list the invalid values."""
    warehouse = Warehouse.scratch(spark)

    def check_schema(raw_df: DataFrame, feed: Feed) -> DataFrame:
        result = validation.enforce_schema(raw_df, feed).store(warehouse, feed.name)
        return validation.count_violations(result.quarantined)

    return _run_check_per_feed(spark, archive_dir, check_schema, DIMENSION_FEEDS)


def order_items_quarantine(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Quarantine order lines with a missing key or an unparseable number, and report the reasons."""
    result = validation.validate_order_items(
        Archive(spark, archive_dir).raw(ORDER_ITEMS)
    )
    return result.store(Warehouse.scratch(spark), ORDER_ITEMS.name).quarantined.select(
        "row_id",
        "landed_on",
        *ORDER_ITEMS.keys,
        *validation.NUMERIC_ERROR_CODES,
        "reasons"
    )


def null_profile(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count the nulls and blank values in every column of every feed."""
    return _run_check_per_feed(
        spark,
        archive_dir,
        lambda raw_df, feed: profile.null_profile(raw_df.select(*feed.columns)),
    )


def duplicate_key_report(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List duplicate keys per feed, distinguishing exact duplicates from conflicting versions."""
    return _run_check_per_feed(spark, archive_dir, feed_checks.duplicate_keys)


def row_count_reconciliation(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Reconcile raw and silver row counts, accounting for invalid keys and duplicates."""
    return _run_check_per_feed(spark, archive_dir, feed_checks.reconcile_rows)


def cleaned_value_map(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List categorical values before and after cleaning, to find unhandled spelling variants."""
    categorical_feeds = [FEEDS[name] for name in feed_checks.CODED_COLUMNS]
    return _run_check_per_feed(
        spark, archive_dir, feed_checks.coded_values, categorical_feeds
    )


def fact_date_ranges(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report each fact feed's row count, date range and high-water mark before and after cleaning."""
    views = Views(spark, archive_dir)

    def get_date_ranges(raw_df: DataFrame, feed: Feed) -> DataFrame:
        layer_dfs = {
            BRONZE: feed_checks.apply_cleaning_rules(raw_df, feed),
            SILVER: views.silver(feed.name),
        }
        return labelled_union(
            "layer",
            {
                layer: feed_checks.date_range(df, feed)
                for layer, df in layer_dfs.items()
            },
        )

    return _run_check_per_feed(spark, archive_dir, get_date_ranges, FACT_FEEDS)


def range_violations(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List records with parseable but out-of-range numbers, such as discounts over 100 percent."""
    views = Views(spark, archive_dir)
    return warehouse_checks.find_range_violations(
        views.raw("products"), views.silver("order_items"), views.gold("order_returns")
    )


def orphan_key_report(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List foreign keys in the gold facts that have no matching dimension row or order."""
    views = Views(spark, archive_dir)
    return warehouse_checks.orphan_keys(
        lines=views.gold("order_items"),
        returns=views.gold("order_returns"),
        shipments=views.gold("order_shipments"),
        customers=views.silver("customers"),
        products=views.silver("products"),
        dates=views.gold("dim_date"),
    )


def order_date_conflicts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List returns and shipments whose order date differs from the date on the order lines."""
    views = Views(spark, archive_dir)
    return warehouse_checks.date_conflicts(
        views.gold("order_items"),
        views.gold("order_returns"),
        views.gold("order_shipments"),
    )


def brand_category_mismatch(spark: SparkSession, archive_dir: str) -> DataFrame:
    """List products whose category differs from their brand's, causing a wrong category name."""
    views = Views(spark, archive_dir)
    return warehouse_checks.find_category_mismatches(
        views.silver("products"), views.silver("brands"), views.silver("categories")
    )


def late_arrival_report(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Measure order line arrival delays, to help size the summary's lookback window."""
    return feed_checks.arrival_delays(Views(spark, archive_dir).silver("order_items"))


def summary_drift_audit(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find dates where the rolling summary has drifted after the last two weeks' deliveries."""
    views = Views(spark, archive_dir)
    return warehouse_checks.find_summary_drift(
        views.silver("order_items"), catch_up_cutoff(views.raw("order_items"))
    )


def approx_heavy_keys(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find customers and products that account for at least one percent of raw order lines."""
    raw_df = Archive(spark, archive_dir).raw(ORDER_ITEMS)
    heavy_hitters_df = heavy_hitters(raw_df, ["customer_id", "product_id"], one_in=100)
    return heavy_hitters_df.withColumnRenamed("count", "approx_rows")


def _run_check_per_feed(
    spark: SparkSession,
    archive_dir: str,
    check: Callable[[DataFrame, Feed], DataFrame],
    feeds: Iterable[Feed] = FEEDS.values(),
) -> DataFrame:
    archive = Archive(spark, archive_dir)
    results = run_concurrently(
        spark, lambda feed: (feed.name, check(archive.raw(feed), feed)), feeds
    )
    return labelled_union("feed", dict(results))
