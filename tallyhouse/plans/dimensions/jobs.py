"""Jobs that process dimension feeds from CSV exports into gold dimension tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import feeds, loading
from tallyhouse.bookkeeping import drop_metadata_columns, with_provenance
from tallyhouse.layers import dimensions, history
from tallyhouse.layers.facts import LINE_KEY
from tallyhouse.layers.views import Views
from tallyhouse.operators.change_feed import diff_snapshots
from tallyhouse.operators.frames import labelled_union
from tallyhouse.operators.profile import profile_text_columns
from tallyhouse.sources.archive import Archive
from tallyhouse.sources.replay import export_as_csv
from tallyhouse.warehouse import BRONZE, GOLD, Warehouse

# Effective date of the next product export.
NEXT_EXPORT_DAY = date(2025, 7, 1)


def bronze_dimensions(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load the five dimension feeds from CSV into bronze, and profile each stored column."""
    warehouse = Warehouse.scratch(spark)
    landing = export_as_csv(Archive(spark, archive_dir), feeds.DIMENSION_FEEDS)
    loading.load_bronze_dimensions(warehouse, landing)
    bronze_dfs = {name: table.read() for _, name, table in warehouse.tables()}
    return labelled_union(
        "feed",
        {
            name: profile_text_columns(drop_metadata_columns(df))
            for name, df in bronze_dfs.items()
        },
    )


def silver_brands(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Clean and deduplicate brands: normalize codes, trim names and standardize categories."""
    return _refresh_and_read_silver(spark, archive_dir, feeds.BRANDS)


def silver_categories(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Clean and deduplicate categories by uppercase code, recording duplicate codes."""
    return _refresh_and_read_silver(spark, archive_dir, feeds.CATEGORIES)


def silver_products(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Clean and deduplicate products: parse numeric measurements and correct materials."""
    return _refresh_and_read_silver(spark, archive_dir, feeds.PRODUCTS)


def silver_customers(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Clean and deduplicate customers by ID, counting rows with a missing ID or phone number."""
    return _refresh_and_read_silver(spark, archive_dir, feeds.CUSTOMERS)


def silver_calendar(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Clean, label and deduplicate the calendar by date, recording duplicate dates."""
    return _refresh_and_read_silver(spark, archive_dir, feeds.CALENDAR)


def gold_dim_products(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the product dimension, with brand and category names, through all three layers."""
    return _refresh_and_read_gold(spark, archive_dir, "dim_products")


def gold_dim_customers(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the customer dimension, with sales regions, through all three layers."""
    return _refresh_and_read_gold(spark, archive_dir, "dim_customers")


def gold_dim_date(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Build the date dimension, with its key, month name and weekend flag, through all layers."""
    return _refresh_and_read_gold(spark, archive_dir, "dim_date")


def dim_customers_completed(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the customer dimension with inferred members for unmatched and missing IDs."""
    views = Views(spark, archive_dir)
    customers_df = views.gold("dim_customers")
    order_items_df = views.gold("order_items")
    return dimensions.with_inferred_members(
        customers_df, order_items_df, "customer_id"
    ).fillna({"phone": dimensions.NOT_AVAILABLE, "region": dimensions.NO_REGION})


def products_refresh_new_schema(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Refresh bronze products from an export with other columns; the table keeps those of both."""
    archive = Archive(spark, archive_dir)
    warehouse = Warehouse.scratch(spark)
    bronze_table = warehouse.table(BRONZE, feeds.PRODUCTS.name)
    for export_name in ("raw_products", "raw_products_next"):
        bronze_table.replace(with_provenance(archive.table(export_name)))
    return drop_metadata_columns(bronze_table.read())


def products_refresh_changes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the next product export's inserts, deletes and updates, comparing shared columns."""
    return diff_snapshots(
        *_product_exports(Archive(spark, archive_dir)), feeds.PRODUCTS.keys
    )


def product_history_as_ordered(
    spark: SparkSession, archive_dir: str, effective_date: date = NEXT_EXPORT_DAY
) -> DataFrame:
    """Build SCD Type 2 product history from both exports and join it as of each order's date."""
    views = Views(spark, archive_dir)
    keys = feeds.PRODUCTS.keys
    history_table = Warehouse.scratch(spark).table(GOLD, "product_history")
    current_df, next_df = _product_exports(views.archive)
    history.apply_export(history_table, current_df, keys)
    history.apply_export(history_table, next_df, keys, effective_date)
    order_items_df = views.gold("order_items").select(
        *LINE_KEY, "transaction_date", *keys
    )
    attribute_cols = [
        "category_code",
        "brand_code",
        "color",
        "material",
        "weight_grams",
        "rating_count",
    ]
    return history.join_version_as_of(
        order_items_df, history_table.read(), keys, "transaction_date", LINE_KEY
    ).select(
        *order_items_df.columns,
        F.col("version").isNotNull().alias("matched"),
        *[f"version.{name}" for name in (*history.VALIDITY, *attribute_cols)],
    )


def _product_exports(archive: Archive) -> list[DataFrame]:
    """Return the cleaned current and next product exports, restricted to their shared columns."""
    current_df = archive.table("raw_products")
    next_df = archive.table("raw_products_next")
    shared_cols = [name for name in current_df.columns if name in next_df.columns]
    return [
        dimensions.clean_products(df.select(*shared_cols))
        for df in (current_df, next_df)
    ]


def _refresh_and_read_silver(
    spark: SparkSession, archive_dir: str, feed: feeds.Feed
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    loading.refresh_silver(warehouse, feed, Archive(spark, archive_dir).export(feed))
    return drop_metadata_columns(warehouse.silver(feed.name))


def _refresh_and_read_gold(
    spark: SparkSession, archive_dir: str, name: str
) -> DataFrame:
    archive = Archive(spark, archive_dir)
    warehouse = Warehouse.scratch(spark)
    loading.refresh_dimensions(warehouse, archive.export, [name])
    return drop_metadata_columns(warehouse.gold(name))
