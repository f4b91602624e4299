"""Data-quality checks for raw feeds: contents, arrival times and the effects of cleaning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.bookkeeping import ARRIVAL
from tallyhouse.feeds import Feed
from tallyhouse.functions.columns import any_of, key_text
from tallyhouse.layers.dimensions import COLUMN_RULES
from tallyhouse.layers.facts import FACTS
from tallyhouse.operators.profile import find_duplicate_keys, build_value_map

_SILVER_RULES = COLUMN_RULES | {fact.name: fact.column_rules for fact in FACTS}

# Categorical columns per feed, each expected to hold a small set of codes.
CODED_COLUMNS = {
    "brands": ["category_code"],
    "products": ["material"],
    "calendar": ["day_name"],
    "order_items": ["channel", "coupon_code"],
    "order_returns": ["reason"],
    "order_shipments": ["carrier"],
}

# The order date column and optional timestamp column of each fact feed.
_TIME_COLUMNS = {
    "order_items": ("dt", "order_ts"),
    "order_returns": ("order_dt", "return_ts"),
    "order_shipments": ("order_dt", None),
}


def apply_cleaning_rules(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Apply the feed's silver cleaning rules without dropping any rows."""
    return raw_df.withColumns(_SILVER_RULES[feed.name]())


def duplicate_keys(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return duplicate raw keys. One version means exact duplicates; more mean a conflict."""
    return find_duplicate_keys(raw_df.select(*feed.columns), feed.keys).select(
        key_text(*feed.keys).alias("key_text"), "row_count", "version_count"
    )


def reconcile_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row counting the raw rows kept in silver or dropped as null-key or duplicate."""
    key_counts_df = apply_cleaning_rules(raw_df, feed).groupBy(*feed.keys).count()
    has_null_key = _has_null_key(feed)
    row_count = F.col("count")
    return key_counts_df.agg(
        _sum_or_zero(row_count).alias("raw_rows"),
        F.count_if(~has_null_key).alias("silver_rows"),
        _sum_or_zero(F.when(has_null_key, row_count)).alias("bad_key_rows"),
        _sum_or_zero(F.when(~has_null_key, row_count - 1)).alias("surplus_rows"),
    )


def coded_values(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Map the raw values in a feed's categorical columns to their cleaned values."""
    rules = _SILVER_RULES[feed.name]()
    return build_value_map(
        raw_df, {name: rules[name] for name in CODED_COLUMNS[feed.name]}
    )


def date_range(cleaned_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row with a fact table's row count, date range and high-water mark."""
    date_column, timestamp_column = _TIME_COLUMNS[feed.name]
    event_time = (
        F.col(timestamp_column)
        if timestamp_column
        else F.lit(None).cast("timestamp_ntz")
    )
    return cleaned_df.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col(date_column).isNull()).alias("undated_rows"),
        F.min(date_column).alias("min_date"),
        F.max(date_column).alias("max_date"),
        F.min(event_time).alias("min_ts"),
        F.max(event_time).alias("max_ts"),
    )


def delivery_metrics(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Count a fact feed's new, matched, duplicate and null-key rows per landing date.

    Both windows run over data that is already aggregated to daily grain.
    """
    has_null_key = _has_null_key(feed)
    row_count = F.col("count")
    is_new = F.col("is_new")
    first_landing_date = F.min("landed_on").over(Window.partitionBy(*feed.keys))
    return (
        raw_df.groupBy(*feed.keys, "landed_on")
        .count()
        .withColumn("is_new", F.col("landed_on") == first_landing_date)
        .groupBy("landed_on")
        .agg(
            _sum_or_zero(row_count).alias("source_rows"),
            _sum_or_zero(F.when(has_null_key, row_count)).alias("keyless_rows"),
            F.count_if(~has_null_key & is_new).alias("new_keys"),
            F.count_if(~has_null_key & ~is_new).alias("matched_keys"),
            _sum_or_zero(F.when(~has_null_key, row_count - 1)).alias("repeated_rows"),
        )
        .withColumn("table_rows", F.sum("new_keys").over(Window.orderBy("landed_on")))
    )


def arrival_delays(silver_lines_df: DataFrame) -> DataFrame:
    """Count order lines by arrival delay in days, with the cumulative share at each delay.

    The windows run over one row per distinct delay.
    """
    delay_days = F.datediff(F.col(ARRIVAL)["landed_on"], "dt").alias("delay_days")
    running_window = Window.orderBy("delay_days")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        silver_lines_df.dropna(subset=["dt"])
        .groupBy(delay_days)
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
        )
        .withColumn(
            "cumulative_share",
            F.sum("line_count").over(running_window)
            / F.sum("line_count").over(full_window),
        )
    )


def _has_null_key(feed: Feed) -> Column:
    return any_of(F.col(key).isNull() for key in feed.keys)


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))
