"""Gold-layer reports, computed from the archive without persisting the layers."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.layers.summary import DAILY_SUMMARY
from tallyhouse.layers.views import Views
from tallyhouse.reports import customers, estimates, fulfilment, products, sales
from tallyhouse.reports.catalog import (
    CUSTOMERS,
    DATES,
    LINES,
    PRODUCTS,
    RETURNS,
    SHIPMENTS,
)


def star_order_items(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Join the sales fact to its date, customer and product dimensions."""
    return sales.star(
        *_read_gold_views(spark, archive_dir, LINES, DATES, CUSTOMERS, PRODUCTS)
    )


def kpi_totals(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the dashboard KPIs: sales, units, orders and customers."""
    return sales.headline_figures(*_read_gold_views(spark, archive_dir, LINES))


def channel_split(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each channel's sales and share of sales, per currency."""
    return sales.by_channel(*_read_gold_views(spark, archive_dir, LINES))


def coupon_performance(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return usage and cost per coupon, alongside sales without a coupon."""
    return sales.by_coupon(*_read_gold_views(spark, archive_dir, LINES))


def monthly_sales_trend(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return monthly sales with month-over-month, year-over-year and year-to-date metrics."""
    return sales.monthly_trend(*_read_gold_views(spark, archive_dir, LINES))


def sales_after_returns(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Split monthly sales per currency into returned sales and sales net of returns."""
    return sales.after_returns(*_read_gold_views(spark, archive_dir, LINES, RETURNS))


def latest_summary_days(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the daily summary for the seven most recent days with sales."""
    return sales.latest_days(*_read_gold_views(spark, archive_dir, DAILY_SUMMARY))


def sales_cube(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the dashboard KPIs for every combination of quarter, channel, category and region."""
    return sales.cube(
        *_read_gold_views(spark, archive_dir, LINES, DATES, CUSTOMERS, PRODUCTS)
    )


def top_brands(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the ten best-selling brands in each currency."""
    return products.top_brands(*_read_gold_views(spark, archive_dir, LINES, PRODUCTS))


def top_products_per_category(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the top five products by units sold in each category and quarter."""
    return products.top_per_category(
        *_read_gold_views(spark, archive_dir, LINES, DATES, PRODUCTS)
    )


def product_abc_classes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Classify products as fast-, medium- or slow-moving, or unsold (ABC analysis)."""
    views = Views(spark, archive_dir)
    return products.abc_classes(views.gold(LINES), views.silver("products"))


def products_bought_together(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return products.bought_together(*_read_gold_views(spark, archive_dir, LINES))


def frequent_product_sets(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find frequent itemsets: product sets of any size that are often ordered together."""
    return products.bundle_candidates(*_read_gold_views(spark, archive_dir, LINES))


def repeat_customer_rate(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the share of purchasing customers with more than one order, overall and per year."""
    return customers.repeat_rate(*_read_gold_views(spark, archive_dir, LINES))


def customers_by_region(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Rank sales regions by customer count, and count the purchasing customers in each."""
    return customers.by_region(*_read_gold_views(spark, archive_dir, CUSTOMERS, LINES))


def customer_cohort_retention(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return monthly retention for customer cohorts grouped by month of first purchase."""
    return customers.cohort_retention(*_read_gold_views(spark, archive_dir, LINES))


def customer_rfm_scores(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Score every customer from 1 to 5 on recency, order frequency and spend."""
    return customers.rfm_scores(*_read_gold_views(spark, archive_dir, LINES))


def customer_identity_groups(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Resolve identities by grouping accounts transitively linked by shared phone numbers."""
    return customers.identity_groups(Views(spark, archive_dir).raw("customers"))


def daily_fact_overview(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Summarize orders, shipments and returns for every calendar date."""
    return fulfilment.daily_overview(
        *_read_gold_views(spark, archive_dir, DATES, LINES, SHIPMENTS, RETURNS)
    )


def order_fulfilment(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per order with its purchase details, shipment details and return status."""
    return fulfilment.order_status(
        *_read_gold_views(spark, archive_dir, LINES, SHIPMENTS, RETURNS)
    )


def return_rate_by_brand(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Compute the return rate of orders containing each category and brand."""
    return fulfilment.return_rates(
        *_read_gold_views(spark, archive_dir, LINES, RETURNS, PRODUCTS)
    )


def return_policy_by_reason(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Summarize policy compliance and time to return for each return reason."""
    return fulfilment.returns_by_reason(*_read_gold_views(spark, archive_dir, RETURNS))


def carrier_mix_by_region(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report each carrier's share, weekend orders and returns by country and region."""
    return fulfilment.carrier_mix(
        *_read_gold_views(spark, archive_dir, LINES, SHIPMENTS, RETURNS, CUSTOMERS)
    )


def approx_customers_by_month(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate the distinct customers and orders per month and channel, with totals."""
    return estimates.monthly_reach(*_read_gold_views(spark, archive_dir, LINES))


def approx_rolling_active_customers(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate distinct active customers for each day over a rolling 30-day window."""
    return estimates.rolling_active_customers(
        *_read_gold_views(spark, archive_dir, LINES, DATES)
    )


def approx_order_value_quantiles(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per currency and channel."""
    return estimates.order_value_quantiles(*_read_gold_views(spark, archive_dir, LINES))


def _read_gold_views(
    spark: SparkSession, archive_dir: str, *names: str
) -> list[DataFrame]:
    views = Views(spark, archive_dir)
    return [views.gold(name) for name in names]
