"""Registry of reports that depend only on gold tables, keyed by CLI name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.layers.summary import DAILY_SUMMARY
from tallyhouse.models.forecast import forecast_demand
from tallyhouse.models.segments import segment_customers
from tallyhouse.quality.warehouse_checks import date_conflicts, orphan_keys
from tallyhouse.reports import customers, estimates, fulfilment, products, sales

LINES = "order_items"
RETURNS = "order_returns"
SHIPMENTS = "order_shipments"
DATES = "dim_date"
CUSTOMERS = "dim_customers"
PRODUCTS = "dim_products"

# Maps each report name to its function and its input gold tables, in argument order.
REPORTS: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "headline-figures": (sales.headline_figures, [LINES]),
    "channels": (sales.by_channel, [LINES]),
    "coupons": (sales.by_coupon, [LINES]),
    "monthly-trend": (sales.monthly_trend, [LINES]),
    "after-returns": (sales.after_returns, [LINES, RETURNS]),
    "latest-days": (sales.latest_days, [DAILY_SUMMARY]),
    "star": (sales.star, [LINES, DATES, CUSTOMERS, PRODUCTS]),
    "cube": (sales.cube, [LINES, DATES, CUSTOMERS, PRODUCTS]),
    "top-brands": (products.top_brands, [LINES, PRODUCTS]),
    "top-products": (products.top_per_category, [LINES, DATES, PRODUCTS]),
    "abc-classes": (products.abc_classes, [LINES, PRODUCTS]),
    "bought-together": (products.bought_together, [LINES]),
    "bundles": (products.bundle_candidates, [LINES]),
    "repeat-rate": (customers.repeat_rate, [LINES]),
    "regions": (customers.by_region, [CUSTOMERS, LINES]),
    "cohorts": (customers.cohort_retention, [LINES]),
    "rfm-scores": (customers.rfm_scores, [LINES]),
    "daily-overview": (fulfilment.daily_overview, [DATES, LINES, SHIPMENTS, RETURNS]),
    "order-status": (fulfilment.order_status, [LINES, SHIPMENTS, RETURNS]),
    "return-rates": (fulfilment.return_rates, [LINES, RETURNS, PRODUCTS]),
    "return-reasons": (fulfilment.returns_by_reason, [RETURNS]),
    "carriers": (fulfilment.carrier_mix, [LINES, SHIPMENTS, RETURNS, CUSTOMERS]),
    "monthly-reach": (estimates.monthly_reach, [LINES]),
    "active-customers": (estimates.rolling_active_customers, [LINES, DATES]),
    "order-values": (estimates.order_value_quantiles, [LINES]),
    "orphan-keys": (
        orphan_keys,
        [LINES, RETURNS, SHIPMENTS, CUSTOMERS, PRODUCTS, DATES],
    ),
    "date-conflicts": (date_conflicts, [LINES, RETURNS, SHIPMENTS]),
    "segments": (segment_customers, [LINES]),
    "demand-forecast": (forecast_demand, [LINES, PRODUCTS]),
}
