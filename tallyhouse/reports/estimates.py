"""Fast estimates from mergeable sketches, which shuffle a few kilobytes per group, not raw ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.reports.sales import currency

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard errors.
HLL_LG_CONFIG_K = 14
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 5000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, HLL_LG_CONFIG_K)


def _merged_estimate(sketch_col: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))


def monthly_reach(lines: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per month and channel, per month, and overall."""
    monthly_sketches = (
        lines.dropna(subset=["transaction_date"])
        .groupBy(F.trunc("transaction_date", "month").alias("month"), "channel")
        .agg(
            F.count("*").alias("lines"),
            _sketch("customer_id").alias("customers"),
            _sketch("transaction_id").alias("orders"),
        )
    )
    scope = (
        F.when(F.grouping("month") == 1, "all")
        .when(F.grouping("channel") == 1, "month")
        .otherwise("month_channel")
    )
    return (
        monthly_sketches.rollup("month", "channel")
        .agg(
            scope.alias("scope"),
            F.sum("lines").alias("line_count"),
            _merged_estimate("customers").alias("approx_customers"),
            _merged_estimate("orders").alias("approx_orders"),
        )
        .select(
            "scope",
            "month",
            "channel",
            "line_count",
            "approx_customers",
            "approx_orders",
        )
    )


def rolling_active_customers(
    lines: DataFrame, dates: DataFrame, days: int = 30
) -> DataFrame:
    """Count lines and estimate distinct customers over the trailing ``days`` for each date."""
    daily_sketches = (
        lines.dropna(subset=["customer_id", "transaction_date"])
        .groupBy("transaction_date")
        .agg(F.count("*").alias("lines"), _sketch("customer_id").alias("customers"))
    )
    rolling_totals = (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(F.date_add("transaction_date", "age").alias("date"))
        .agg(
            F.sum("lines").alias("line_count"),
            _merged_estimate("customers").alias("approx_customers"),
        )
    )
    return dates.select("date").join(rolling_totals, "date", "left").fillna(0)


def order_value_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of order value per currency and channel."""
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        lines.groupBy("transaction_id", currency(), "channel")
        .agg(F.sum("net_amount").alias("value"))
        .filter(F.col("value").isNotNull())
        .groupBy("currency", "channel")
        .agg(
            F.count("*").alias("order_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
    )
