"""Sales reports over the gold order lines. Amounts are never summed across currencies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.layers.facts import LINE_KEY
from tallyhouse.operators.cube import exact_cube
from tallyhouse.operators.frames import append_null_row
from tallyhouse.operators.joins import join_dimensions
from tallyhouse.sources.scratch import materialize

CUBE_DIMENSIONS = ("quarter", "channel", "category_name", "region")


def currency() -> Column:
    return F.col("unit_price_currency").alias("currency")


def order_count() -> Column:
    return F.count_distinct("transaction_id").alias("order_count")


def star(
    lines: DataFrame,
    dates: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    *,
    join_order: Sequence[str] = ("date_id", "customer_id", "product_id"),
) -> DataFrame:
    """Left join order lines to the date, customer and product dimensions.

    The output is partitioned by the last key in ``join_order`` whose dimension is large.
    """
    facts = lines.select(
        *LINE_KEY,
        "date_id",
        "customer_id",
        "product_id",
        "channel",
        currency(),
        "quantity",
        "net_amount",
    )
    dimensions = {
        ("date_id",): dates.select("date_id", "quarter", "week", "is_weekend"),
        ("customer_id",): customers.select("customer_id", "country", "region"),
        ("product_id",): products.select("product_id", "brand_name", "category_name"),
    }
    dimension_cols = [
        name for dimension in dimensions.values() for name in dimension.columns
    ]
    ordered_dimensions = {(key,): dimensions[(key,)] for key in join_order}
    return join_dimensions(facts, ordered_dimensions, row_key=LINE_KEY).select(
        *LINE_KEY, *dimension_cols, "channel", "currency", "quantity", "net_amount"
    )


def headline_figures(lines: DataFrame) -> DataFrame:
    """Compute line, order, customer, unit and sales totals per currency and overall.

    The overall row has no sales amounts. Lines are pre-aggregated by order and customer, so only
    those aggregates are expanded into the four grouping sets used for the distinct counts: orders
    and customers, per currency and overall.
    """
    sales = lines.select(
        currency(), "transaction_id", "customer_id", "quantity", "net_amount"
    )
    order_totals = append_null_row(
        sales.groupBy("currency", "transaction_id", "customer_id").agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("net_amount").alias("net"),
        )
    )
    id_cols = ("transaction_id", "customer_id")
    grouping_sets = [[*scope, name] for name in id_cols for scope in (["currency"], [])]
    per_currency = F.grouping("currency") == 0
    is_order = F.grouping("transaction_id") == 0
    totals_by_id = order_totals.groupingSets(grouping_sets, "currency", *id_cols).agg(
        F.when(per_currency, "currency").otherwise("all").alias("scope"),
        F.when(is_order, F.sum("lines")).alias("lines"),
        F.when(is_order, F.sum("units")).alias("units"),
        F.when(is_order & per_currency, F.sum("net")).alias("net"),
    )
    return (
        totals_by_id.groupBy("scope", "currency")
        .agg(
            F.coalesce(F.sum("lines"), F.lit(0)).alias("line_count"),
            F.count("transaction_id").alias("order_count"),
            F.count("customer_id").alias("customer_count"),
            F.sum("units").alias("units_sold"),
            F.sum("net").alias("total_sales"),
        )
        .filter((F.col("scope") == "all") | (F.col("line_count") > 0))
        .select(
            "scope",
            "currency",
            "line_count",
            "order_count",
            "customer_count",
            "units_sold",
            "total_sales",
            F.try_divide("total_sales", "order_count").alias("average_order_value"),
        )
    )


def by_channel(lines: DataFrame) -> DataFrame:
    """Aggregate orders, units and sales by currency and channel, with each channel's sales share."""
    currency_total = F.sum("net_sales").over(Window.partitionBy("currency"))
    return (
        lines.groupBy(currency(), "channel")
        .agg(
            order_count(),
            F.sum("quantity").alias("units_sold"),
            F.sum("net_amount").alias("net_sales"),
        )
        .withColumn("sales_share", F.try_divide("net_sales", currency_total))
    )


def by_coupon(lines: DataFrame) -> DataFrame:
    """Aggregate each coupon's usage and cost by currency. A null code means no coupon was used."""
    return (
        lines.filter(F.col("net_amount").isNotNull())
        .groupBy(currency(), "coupon_code")
        .agg(
            order_count(),
            F.count_distinct("customer_id").alias("customer_count"),
            F.sum("gross_amount").alias("gross_sales"),
            F.try_sum("discount_amount").alias("discount_total"),
            F.sum("net_amount").alias("net_sales"),
        )
        .withColumn("discount_rate", F.try_divide("discount_total", "gross_sales"))
        .withColumn("average_order_value", F.try_divide("net_sales", "order_count"))
    )


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Compute monthly sales by currency, with prior-month, prior-year and year-to-date sales."""
    monthly_sales = (
        lines.groupBy(currency(), F.trunc("transaction_date", "month").alias("month"))
        .agg(F.sum("net_amount").alias("net_sales"))
        .filter(F.col("month").isNotNull() & F.col("net_sales").isNotNull())
    )
    # Use range frames on the month index so that offsets stay correct when a month has no sales.
    month_window = Window.partitionBy("currency").orderBy(
        F.year("month") * 12 + F.month("month")
    )
    ytd_window = Window.partitionBy("currency", F.year("month")).orderBy("month")
    sales_sum = F.sum("net_sales")
    return monthly_sales.withColumns(
        {
            "previous_month_sales": sales_sum.over(month_window.rangeBetween(-1, -1)),
            "previous_year_sales": sales_sum.over(month_window.rangeBetween(-12, -12)),
            "year_to_date_sales": sales_sum.over(ytd_window),
        }
    )


def after_returns(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Aggregate sales by currency and order month, split into returned and retained amounts.

    Lines are pre-aggregated by order so that very large orders don't skew the join.
    """
    month = F.trunc("transaction_date", "month").alias("month")
    amount = F.col("amount")
    within_policy = F.col("within_policy")
    buckets = {
        "returned_within_policy": within_policy == 1,
        "returned_otherwise": within_policy == 0,
        "kept_sales": within_policy.isNull(),
    }
    return (
        lines.groupBy("transaction_id", currency(), month)
        .agg(F.sum("net_amount").alias("amount"))
        .filter(amount.isNotNull())
        .join(
            returns.select("transaction_id", "within_policy"), "transaction_id", "left"
        )
        .groupBy("currency", "month")
        .agg(
            F.sum(amount).alias("net_sales"),
            *[
                F.sum(F.when(cond, amount).otherwise(0)).alias(name)
                for name, cond in buckets.items()
            ],
        )
    )


def latest_days(summary: DataFrame, days: int = 7) -> DataFrame:
    """Filter the daily summary to the most recent days with sales. The latest day has rank 1."""
    rank = F.dense_rank().over(Window.orderBy(F.desc("date_id"))).alias("day_rank")
    return (
        summary.dropna(subset=["date_id"])
        .select(rank, "*")
        .filter(F.col("day_rank") <= days)
    )


def cube(
    lines: DataFrame, dates: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute dashboard metrics by currency for every combination of the four cube dimensions."""
    count_cols = {"order_count": "transaction_id", "customer_count": "customer_id"}
    sum_exprs = {
        "line_count": F.lit(1),
        "units_sold": F.col("quantity"),
        "net_sales": F.col("net_amount"),
    }
    # Joining customers after products colocates each customer's lines, and so each order's, in one
    # partition. The distinct counts then shuffle one row per ID instead of one per line. Dates are
    # joined last because date_id is smaller to shuffle than the quarter.
    join_order = ("product_id", "customer_id", "date_id")
    enriched = star(lines, dates, customers, products, join_order=join_order)
    # The cube scans its input three times, so materialize it to avoid recomputing the star join.
    cube_input = materialize(
        enriched.select(
            "currency", *CUBE_DIMENSIONS, *count_cols.values(), "quantity", "net_amount"
        )
    )
    return exact_cube(
        cube_input, ["currency"], CUBE_DIMENSIONS, sum_exprs, count_cols
    ).select(
        "currency",
        "rolled_up",
        *CUBE_DIMENSIONS,
        "line_count",
        *count_cols,
        "units_sold",
        "net_sales",
    )
