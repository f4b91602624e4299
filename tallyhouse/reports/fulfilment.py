"""Reports across order lines, shipments and returns.

Facts are aggregated to the report's grain before they are joined to each other, so multiple
shipments never inflate amounts and very large orders contribute only a few rows to those joins.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.layers.dimensions import NOT_AVAILABLE
from tallyhouse.layers.facts import LINE_KEY
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.operators.joins import join_dimension
from tallyhouse.reports.sales import order_count

ORDER_KEY = "transaction_id"


def daily_overview(
    dates: DataFrame, lines: DataFrame, shipments: DataFrame, returns: DataFrame
) -> DataFrame:
    """Count orders, shipments and returns by order date, for every day in the date dimension."""
    daily_sales = lines.groupBy("date_id").agg(
        F.count("*").alias("line_count"),
        order_count(),
        F.sum("quantity").alias("units_sold"),
    )
    daily_shipments = shipments.groupBy("date_id").agg(
        F.count("*").alias("shipment_rows"),
        F.count_if(F.col("carrier_group") == "Domestic").alias("domestic_rows"),
    )
    daily_returns = returns.groupBy("date_id").agg(
        F.count("*").alias("return_count"),
        F.sum("is_late_return").alias("late_returns"),
    )
    overview = dates.select("date_id", "is_weekend")
    for daily_metrics in (daily_sales, daily_shipments, daily_returns):
        overview = overview.join(daily_metrics, "date_id", "left")
    return overview.fillna(0)


def order_status(
    lines: DataFrame, shipments: DataFrame, returns: DataFrame
) -> DataFrame:
    """Return one row per order in any fact table, with its totals, shipment counts and status."""
    currency = F.col("unit_price_currency")
    is_single_currency = (F.count(currency) == F.count("seq_no")) & (
        F.min(currency) == F.max(currency)
    )
    # String min/max requires a sort-based aggregation, but deduplicated lines are already sorted.
    order_totals = lines.groupBy(ORDER_KEY).agg(
        F.min("transaction_date").alias("order_date"),
        F.count("seq_no").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.when(is_single_currency, F.min(currency)).alias("currency"),
        F.when(is_single_currency, F.sum("net_amount")).alias("net_amount"),
    )
    shipment_counts = shipments.groupBy(ORDER_KEY).agg(
        F.count("*").alias("shipment_count"),
        F.count_distinct("carrier").alias("carrier_count"),
    )
    returned_orders = returns.groupBy(ORDER_KEY).agg(
        F.max("return_days").alias("return_days"), F.lit(True).alias("is_return")
    )
    status = (
        F.when(F.col("line_count") == 0, "unknown_order")
        .when(F.col("is_return"), "returned")
        .when(F.col("shipment_count") > 0, "shipped")
        .otherwise("open")
    )
    return (
        order_totals.join(
            shipment_counts.join(returned_orders, ORDER_KEY, "full"), ORDER_KEY, "full"
        )
        .fillna(0, subset=["line_count", "shipment_count", "carrier_count"])
        .withColumn("status", status)
        .drop("is_return")
    )


def return_rates(
    lines: DataFrame, returns: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the return rate of orders containing each category and brand."""
    group_cols = ["category_name", "brand_name"]
    product_lookup = products.select("product_id", *group_cols)
    order_brands = (
        join_dimension(lines, product_lookup, ["product_id"], row_key=LINE_KEY)
        .fillna(NOT_AVAILABLE, subset=group_cols)
        .select(ORDER_KEY, *group_cols)
        .distinct()
    )
    return (
        order_brands.join(
            returns.select(ORDER_KEY, "is_late_return"), ORDER_KEY, "left"
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("order_count"),
            F.count("is_late_return").alias("returned_orders"),
            F.count_if(F.col("is_late_return") == 1).alias("late_returned_orders"),
        )
        .withColumn("return_rate", F.col("returned_orders") / F.col("order_count"))
    )


def returns_by_reason(returns: DataFrame) -> DataFrame:
    """Summarise return counts, policy compliance and days to return by reason.

    The exact median only buffers a count per distinct ``return_days`` value, not every row.
    """
    return returns.groupBy("reason").agg(
        F.count("*").alias("return_count"),
        F.sum("within_policy").alias("within_policy_count"),
        F.sum("is_late_return").alias("late_count"),
        F.count_if(F.col("return_days").isNull()).alias("undated_count"),
        F.avg("return_days").alias("mean_days"),
        F.median("return_days").alias("median_days"),
    )


def carrier_mix(
    lines: DataFrame, shipments: DataFrame, returns: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute carrier share by country and region of the customer on each order's first line."""
    first_lines = first_per_key(
        lines.select(ORDER_KEY, "seq_no", "customer_id"), [ORDER_KEY], ["seq_no"]
    )
    locations = customers.select("customer_id", "country", "region")
    destinations = join_dimension(
        first_lines, locations, ["customer_id"], row_key=[ORDER_KEY]
    )
    shipment_counts = shipments.groupBy(ORDER_KEY, "carrier", "carrier_group").agg(
        F.count("*").alias("shipments"), F.sum("is_weekend").alias("weekend_shipments")
    )
    region_total = F.sum("shipment_rows").over(Window.partitionBy("country", "region"))
    return (
        shipment_counts.join(destinations, ORDER_KEY, "left")
        .join(
            returns.select(ORDER_KEY, F.lit(True).alias("is_returned")),
            ORDER_KEY,
            "left",
        )
        .groupBy("country", "region", "carrier", "carrier_group")
        .agg(
            F.sum("shipments").alias("shipment_rows"),
            F.sum("weekend_shipments").alias("weekend_rows"),
            F.count("*").alias("order_count"),
            F.count("is_returned").alias("returned_orders"),
        )
        .withColumn("carrier_share", F.col("shipment_rows") / region_total)
    )
