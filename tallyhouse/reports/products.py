"""Reports on brands, products and baskets.

Lines are aggregated per product before joining the product dimension to avoid skew on bestsellers.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.layers.dimensions import NOT_AVAILABLE
from tallyhouse.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ranking import top_per_group, with_running_totals
from tallyhouse.reports.sales import currency, order_count
from tallyhouse.sources.scratch import materialize


def top_brands(lines: DataFrame, products: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top brands by net sales for each currency."""
    brands = products.filter(F.col("brand_name") != NOT_AVAILABLE).select(
        "product_id", "brand_name"
    )
    net_amount = F.col("net_amount")
    totals = (
        lines.groupBy(currency(), "product_id")
        .agg(
            F.sum(net_amount).alias("net_sales"),
            F.sum(F.when(net_amount.isNotNull(), F.col("quantity"))).alias(
                "units_sold"
            ),
        )
        .filter(F.col("net_sales").isNotNull())
        .join(brands, "product_id")
        .groupBy("currency", "brand_name")
        .agg(
            F.sum("net_sales").alias("net_sales"),
            F.sum("units_sold").alias("units_sold"),
        )
    )
    sort_cols = [F.round("net_sales", 2).desc(), "brand_name"]
    return top_per_group(totals, ["currency"], sort_cols, limit, "sales_rank").select(
        "currency", "sales_rank", "brand_name", "net_sales", "units_sold"
    )


def top_per_category(
    lines: DataFrame, dates: DataFrame, products: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top products by units sold for each quarter and category."""
    valid_lines = lines.select(
        "date_id", "product_id", "transaction_id", "quantity"
    ).dropna()
    totals = (
        join_dimension(
            valid_lines, dates.select("date_id", "quarter"), ["date_id"], "inner"
        )
        .groupBy("quarter", "product_id")
        .agg(F.sum("quantity").alias("units_sold"), order_count())
        .join(products.select("product_id", "category_name"), "product_id")
    )
    group_cols = ["quarter", "category_name"]
    sort_cols = [F.desc("units_sold"), "product_id"]
    return top_per_group(totals, group_cols, sort_cols, limit, "units_rank").select(
        *group_cols, "units_rank", "product_id", "units_sold", "order_count"
    )


def abc_classes(
    lines: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products by units sold and classify each by the cumulative share ranked above it."""
    product_units = (
        lines.filter(F.col("quantity") > 0)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units_sold"))
    )
    catalogue = products.select("product_id").join(product_units, "product_id", "left")
    catalogue = materialize(catalogue.fillna(0))
    (total_units,) = catalogue.agg(F.coalesce(F.sum("units_sold"), F.lit(0))).first()
    units_sold = F.col("units_sold")
    ranked = with_running_totals(
        catalogue,
        groups=[],
        order=[units_sold.desc(), "product_id"],
        totals={"units_rank": F.lit(1), "cumulative_units": units_sold},
    )
    scaled_prior_units = (F.col("cumulative_units") - units_sold) * 100
    return ranked.withColumn(
        "abc_class",
        F.when(units_sold == 0, "unsold")
        .when(scaled_prior_units < a_percent * total_units, "A")
        .when(scaled_prior_units < b_percent * total_units, "B")
        .otherwise("C"),
    )


def bought_together(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    basket_items, total_orders = _baskets(lines)
    item_counts = materialize(basket_items.groupBy("item").count())
    pairs = materialize(find_frequent_pairs(basket_items, min_orders))
    for side in ("a", "b"):
        pairs = join_dimension(
            pairs, item_counts.toDF(side, f"orders_{side}"), [side], "inner"
        )
    lift_denominator = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select(
        F.col("a").alias("product_a"),
        F.col("b").alias("product_b"),
        F.col("baskets").alias("pair_orders"),
        "orders_a",
        "orders_b",
        (F.col("baskets") * float(total_orders) / lift_denominator).alias("lift"),
    )


def bundle_candidates(
    lines: DataFrame, min_orders: int = 10, one_in: int = 1000
) -> DataFrame:
    """Return product sets found in at least ``min_orders`` orders with support >= 1/``one_in``."""
    basket_items, total_orders = _baskets(lines)
    min_support_count = max(min_orders, -(-total_orders // one_in))
    return find_frequent_itemsets(basket_items, min_support_count).select(
        F.array_join("items", ",").alias("products"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("order_count"),
        F.try_divide("baskets", F.lit(total_orders)).alias("support"),
    )


def _baskets(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (order, product) pairs and the number of orders with any product."""
    basket_items = lines.select("transaction_id", "product_id").toDF("basket", "item")
    basket_items = materialize(basket_items.dropna().distinct())
    return basket_items, basket_items.select("basket").distinct().count()
