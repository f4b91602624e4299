"""Checks for silver and gold tables: value ranges, referential integrity and stale aggregates."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.bookkeeping import ARRIVAL
from tallyhouse.functions.columns import any_of, key_text
from tallyhouse.functions.parsing import read_int
from tallyhouse.layers.facts import ITEMS
from tallyhouse.layers.summary import WINDOW_DAYS
from tallyhouse.operators.frames import labelled_union, union_all
from tallyhouse.operators.joins import join_dimension


def find_range_violations(
    raw_products: DataFrame, silver_lines: DataFrame, gold_returns: DataFrame
) -> DataFrame:
    """Return one row per record and violated rule, with the out-of-range value."""
    rating_count = read_int(F.col("rating_count"))
    return_days = F.col("return_days")
    quantity, price, discount, tax = map(
        F.col, ("quantity", "unit_price", "discount_pct", "tax_amount")
    )
    line_rules = {
        "quantity_not_positive": F.when(quantity <= 0, quantity),
        "negative_price": F.when(price < 0, price),
        "discount_out_of_range": F.when(~discount.between(0, 100), discount),
        "negative_tax": F.when(tax < 0, tax),
    }
    product_rules = {"negative_rating": F.when(rating_count < 0, rating_count)}
    return_rules = {"return_before_order": F.when(return_days < 0, return_days)}
    return union_all(
        [
            _violations(raw_products, F.col("product_id"), product_rules),
            _violations(silver_lines, key_text("order_id", "item_seq"), line_rules),
            _violations(gold_returns, key_text("transaction_id"), return_rules),
        ]
    )


def _violations(df: DataFrame, key: Column, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row per violation. Each rule evaluates to the invalid value, or null if valid."""
    value_cols = [value.cast("double").alias(rule) for rule, value in rules.items()]
    return (
        df.select(key.alias("record_key"), *value_cols)
        .filter(any_of(F.col(rule).isNotNull() for rule in rules))
        .unpivot("record_key", list(rules), "rule", "bad_value")
        .dropna(subset=["bad_value"])
        .select("rule", "record_key", "bad_value")
    )


def orphan_keys(
    lines: DataFrame,
    returns: DataFrame,
    shipments: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Find foreign keys in the gold facts that are null or have no matching dimension row or order.

    All seven relationships are checked in one aggregation to avoid join skew on hot keys. The keys
    that each table defines or references are unioned, then filtered to the undefined references.
    """
    fact_names = ["items", "returns", "shipments"]

    def tag_key(role: str, target: str, column: str) -> Column:
        return F.struct(
            F.lit(role).alias("role"),
            F.lit(target).alias("target"),
            F.col(column).cast("string").alias("key_text"),
        )

    def explode_keys(df: DataFrame, *tagged_keys: Column) -> DataFrame:
        return df.select(F.inline(F.array(*tagged_keys)))

    def explode_event_keys(df: DataFrame, role: str) -> DataFrame:
        return explode_keys(
            df,
            tag_key(role, "date", "date_id"),
            tag_key(role, "order", "transaction_id"),
        )

    all_keys = union_all(
        [
            explode_keys(
                lines,
                tag_key("items", "customer", "customer_id"),
                tag_key("items", "product", "product_id"),
                tag_key("items", "date", "date_id"),
                tag_key("defined", "order", "transaction_id"),
            ),
            explode_event_keys(returns, "returns"),
            explode_event_keys(shipments, "shipments"),
            explode_keys(customers, tag_key("defined", "customer", "customer_id")),
            explode_keys(products, tag_key("defined", "product", "product_id")),
            explode_keys(dates, tag_key("defined", "date", "date_id")),
        ]
    )
    return (
        all_keys.groupBy("target", "key_text")
        .agg(
            *[
                F.count_if(F.col("role") == role).alias(role)
                for role in ("defined", *fact_names)
            ]
        )
        .filter((F.col("defined") == 0) | F.col("key_text").isNull())
        .unpivot(["target", "key_text"], fact_names, "fact", "fact_rows")
        .filter(F.col("fact_rows") > 0)
        .select(
            F.concat_ws("_", "fact", "target").alias("relation"),
            "key_text",
            "fact_rows",
        )
    )


def date_conflicts(
    lines: DataFrame, returns: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Find order dates on returns and shipments outside the date range of the order's lines.

    Any report by order date assigns these rows to a different day than their order.
    """
    order_date_ranges = lines.groupBy("transaction_id").agg(
        F.min("transaction_date").alias("first_line_date"),
        F.max("transaction_date").alias("last_line_date"),
    )
    stated_date = F.col("order_date").alias("stated_date")
    counts_by_feed = {
        name: df.groupBy("transaction_id", stated_date).agg(
            F.count("*").alias("fact_rows")
        )
        for name, df in {"order_returns": returns, "order_shipments": shipments}.items()
    }
    date_cols = ["stated_date", "first_line_date", "last_line_date"]
    return (
        labelled_union("feed", counts_by_feed)
        .join(order_date_ranges, "transaction_id")
        .filter(
            ~F.col("stated_date").between(
                F.col("first_line_date"), F.col("last_line_date")
            )
        )
        .select("feed", "transaction_id", *date_cols, "fact_rows")
    )


def find_category_mismatches(
    products: DataFrame, brands: DataFrame, categories: DataFrame
) -> DataFrame:
    """Find silver products whose category differs from their brand's, with both category names."""
    brand_categories = brands.select(
        "brand_code", F.col("category_code").alias("brand_category_code")
    )
    product_categories = products.select(
        "product_id",
        "brand_code",
        F.col("category_code").alias("product_category_code"),
    )
    mismatches = join_dimension(
        product_categories, brand_categories, ["brand_code"], "inner"
    ).filter(~F.col("product_category_code").eqNullSafe(F.col("brand_category_code")))
    output_cols = ["product_id", "brand_code"]
    for prefix in ("product", "brand"):
        code_col = f"{prefix}_category_code"
        name_col = f"{prefix}_category_name"
        category_lookup = categories.select("category_code", "category_name").toDF(
            code_col, name_col
        )
        mismatches = join_dimension(mismatches, category_lookup, [code_col])
        output_cols += [code_col, name_col]
    return mismatches.select(*output_cols)


def find_summary_drift(
    silver_lines: DataFrame, watermark_date: date, window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Find summary groups left stale or missing by late-arriving lines outside the refresh window.

    Assumes the summary was correct for lines that landed on or before ``watermark_date``.
    """
    is_late = F.col("is_late")
    amount = F.col("net_amount")
    is_after_watermark = (F.col(ARRIVAL)["landed_on"] > watermark_date).alias("is_late")
    groups = (
        ITEMS.to_gold(silver_lines, is_after_watermark)
        .groupBy(
            "date_id",
            "transaction_date",
            F.col("unit_price_currency").alias("currency"),
        )
        .agg(
            F.when(F.bool_and(is_late), "absent").otherwise("stale").alias("status"),
            F.count_if(is_late).alias("missed_lines"),
            F.sum(F.when(is_late, F.col("quantity"))).alias("missed_quantity"),
            F.sum(F.when(~is_late, amount)).alias("stored_amount"),
            F.sum(amount).alias("true_amount"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per day and currency.
    age_days = F.datediff(
        F.max("transaction_date").over(Window.partitionBy()), "transaction_date"
    )
    return (
        groups.withColumn("age", age_days)
        .filter(
            (F.col("missed_lines") > 0)
            & (F.col("age").isNull() | (F.col("age") > window_days))
        )
        .drop("transaction_date", "age")
    )
