"""Tests for business rules, using synthetic rows with hand-calculated expected results."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tallyhouse import feeds
from tallyhouse.layers import dimensions
from tallyhouse.layers.facts import CORRECTED_ITEMS, ITEMS, RETURNS, SHIPMENTS
from tests.support import make_df, collect_sorted


def export(spark, feed, *rows):
    values = [[row.get(name) for name in feed.columns] for row in rows]
    return make_df(spark, values, ", ".join(f"{name} string" for name in feed.columns))


def gold(spark, fact, *rows):
    """Build a fact's gold DataFrame from rows given in arrival order."""
    values = [
        (arrival, *map(row.get, fact.feed.columns)) for arrival, row in enumerate(rows)
    ]
    feed_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in fact.feed.types.items()
    )
    return fact.to_gold(
        fact.to_silver(make_df(spark, values, f"arrival long, {feed_schema}"))
    )


def line(seq, **overrides):
    defaults = {
        "quantity": "1",
        "unit_price": "10",
        "discount_pct": "0",
        "tax_amount": 0.0,
    }
    return {"order_id": 1, "item_seq": seq} | defaults | overrides


def test_computes_line_amounts_from_cleaned_values(spark):
    lines_df = gold(
        spark,
        ITEMS,
        line(1, quantity="Two", unit_price="$350", discount_pct="7%", tax_amount=12.5),
        line(2, quantity="-1", discount_pct="15%"),
        line(3, unit_price="1,299.00"),
        line(None),
    )
    assert collect_sorted(
        lines_df.select("seq_no", "gross_amount", "discount_amount", "net_amount")
    ) == [
        (1, 700.0, 50, 662.5),
        (2, -10.0, -1, -9.0),
        (3, None, None, None),
    ]


def test_normalizes_channels_and_coupons(spark):
    lines_df = gold(
        spark,
        ITEMS,
        line(1, channel="web", coupon_code=" SAVE5 ", dt=date(2025, 1, 9)),
        line(2, channel="app", coupon_code=" "),
        line(3, channel="WEB"),
    )
    assert collect_sorted(
        lines_df.select("seq_no", "date_id", "channel", "coupon_code", "coupon_flag")
    ) == [
        (1, 20250109, "Website", "save5", 1),
        (2, None, "Mobile", "", 1),
        (3, None, "WEB", None, 0),
    ]


def test_resent_line_replaces_original_only_with_corrections_enabled(spark):
    rows = [line(1, quantity="1"), line(1, quantity="5"), line(1, quantity=None)]
    assert collect_sorted(gold(spark, ITEMS, *rows).select("quantity")) == [(1,)]
    assert collect_sorted(gold(spark, CORRECTED_ITEMS, *rows).select("quantity")) == [
        (None,)
    ]


def test_return_policy_window_includes_last_day(spark):
    times = [
        "2025-01-16 23:59:59",
        "2025-01-17T00:00:00",
        "2024-12-31 08:00:00",
        "soon",
    ]
    rows = [
        {"order_id": n, "order_dt": "2025-01-01", "return_ts": t}
        for n, t in enumerate(times)
    ]
    result_df = gold(spark, RETURNS, *rows).select(
        "return_days", "within_policy", "is_late_return"
    )
    assert collect_sorted(result_df) == [
        (-1, 1, 0),
        (15, 1, 0),
        (16, 0, 1),
        (None, 0, 0),
    ]


def test_resent_return_does_not_overwrite_later_correction(spark):
    returns_df = gold(
        spark,
        RETURNS,
        {"order_id": 1, "return_ts": "2025-01-09 10:00:00", "reason": "first"},
        {"order_id": 1, "return_ts": "2025-01-05 10:00:00", "reason": " corrected "},
        {"order_id": 1, "return_ts": "2025-01-09T10:00:00", "reason": "first again"},
    )
    assert collect_sorted(returns_df.select("return_date", "reason")) == [
        (datetime(2025, 1, 5, 10), "CORRECTED")
    ]


def test_derives_shipment_carrier_group_and_weekend_flag(spark):
    shipments_df = gold(
        spark,
        SHIPMENTS,
        {
            "order_id": 1,
            "shipment_id": 1,
            "order_dt": "2025-01-04",
            "carrier": " bluedart",
        },
        {
            "order_id": 2,
            "shipment_id": 1,
            "order_dt": "2025-01-06",
            "carrier": "Blue Dart",
        },
        {"order_id": 3, "shipment_id": 1, "order_dt": "2025-02-30"},
    )
    result_df = shipments_df.select(
        "transaction_id", "carrier_group", "order_day_name", "is_weekend"
    )
    assert collect_sorted(result_df) == [
        (1, "Domestic", "Sat", 1),
        (2, "International", "Mon", 0),
        (3, "International", None, 0),
    ]


def test_brand_join_does_not_drop_or_duplicate_products(spark):
    products_df = export(
        spark,
        feeds.PRODUCTS,
        {
            "product_id": "a",
            "brand_code": "b1",
            "material": "Coton",
            "weight_grams": "250g",
        },
        {
            "product_id": "b",
            "brand_code": "b2",
            "length_cm": "12,5",
            "rating_count": "-4",
        },
        {"product_id": None, "brand_code": "b1"},
    )
    brands_df = export(
        spark,
        feeds.BRANDS,
        {"brand_code": "B-1", "brand_name": " Ash ", "category_code": "TOYS"},
        {"brand_code": "B1!", "brand_name": "Birch", "category_code": "TOY"},
        {"brand_code": "B2", "brand_name": "Cedar", "category_code": "unknown"},
    )
    category_rows = [
        {"category_code": code, "category_name": "Toys"} for code in ("toy", "TOY")
    ]
    dimension_df = dimensions.dim_products(
        dimensions.clean_products(products_df),
        dimensions.clean_brands(brands_df),
        dimensions.clean_categories(export(spark, feeds.CATEGORIES, *category_rows)),
    )
    columns = [
        "brand_name",
        "category_name",
        "material",
        "weight_grams",
        "length_cm",
        "rating_count",
    ]
    assert collect_sorted(dimension_df.select(*columns)) == [
        ("Ash", "Toys", "Cotton", 250, None, 0),
        ("Not Available", "Not Available", None, None, 12.5, 4),
    ]


def test_region_lookup_uses_country_and_state(spark):
    regions = {
        ("Australia", "WA"): "West",
        ("United States", "WA"): "other",
        ("Canada", "IL"): "Other",
        ("United Arab Emirates", "DU"): "Dubai",
        ("United Arab Emirated", "DU"): "Dubai",
        ("India", "mh"): "other",
        (None, "MH"): "other",
    }
    rows = [{"customer_id": f"{c}/{s}", "country": c, "state": s} for c, s in regions]
    customers_df = dimensions.clean_customers(
        export(spark, feeds.CUSTOMERS, *rows, {"phone": "1"})
    )
    actual = dimensions.dim_customers(customers_df).collect()
    assert {(row.country, row.state): row.region for row in actual} == regions
    assert {row.phone for row in actual} == {"Not Available"}


def test_date_dimension_labels_quarters_and_weeks(spark):
    saturday = {
        "date": "2024-02-17",
        "year": "2024",
        "day_name": "sATURDAY",
        "week_of_year": "-7",
    }
    calendar_df = export(
        spark, feeds.CALENDAR, saturday, saturday, {"date": "2024-02-30"}
    )
    dates_df = dimensions.dim_date(dimensions.clean_calendar(calendar_df))
    assert collect_sorted(dates_df) == [
        (20240217, date(2024, 2, 17), 2024, "February", "Saturday", 1, "", "W7-2024")
    ]


def test_adds_inferred_members_for_unmatched_fact_keys(spark):
    dimension_df = make_df(spark, [("a", "known")], "id string, name string")
    facts_df = spark.range(1).select(
        F.explode(F.lit(["a", "b", "b", None])).alias("id")
    )
    assert collect_sorted(
        dimensions.with_inferred_members(dimension_df, facts_df, "id")
    ) == [
        ("(unknown)", None, True),
        ("a", "known", False),
        ("b", None, True),
    ]
