"""Test every report on a small synthetic shop dataset against hand-calculated results.

Order 1 (Ann, January): 2 kites at 100, 10% off, tax 5 = 185; 1 book at 50 = 50. Returned on time.
Order 2 (Ann, March): 1 kite at 100 = 100. Returned late.
Order 3 (Bo, January): 3 books at 10 USD, 15% off (discount rounded up to 5) = 25. Not shipped.
Order 4 (null customer, January a year later): 1 product missing from the catalog, net 65.
"""

from datetime import date

import pytest

from tallyhouse.layers import dimensions
from tallyhouse.layers.facts import ITEMS
from tallyhouse.layers.summary import summarise
from tallyhouse.layers.views import Views
from tallyhouse.plans.quality import jobs as quality
from tallyhouse.plans.reports import jobs as reports
from tallyhouse.reports import products, sales
from tallyhouse.session import run_concurrently
from tests.archives import TABLE_TYPES, write_archive
from tests.support import assert_same_rows, make_df, collect_sorted

JAN = date(2024, 1, 1)
MAR = date(2024, 3, 1)
NEXT_JAN = date(2025, 1, 1)
SATURDAY = date(2024, 1, 6)
MONDAY = date(2024, 3, 4)
LAST_DAY = date(2025, 1, 6)
NOT_AVAILABLE = "Not Available"

SHOP_TABLES = {
    "raw_categories": [("toy", "Toys"), ("bks", "Books")],
    "raw_brands": [("A", "Ash", "TOYS"), ("B", "Birch", "BOOKS")],
    "raw_products": [
        ("kite", None, "toy", "a"),
        ("book", None, "bks", "b"),
        ("atlas", None, "bks", "a", *[None] * 7, "-2"),
    ],
    "raw_customers": [
        ("ann", "1-1", "IN", "India", "MH"),
        ("bo", "(11)", "US", "United States", "TX"),
        ("cy", "000", "IN", "India", "GJ"),
    ],
    "raw_calendar": [
        (str(SATURDAY), "2024", "saturday", "1", "1"),
        (str(MONDAY), "2024", "Monday", "1", "10"),
    ],
    "raw_order_items": [
        (
            1,
            SATURDAY,
            1,
            1,
            SATURDAY,
            None,
            "ann",
            "kite",
            "Two",
            "100",
            "INR",
            "10%",
            5.0,
            "web",
        )
        + ("SAVE",),
        (
            2,
            LAST_DAY,
            1,
            2,
            SATURDAY,
            None,
            "ann",
            "book",
            "1",
            "50",
            "INR",
            "0%",
            0.0,
            "web",
        ),
        (
            3,
            MONDAY,
            2,
            1,
            MONDAY,
            None,
            "ann",
            "kite",
            "1",
            "100",
            "INR",
            "0%",
            0.0,
            "app",
        ),
        (
            4,
            SATURDAY,
            3,
            1,
            SATURDAY,
            None,
            "bo",
            "book",
            "3",
            "$10",
            "USD",
            "15%",
            0.0,
            "app",
        ),
        (
            5,
            LAST_DAY,
            4,
            1,
            LAST_DAY,
            None,
            None,
            "ghost",
            "1",
            "70",
            "INR",
            "0%",
            -5.0,
            "web",
        ),
    ],
    "raw_order_returns": [
        (1, LAST_DAY, 1, str(SATURDAY), "2024-01-21 10:00:00", "broken"),
        (2, LAST_DAY, 2, str(MONDAY), "2024-03-24 10:00:00", " Broken"),
    ],
    "raw_order_shipments": [
        (1, LAST_DAY, 70, 1, str(SATURDAY), "bluedart"),
        (2, LAST_DAY, 71, 1, str(SATURDAY), "BlueDart"),
        (3, LAST_DAY, 72, 2, str(SATURDAY), "Zephyr"),
        (4, LAST_DAY, 73, 9, str(MONDAY), "Zephyr"),
    ],
}

# Quarter, week and weekend flag; customer, country and region; product, brand and category.
WEEK_1 = (20240106, "Q1-2024", "W1-2024", 1)
WEEK_10 = (20240304, "Q1-2024", "W10-2024", 0)
ANN = ("ann", "India", "West")
BO = ("bo", "United States", "South")
KITE = ("kite", "Ash", "Toys")
BOOK = ("book", "Birch", "Books")

EXPECTED = {
    reports.star_order_items: [
        (1, 1, *WEEK_1, *ANN, *KITE, "Website", "INR", 2, 185.0),
        (1, 2, *WEEK_1, *ANN, *BOOK, "Website", "INR", 1, 50.0),
        (2, 1, *WEEK_10, *ANN, *KITE, "Mobile", "INR", 1, 100.0),
        (3, 1, *WEEK_1, *BO, *BOOK, "Mobile", "USD", 3, 25.0),
        (4, 1, 20250106, *[None] * 6, "ghost", None, None, "Website", "INR", 1, 65.0),
    ],
    reports.kpi_totals: [
        ("all", None, 5, 4, 2, 8, None, None),
        ("currency", "INR", 4, 3, 1, 5, 400.0, 400 / 3),
        ("currency", "USD", 1, 1, 1, 3, 25.0, 25.0),
    ],
    reports.channel_split: [
        ("INR", "Website", 2, 4, 300.0, 0.75),
        ("INR", "Mobile", 1, 1, 100.0, 0.25),
        ("USD", "Mobile", 1, 3, 25.0, 1.0),
    ],
    reports.coupon_performance: [
        ("INR", "save", 1, 1, 200.0, 20, 185.0, 0.1, 185.0),
        ("INR", None, 3, 1, 220.0, 0, 215.0, 0.0, 215 / 3),
        ("USD", None, 1, 1, 30.0, 5, 25.0, 1 / 6, 25.0),
    ],
    reports.monthly_sales_trend: [
        ("INR", JAN, 235.0, None, None, 235.0),
        ("INR", MAR, 100.0, None, None, 335.0),
        ("INR", NEXT_JAN, 65.0, None, 235.0, 65.0),
        ("USD", JAN, 25.0, None, None, 25.0),
    ],
    reports.sales_after_returns: [
        ("INR", JAN, 235.0, 235.0, 0.0, 0.0),
        ("INR", MAR, 100.0, 0.0, 100.0, 0.0),
        ("INR", NEXT_JAN, 65.0, 0.0, 0.0, 65.0),
        ("USD", JAN, 25.0, 0.0, 0.0, 25.0),
    ],
    reports.latest_summary_days: [
        (1, 20250106, "INR", 1, 70.0, 0, -5.0, 65.0),
        (2, 20240304, "INR", 1, 100.0, 0, 0.0, 100.0),
        (3, 20240106, "INR", 3, 250.0, 20, 5.0, 235.0),
        (3, 20240106, "USD", 3, 30.0, 5, 0.0, 25.0),
    ],
    reports.top_brands: [
        ("INR", 1, "Ash", 285.0, 3),
        ("INR", 2, "Birch", 50.0, 1),
        ("USD", 1, "Birch", 25.0, 3),
    ],
    reports.top_products_per_category: [
        ("Q1-2024", "Toys", 1, "kite", 3, 2),
        ("Q1-2024", "Books", 1, "book", 4, 2),
    ],
    reports.product_abc_classes: [
        ("book", 4, 1, 4, "A"),
        ("kite", 3, 2, 7, "A"),
        ("atlas", 0, 3, 7, "unsold"),
    ],
    reports.repeat_customer_rate: [("all", 2, 1, 0.5), ("2024", 2, 1, 0.5)],
    reports.customers_by_region: [("West", 1, 2, 1, 2 / 3), ("South", 2, 1, 1, 1 / 3)],
    reports.customer_cohort_retention: [(JAN, 0, 2, 2, 1.0), (JAN, 2, 2, 1, 0.5)],
    reports.customer_rfm_scores: [
        ("ann", "INR", 0, 2, 335.0, 1, 1, 1),
        ("bo", "USD", 58, 1, 25.0, 1, 1, 1),
    ],
    reports.customer_identity_groups: [
        ("ann", "ann", 2),
        ("bo", "ann", 2),
        ("cy", "cy", 1),
    ],
    reports.daily_fact_overview: [
        (20240106, 1, 3, 2, 6, 3, 2, 1, 0),
        (20240304, 0, 1, 1, 1, 1, 0, 1, 1),
    ],
    reports.order_fulfilment: [
        (1, SATURDAY, 2, 3, "INR", 235.0, 2, 1, 15, "returned"),
        (2, MONDAY, 1, 1, "INR", 100.0, 1, 1, 20, "returned"),
        (3, SATURDAY, 1, 3, "USD", 25.0, 0, 0, None, "open"),
        (4, LAST_DAY, 1, 1, "INR", 65.0, 0, 0, None, "open"),
        (9, None, 0, None, None, None, 1, 1, None, "unknown_order"),
    ],
    reports.return_rate_by_brand: [
        ("Toys", "Ash", 2, 2, 1, 1.0),
        ("Books", "Birch", 2, 1, 0, 0.5),
        (NOT_AVAILABLE, NOT_AVAILABLE, 1, 0, 0, 0.0),
    ],
    reports.return_policy_by_reason: [("BROKEN", 2, 1, 1, 0, 17.5, 17.5)],
    reports.carrier_mix_by_region: [
        ("India", "West", "BLUEDART", "Domestic", 2, 2, 1, 1, 2 / 3),
        ("India", "West", "ZEPHYR", "International", 1, 1, 1, 1, 1 / 3),
        (None, None, "ZEPHYR", "International", 1, 0, 1, 0, 1.0),
    ],
    quality.range_violations: [
        ("negative_rating", "atlas", -2.0),
        ("negative_tax", "4|1", -5.0),
    ],
    quality.orphan_key_report: [
        ("items_customer", None, 1),
        ("items_product", "ghost", 1),
        ("items_date", "20250106", 1),
        ("shipments_order", "9", 1),
    ],
    quality.order_date_conflicts: [("order_shipments", 2, SATURDAY, MONDAY, MONDAY, 1)],
    quality.brand_category_mismatch: [("atlas", "A", "BKS", "Books", "TOY", "Toys")],
    quality.summary_drift_audit: [(20240106, "INR", "stale", 1, 1, 185.0, 235.0)],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    tables = {
        name: [dict(zip(TABLE_TYPES[name], row)) for row in SHOP_TABLES[name]]
        for name in SHOP_TABLES
    }
    return write_archive(tmp_path_factory.mktemp("shop"), tables)


@pytest.fixture(scope="module")
def results(spark, shop):
    return dict(
        zip(
            EXPECTED,
            run_concurrently(
                spark, lambda job: collect_sorted(job(spark, shop)), EXPECTED
            ),
        )
    )


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_hand_calculated_results(results, job):
    assert_same_rows(results[job], EXPECTED[job])


def test_sales_cube_counts_distinct_orders_across_categories(spark, shop):
    totals_filter = "currency = 'INR' AND rolled_up IN (13, 15)"
    columns = (
        "rolled_up",
        "category_name",
        "line_count",
        "order_count",
        "customer_count",
        "net_sales",
    )
    assert collect_sorted(
        reports.sales_cube(spark, shop).filter(totals_filter).select(*columns)
    ) == [
        (13, "Books", 1, 1, 1, 50.0),
        (13, "Toys", 2, 2, 1, 285.0),
        (13, None, 1, 1, 0, 65.0),
        (15, None, 4, 3, 1, 400.0),
    ]


def test_bought_together_finds_products_in_same_order(spark, shop):
    pairs_df = products.bought_together(
        Views(spark, shop).gold("order_items"), min_orders=1
    )
    assert collect_sorted(pairs_df) == [("book", "kite", 1, 2, 2, 1.0)]


def test_inferred_members_preserve_all_sales_in_customer_join(spark, shop):
    views = Views(spark, shop)
    lines_df = views.gold("order_items")
    known_customers_df = views.gold("dim_customers").filter("customer_id != 'bo'")
    all_customers_df = dimensions.with_inferred_members(
        known_customers_df, lines_df, "customer_id"
    )
    joined_df = dimensions.fill_missing_key(lines_df, "customer_id").join(
        all_customers_df, "customer_id"
    )
    totals_df = joined_df.groupBy("customer_id", "is_inferred").sum("net_amount")
    assert collect_sorted(totals_df) == [
        ("(unknown)", True, 65.0),
        ("ann", False, 335.0),
        ("bo", True, 25.0),
    ]


def test_extreme_prices_do_not_raise_overflow_errors(spark, shop):
    prices = [(1e20, "A"), (4.0, "A"), (1e19, "B"), (1e19, "B")]
    prices = make_df(spark, prices, "unit_price double, unit_price_currency string")
    lines_df = prices.selectExpr(
        "*", "1 AS quantity", "50D AS discount_pct", "0D AS tax_amount"
    )
    gold_df = ITEMS.to_gold(
        Views(spark, shop).silver("order_items").limit(0).unionByName(lines_df, True)
    )
    expected = [("A", 2, 5e19), ("B", None, 1e19)]
    summary_df = summarise(gold_df).select(
        "currency", "total_discount_amount", "total_amount"
    )
    coupons_df = sales.by_coupon(gold_df).select(
        "currency", "discount_total", "net_sales"
    )
    assert collect_sorted(summary_df) == collect_sorted(coupons_df) == expected
