"""Tests that approximate aggregates stay within their stated error bounds."""

import random
from collections import defaultdict
from datetime import date, timedelta
from typing import NamedTuple

import pytest

from tallyhouse.reports import estimates
from tests.support import make_df

START = date(2025, 1, 1)


class Line(NamedTuple):
    order: int
    day: date | None
    customer: str | None
    channel: str | None
    currency: str | None
    amount: float | None


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    lines = [
        Line(-1, None, "c1", "web", "EUR", None),
        Line(-2, START, None, "kiosk", "GBP", 1.0),
    ]
    for order in range(20_000):
        day = START + timedelta(days=rng.randrange(80))
        customer = rng.choice(["guest", f"c{rng.randrange(15_000)}", f"c{order}", None])
        channel_and_currency = rng.choice(["web", "app", None]), rng.choice(
            ["INR", "INR", None]
        )
        amounts = [float(rng.randrange(-50, 9000)) for _ in range(rng.randint(1, 3))]
        lines += [
            Line(order, day, customer, *channel_and_currency, amount)
            for amount in amounts
        ]
    return lines


@pytest.fixture(scope="module")
def lines(spark, rows):
    schema = (
        "transaction_id long, transaction_date date, customer_id string, channel string,"
        " unit_price_currency string, net_amount double"
    )
    return make_df(spark, rows, schema)


def approx_distinct_count(values):
    return pytest.approx(len(set(values) - {None}), rel=0.05, abs=2)


def test_monthly_reach(lines, rows):
    groups = defaultdict(list)
    for row in filter(lambda row: row.day, rows):
        month = row.day.replace(day=1)
        groups["month_channel", month, row.channel].append(row)
        groups["month", month, None].append(row)
        groups["all", None, None].append(row)
    assert {
        actual[:3]: actual[3:] for actual in estimates.monthly_reach(lines).collect()
    } == {
        key: (
            len(group),
            approx_distinct_count(row.customer for row in group),
            approx_distinct_count(row.order for row in group),
        )
        for key, group in groups.items()
    }


def test_rolling_active_customers(spark, lines, rows):
    days = [START + timedelta(days=offset) for offset in (-1, 0, 29, 30, 79, 108, 109)]
    expected = {}
    for day in days:
        buyers = [
            r.customer
            for r in rows
            if r.customer and r.day and 0 <= (day - r.day).days < 30
        ]
        expected[day] = (len(buyers), approx_distinct_count(buyers) if buyers else 0)
    result_df = estimates.rolling_active_customers(
        lines, make_df(spark, zip(days), "date date")
    )
    assert {row[0]: row[1:] for row in result_df.collect()} == expected


def test_order_value_quantiles(lines, rows):
    order_totals = defaultdict(lambda: defaultdict(float))
    for row in filter(lambda row: row.amount is not None, rows):
        order_totals[row.currency, row.channel][row.order] += row.amount
    actual = {row[:2]: row for row in estimates.order_value_quantiles(lines).collect()}
    assert actual.keys() == order_totals.keys()
    for key, row in actual.items():
        values = sorted(order_totals[key].values())
        assert row.order_count == len(values)
        for name, quantile in estimates.QUANTILES.items():
            ranks = [
                rank for rank, value in enumerate(values, start=1) if value == row[name]
            ]
            assert (
                min(abs(rank - quantile * len(values)) for rank in ranks)
                <= 0.002 * len(values) + 1
            )
