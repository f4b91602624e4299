"""Tests for models against reference implementations and holdout orders, using synthetic data."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pytest

from tallyhouse.layers.views import Views
from tallyhouse.models import recommendations
from tallyhouse.models.forecast import forecast_demand
from tallyhouse.models.return_risk import score_return_risk
from tallyhouse.models.segments import segment_customers
from tallyhouse.sources.scratch import materialize
from tests.support import assert_same_rows, make_df, collect_sorted

HOLDOUT_DATE = date(2025, 7, 1)
EARLY = HOLDOUT_DATE - timedelta(days=1)
LATE = HOLDOUT_DATE

VISIT_SCHEMA = "customer_id string, transaction_id long, transaction_date date"
PURCHASE_SCHEMA = "customer_id string, product_id string, transaction_date date"
CATALOGUE_SCHEMA = "product_id string, category_code string"


def test_segments_are_compact_and_match_nearest_centroid(spark):
    rng = random.Random(1)
    rows = [("guest", -order, LATE) for order in range(1, 900)]
    for customer in range(400):
        for order in range(rng.choice([1, 1, 2, 5, 20])):
            day = LATE - timedelta(days=rng.randrange(600))
            rows += [(f"c{customer}", 100 * customer + order, day)] * rng.randint(1, 4)
    edge_cases = [(None, 1, LATE), ("undated", 2, None)]
    segments_pdf = segment_customers(
        make_df(spark, rows + edge_cases, VISIT_SCHEMA)
    ).toPandas()

    assert dict(zip(segments_pdf.customer_id, segments_pdf.line_count)) == Counter(
        row[0] for row in rows
    )
    assert_tight_segments(segments_pdf)


def assert_tight_segments(segments_pdf):
    features = np.log1p(
        segments_pdf[["recency_days", "order_count", "line_count"]].to_numpy(float)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = segments_pdf.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_labels = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_labels == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.4 * (features**2).sum()


def test_one_segment_per_distinct_feature_vector_when_fewer_than_k(spark):
    rows = [("a", 1, LATE), ("b", 2, LATE), ("c", 3, EARLY)]
    segments_df = segment_customers(make_df(spark, rows, VISIT_SCHEMA))
    assert collect_sorted(segments_df) == [
        ("a", 0, 1, 1, 0),
        ("b", 0, 1, 1, 0),
        ("c", 1, 1, 1, 1),
    ]


@pytest.fixture(scope="module")
def risky_shop(spark):
    """Provide a scorer and the returned order IDs. Shoes and deep discounts raise return rates."""
    rng = random.Random(2)
    lines = [(-1, 1, None, "shoe", "web", "c1", 0.0)]
    returned_ids = []
    for order in range(6000):
        product = rng.choice(["shoe", "book", "book", "unlisted", None])
        discount = rng.choice([0.0, 10.0, 60.0, 400.0, None])
        customer = rng.choice(["guest", f"c{rng.randrange(500)}", None])
        day = LATE if order % 2 else EARLY
        lines.append(
            (order, 1, day, product, rng.choice(["web", None]), customer, discount)
        )
        if rng.random() < 0.03 + 0.3 * (product == "shoe") + 0.15 * (
            (discount or 0) > 50
        ):
            returned_ids.append(order)
    schema = (
        "transaction_id long, seq_no int, transaction_date date, product_id string,"
        " channel string, customer_id string, discount_percent double"
    )
    products_df = make_df(spark, [("shoe", "WEAR"), ("book", "BKS")], CATALOGUE_SCHEMA)

    def score(order_ids):
        returns_df = make_df(spark, zip(order_ids), "transaction_id long")
        scored_df = score_return_risk(
            make_df(spark, lines, schema), returns_df, products_df, HOLDOUT_DATE
        )
        return scored_df.toPandas().sort_values("transaction_id")

    return score, returned_ids


def assert_ranks_returns(scored_pdf, least_area: float):
    risk = scored_pdf.return_probability
    is_returned = scored_pdf.returned == 1
    mean_negatives_outranked = (
        risk.rank()[is_returned].mean() - (is_returned.sum() + 1) / 2
    )
    assert mean_negatives_outranked / (~is_returned).sum() > least_area
    assert abs(risk.mean() - is_returned.mean()) < 0.03


def test_return_risk_ranks_holdout_orders_without_label_leakage(risky_shop):
    score, returned_ids = risky_shop
    scored_pdf = score(returned_ids)
    assert list(scored_pdf.transaction_id) == list(range(1, 6000, 2))
    assert_ranks_returns(scored_pdf, least_area=0.7)

    masked_pdf = score([order for order in returned_ids if order % 2 == 0])
    np.testing.assert_allclose(
        masked_pdf.return_probability, scored_pdf.return_probability, atol=1e-6
    )


def test_return_risk_is_near_zero_without_returns(risky_shop):
    score, _ = risky_shop
    assert score([]).return_probability.between(0, 0.001).all()


def test_forecast_matches_least_squares_fit(spark):
    rng = random.Random(3)
    daily_units = {
        "UP": [
            rng.randrange(5) * (1 + day // 50 + day % 7) + (day == 363)
            for day in range(364)
        ],
        "DOWN": [max(0, 90 - day // 2) for day in range(364)],
    }
    rows = [
        (name, LATE + timedelta(days=day - 363), quantity)
        for name, history in daily_units.items()
        for day, quantity in enumerate(history)
    ]
    before_window = LATE - timedelta(days=364)
    next_day = LATE + timedelta(days=1)
    edge_cases = [
        ("UP", before_window, 99),
        ("UP", None, 9),
        ("UP", next_day, -5),
        ("other", next_day, 1),
    ]
    lines_df = make_df(
        spark,
        [(order, 1, *row) for order, row in enumerate(rows + edge_cases)],
        "transaction_id long, seq_no int, product_id string, transaction_date date, quantity int",
    )
    products_df = make_df(
        spark, [("UP", "UP"), ("DOWN", "DOWN"), ("other", None)], CATALOGUE_SCHEMA
    )

    days = np.arange(364 + 28)
    design_matrix = np.column_stack([np.eye(7)[days % 7], days])
    expected = []
    for name, history in daily_units.items():
        forecast = (
            design_matrix[364:]
            @ np.linalg.lstsq(design_matrix[:364], history, rcond=None)[0]
        )
        expected += [
            (name, LATE + timedelta(days=horizon), max(float(value), 0.0), sum(history))
            for horizon, value in enumerate(forecast, start=1)
        ]
    assert_same_rows(collect_sorted(forecast_demand(lines_df, products_df)), expected)


def collect_recommendations(spark, rows):
    result_df = recommendations.suggest_products(
        make_df(spark, rows, PURCHASE_SCHEMA), HOLDOUT_DATE
    )
    by_customer = defaultdict(list)
    for customer, rank, product, score in collect_sorted(result_df):
        assert rank == len(by_customer[customer]) + 1
        assert rank == 1 or score <= by_customer[customer][-1][1]
        by_customer[customer].append((product, score))
    return {
        customer: [product for product, _ in ranked]
        for customer, ranked in by_customer.items()
    }


def test_recommendations_beat_popularity_baseline_on_holdout(spark):
    rng = random.Random(4)
    purchases, next_purchase = {}, {}
    for customer in map(str, range(600)):
        preferred_products = [f"p{int(customer) % 12}-{n}" for n in range(25)]
        next_purchase[customer], *purchases[customer] = rng.sample(
            preferred_products, 6
        )
    rows = [
        (customer, product, EARLY)
        for customer in purchases
        for product in purchases[customer]
    ]
    rows += [(customer, product, LATE) for customer, product in next_purchase.items()]
    recommended = collect_recommendations(spark, rows)

    assert all(
        len(set(recommended[customer]) - set(purchases[customer])) == 10
        for customer in purchases
    )
    bestsellers = [
        product for product, _ in Counter(sum(purchases.values(), [])).most_common()
    ]
    baseline = {
        c: [product for product in bestsellers if product not in purchases[c]][:10]
        for c in purchases
    }

    def count_hits(top_k):
        return sum(next_purchase[customer] in top_k[customer] for customer in purchases)

    assert count_hits(recommended) > 3 * count_hits(baseline)


def test_recommends_remaining_products_when_most_are_already_purchased(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "PIECE_PLACES", 16)
    rows = [("guest", f"p{n}", EARLY) for n in range(200)] * 2
    rows += [("small", product, EARLY) for product in ("x", "y")]
    edge_cases = [
        (None, "z", EARLY),
        ("nothing", None, EARLY),
        ("new", "z", LATE),
        ("undated", "z", None),
    ]
    recommended = collect_recommendations(spark, rows + edge_cases)
    assert recommended.keys() == {"guest", "small"}
    assert recommended["guest"] == ["x", "y"]
    assert len(recommended["small"]) == 10


@pytest.mark.parametrize("piece_places", [2, 1000])
def test_recommendations_match_brute_force_top_k(spark, monkeypatch, piece_places):
    monkeypatch.setattr(recommendations, "PIECE_PLACES", piece_places)
    families = {f"p{n}": f"f{n % 3}" for n in range(60)}
    families_df = make_df(spark, families.items(), "product_id string, family string")
    monkeypatch.setattr(recommendations, "_families", lambda *_: families_df)
    rng = random.Random(5)
    catalogue = [f"p{n}" for n in range(80)]
    purchases = {
        str(n): rng.sample(catalogue, rng.choice([1, 3, 8, 75])) for n in range(40)
    }
    buyer_counts = Counter(sum(purchases.values(), []))

    def score(product: str, history: list[str]) -> float:
        related = [
            other for other in families if families[other] == families.get(product)
        ]
        affinity = (
            sum(other in related for other in history)
            / sum(map(buyer_counts.get, related))
            if related
            else 0
        )
        return buyer_counts[product] * (
            affinity + recommendations.PRIOR_PURCHASES / buyer_counts.total()
        )

    rows = [
        (customer, product, EARLY)
        for customer in purchases
        for product in purchases[customer]
    ]
    assert collect_recommendations(spark, rows) == {
        customer: sorted(
            buyer_counts.keys() - history, key=lambda p: (-score(p, history), p)
        )[:10]
        for customer, history in purchases.items()
    }


@pytest.fixture(scope="module")
def large_sample(spark, data_dir):
    """Return the views and materialized gold order lines of the largest sample dataset."""
    views = Views(spark, str(data_dir / "sf0.1"))
    return views, materialize(views.gold("order_items"))


def test_segments_are_compact_on_large_sample(large_sample):
    assert_tight_segments(segment_customers(large_sample[1]).toPandas())


def test_return_risk_ranks_two_half_year_holdouts_on_large_sample(large_sample):
    views, lines_df = large_sample
    other_inputs = views.gold("order_returns"), views.silver("products")
    history_df = lines_df.where(lines_df.transaction_date < HOLDOUT_DATE)
    for input_df, score_from in [
        (history_df, date(2025, 1, 1)),
        (lines_df, HOLDOUT_DATE),
    ]:
        assert_ranks_returns(
            score_return_risk(input_df, *other_inputs, score_from).toPandas(), 0.65
        )


def test_recommendations_beat_popularity_baseline_on_large_sample(large_sample):
    _, lines_df = large_sample
    purchases_df = lines_df.select(
        "customer_id", "product_id", lines_df.transaction_date < HOLDOUT_DATE
    ).dropna()
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(set)
    for customer, product, is_history in purchases_df.toPandas().itertuples(
        index=False
    ):
        (history if is_history else holdout)[customer].add(product)
    for row in (
        recommendations.suggest_products(lines_df, HOLDOUT_DATE).toArrow().to_pylist()
    ):
        recommended[row["customer_id"]].add(row["product_id"])

    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        c: set(islice((p for p in bestsellers if p not in history[c]), 10))
        for c in history
    }
    assert all(
        len(recommended[customer] - history[customer]) == 10 for customer in history
    )
    hits = [
        sum(bool(top_k[c] & holdout[c]) for c in history)
        for top_k in (recommended, baseline)
    ]
    assert hits[0] > 1.05 * hits[1]
