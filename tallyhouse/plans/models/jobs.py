"""Models trained on the archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.layers.views import Views
from tallyhouse.models.forecast import forecast_demand
from tallyhouse.models.recommendations import suggest_products
from tallyhouse.models.return_risk import score_return_risk
from tallyhouse.models.segments import segment_customers

# Orders on or after this date are held out for model evaluation.
HOLDOUT_START_DATE = date(2025, 7, 1)


def customer_segments(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Cluster customers into five segments by purchasing behaviour."""
    return segment_customers(Views(spark, archive_dir).gold("order_items"))


def return_risk_model(
    spark: SparkSession, archive_dir: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train a return-risk model on orders before ``holdout_start`` and score the later orders."""
    views = Views(spark, archive_dir)
    return score_return_risk(
        views.gold("order_items"),
        views.gold("order_returns"),
        views.silver("products"),
        holdout_start,
    )


def category_demand_forecast(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Forecast daily units per category for the next four weeks from trend and weekday."""
    views = Views(spark, archive_dir)
    return forecast_demand(views.gold("order_items"), views.silver("products"))


def product_recommendations(
    spark: SparkSession, archive_dir: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Recommend ten products per customer based on purchases before ``holdout_start``."""
    return suggest_products(
        Views(spark, archive_dir).gold("order_items"), holdout_start
    )
