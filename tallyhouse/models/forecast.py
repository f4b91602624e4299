"""Forecast daily units per category using a linear trend and day-of-week seasonality.

The history spans whole weeks, so every weekday is observed at the same week numbers. Least squares
then has a closed form in a few sums per category, and days without sales need no zero-filling.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.layers.facts import LINE_KEY
from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.scratch import materialize

HISTORY_WEEKS = 52
HORIZON_DAYS = 28
MIN_FORECAST = 0.000001


def forecast_demand(
    lines: DataFrame,
    products: DataFrame,
    weeks: int = HISTORY_WEEKS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast daily units per category after the latest sale, fitted on ``weeks`` of history."""
    if weeks < 2:
        raise ValueError("a trend needs at least two weeks of history")
    sales_df = lines.filter(
        F.col("transaction_date").isNotNull() & (F.col("quantity") > 0)
    )
    categories_df = products.select("product_id", "category_code").dropna()
    daily_df = materialize(
        join_dimension(
            sales_df, categories_df, ["product_id"], "inner", row_key=LINE_KEY
        )
        .groupBy("category_code", "transaction_date")
        .agg(F.sum("quantity").alias("units"))
    )
    (latest_date,) = daily_df.agg(F.max("transaction_date")).first()

    # Days are indexed from the start of the history; the week index is centred on its midpoint.
    last_day = 7 * weeks - 1
    day, units = F.col("day"), F.col("units")
    week = F.floor(day / 7) - (weeks - 1) / 2
    week_sum_of_squares = 7 * weeks * (weeks**2 - 1) / 12
    levels = [
        F.sum(F.when(day % 7 == weekday, units).otherwise(0)) / weeks
        for weekday in range(7)
    ]
    coefficients_df = (
        daily_df.withColumn(
            "day", last_day - F.datediff(F.lit(latest_date), "transaction_date")
        )
        .filter(day >= 0)
        .groupBy("category_code")
        .agg(
            F.array(*levels).alias("levels"),
            (F.sum(week * units) / week_sum_of_squares).alias("weekly_growth"),
            F.sum(units).alias("history_units"),
        )
    )
    future_days = F.sequence(F.lit(last_day + 1), F.lit(last_day + horizon_days))
    prediction = F.col("levels")[day % 7] + F.col("weekly_growth") * week
    return coefficients_df.withColumn("day", F.explode(future_days)).select(
        "category_code",
        F.date_add(F.lit(latest_date), day - last_day).alias("forecast_date"),
        F.when(prediction < MIN_FORECAST, 0.0)
        .otherwise(prediction)
        .alias("forecast_units"),
        "history_units",
    )
