"""Predict an order's return probability from features available at order time.

A logistic regression uses the order's size, discount, categories and channels. The categorical
values are hashed into a fixed number of features, so the model needs no vocabulary and unseen
values need no special handling.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.layers.facts import LINE_KEY
from tallyhouse.operators.joins import join_dimension
from tallyhouse.sources.scratch import materialize

HASHED_FEATURES = 4096


def score_return_risk(
    lines_df: DataFrame,
    returns_df: DataFrame,
    products_df: DataFrame,
    cutoff_date: date,
) -> DataFrame:
    """Train on orders dated before ``cutoff_date`` and score those on or after it."""
    orders_df = materialize(_build_order_features(lines_df, returns_df, products_df))
    train_df = orders_df.filter(F.col("order_date") < cutoff_date)
    scoring_df = orders_df.filter(F.col("order_date") >= cutoff_date)
    train_count, returned_count = train_df.agg(
        F.count("*"), F.count_if(F.col("returned") == 1)
    ).first()
    if 0 < returned_count < train_count:
        scoring_df = _build_pipeline(train_count).fit(train_df).transform(scoring_df)
        risk = vector_to_array("probability")[1]
    else:
        # Training needs both classes, so fall back to the Laplace-smoothed return rate.
        risk = F.lit((returned_count + 1) / (train_count + 2))
    output_columns = ["transaction_id", "order_date", "returned"]
    return scoring_df.select(*output_columns, risk.alias("return_probability"))


def _build_order_features(
    lines_df: DataFrame, returns_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Return one row per dated order, with its features and ``returned`` label."""
    categories_df = products_df.select("product_id", "category_code")
    labels_df = returns_df.select("transaction_id", F.lit(1).alias("returned"))
    discount = F.least(F.greatest("discount_percent", F.lit(0)), F.lit(100)) / 100
    return (
        join_dimension(lines_df, categories_df, ["product_id"], row_key=LINE_KEY)
        .groupBy("transaction_id")
        .agg(
            F.min("transaction_date").alias("order_date"),
            F.log(F.count("*")).alias("size"),
            F.avg(discount).alias("discount"),
            F.concat(
                _collect_hashed_values("category_code"),
                _collect_hashed_values("channel"),
            ).alias("traits"),
        )
        .dropna(subset=["order_date"])
        .join(labels_df, "transaction_id", "left")
        .fillna({"returned": 0})
    )


def _collect_hashed_values(column: str) -> Column:
    """Collect distinct hash buckets. Hashing first bounds the set size, even for huge orders."""
    return F.collect_set(F.pmod(F.hash(F.lit(column), column), F.lit(HASHED_FEATURES)))


def _build_pipeline(train_count: int) -> Pipeline:
    # This L2 penalty equals a standard normal prior on each weight, which shrinks rare features.
    regression = LogisticRegression(
        labelCol="returned",
        regParam=1 / train_count,
        standardization=False,
        tol=1e-4,
        maxIter=50,
    )
    return Pipeline(
        stages=[
            HashingTF(
                inputCol="traits", outputCol="present", numFeatures=HASHED_FEATURES
            ),
            VectorAssembler(
                inputCols=["size", "discount", "present"], outputCol="features"
            ),
            regression,
        ]
    )
