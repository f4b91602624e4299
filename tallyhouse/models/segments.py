"""Segment customers with k-means on recency, order count and line count.

Many customers share the same feature values, so the model is trained on distinct points weighted
by customer count. This gives the same centroids at a fraction of the cost.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.reports.sales import order_count
from tallyhouse.sources.scratch import materialize

FEATURE_COLUMNS = ["recency_days", "order_count", "line_count"]
SEGMENTS = 5
MAX_STARTS = 20


def segment_customers(lines: DataFrame, segments: int = SEGMENTS) -> DataFrame:
    """Return the features and zero-based segment ID of each customer with a purchase."""
    buyers_df = materialize(
        lines.dropna(subset=["customer_id", "transaction_date"])
        .groupBy("customer_id")
        .agg(
            F.max("transaction_date").alias("last_order"),
            order_count(),
            F.count("*").alias("line_count"),
        )
    )
    (latest_date,) = buyers_df.agg(F.max("last_order")).first()
    recency = F.datediff(F.lit(latest_date), "last_order").alias("recency_days")
    customers_df = buyers_df.select("customer_id", recency, "order_count", "line_count")

    points_df = materialize(customers_df.groupBy(*FEATURE_COLUMNS).count())
    if points_df.count() <= segments:
        assignments_df = points_df.select(
            *FEATURE_COLUMNS, F.row_number().over(Window.orderBy(*FEATURE_COLUMNS)) - 1
        )
        labelled_df = customers_df.join(
            F.broadcast(assignments_df.toDF(*FEATURE_COLUMNS, "segment")),
            FEATURE_COLUMNS,
        )
    else:
        features = _standardise_features(customers_df)
        model = _fit_kmeans(points_df.withColumn("features", features), segments)
        labelled_df = model.transform(customers_df.withColumn("features", features))
    return labelled_df.select(*customers_df.columns, "segment")


def _standardise_features(customers_df: DataFrame) -> Column:
    log_features = [F.log1p(name) for name in FEATURE_COLUMNS]
    means, stddevs = customers_df.agg(
        F.array(*map(F.avg, log_features)), F.array(*map(F.stddev_pop, log_features))
    ).first()
    scaled = [
        (feature - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for feature, mean, stddev in zip(log_features, means, stddevs, strict=True)
    ]
    return array_to_vector(F.array(*scaled))


def _fit_kmeans(points_df: DataFrame, segments: int):
    """Fit k-means, retrying with a new seed if any cluster is empty."""
    for seed in range(MAX_STARTS):
        model = KMeans(
            k=segments,
            seed=seed,
            weightCol="count",
            predictionCol="segment",
            maxIter=100,
            tol=0.01,
        ).fit(points_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == segments:
            return model
    raise RuntimeError(f"no start of k-means used all {segments} segments")
