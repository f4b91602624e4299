"""Customer reports. Map-side aggregation keeps a shared guest account from skewing shuffles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import flag
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.frames import append_null_row
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ranking import with_running_totals
from tallyhouse.reports.sales import currency, order_count
from tallyhouse.sources.scratch import materialize

NUM_SCORE_LEVELS = 5


def repeat_rate(lines: DataFrame) -> DataFrame:
    """Compute the share of buying customers with more than one order, overall and per year."""
    purchases = lines.select("customer_id", "transaction_id", "transaction_date")
    periods = F.array(F.lit("all"), F.year("transaction_date").cast("string"))
    # Comparing the min and max id detects multiple orders without a distinct count.
    is_repeat_customer = F.min("transaction_id") != F.max("transaction_id")
    return (
        append_null_row(purchases.dropna(subset=["customer_id"]))
        .withColumn("period", F.explode(periods))
        .dropna(subset=["period"])
        .groupBy("period", "customer_id")
        .agg(is_repeat_customer.alias("came_back"))
        .groupBy("period")
        .agg(
            F.count("customer_id").alias("customer_count"),
            F.count_if("came_back").alias("repeat_customers"),
        )
        .withColumn("repeat_rate", F.try_divide("repeat_customers", "customer_count"))
    )


def by_region(customers: DataFrame, lines: DataFrame) -> DataFrame:
    """Rank sales regions by customer count, and count the buying customers in each."""
    buyers = (
        lines.select("customer_id").distinct().withColumn("has_bought", F.lit(True))
    )
    regions = (
        customers.join(buyers, "customer_id", "left")
        .groupBy("region")
        .agg(
            F.count("*").alias("customer_count"),
            F.count("has_bought").alias("buying_customers"),
        )
    )
    # An unpartitioned window is safe here: the set of regions is small and fixed.
    rank_window = Window.orderBy(F.desc("customer_count"), "region")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return regions.select(
        "region",
        F.row_number().over(rank_window).alias("region_rank"),
        "customer_count",
        "buying_customers",
        (F.col("customer_count") / F.sum("customer_count").over(total_window)).alias(
            "customer_share"
        ),
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first purchase month."""
    activity = lines.select(
        "customer_id", F.trunc("transaction_date", "month").alias("month")
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # Every member is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        activity.dropna()
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_customers"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def rfm_scores(lines: DataFrame) -> DataFrame:
    """Score each customer and currency from 1 to 5 on recency, frequency and monetary value.

    A score is the value's quintile within its currency, based on the number of strictly worse
    rows. To avoid sorting customers, the four thresholds for each score are computed from a
    histogram, and each row is compared against them.
    """
    valid_lines = lines.dropna(
        subset=["customer_id", "transaction_date", "unit_price_currency"]
    )
    customer_totals = materialize(
        valid_lines.filter(F.col("net_amount").isNotNull())
        .groupBy("customer_id", currency())
        .agg(
            F.max("transaction_date").alias("last_order"),
            order_count(),
            F.round(F.sum("net_amount"), 2).alias("net_spend"),
        )
    )
    (latest_order_date,) = customer_totals.agg(F.max("last_order")).first()
    recency = F.datediff(F.lit(latest_order_date), "last_order").alias("recency_days")
    rfm_df = customer_totals.select(
        "customer_id", "currency", recency, "order_count", "net_spend"
    )
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "monetary_score": F.col("net_spend"),
    }

    def compute_score(name: str) -> Column:
        thresholds_met = [
            flag(metrics[name] >= F.col(f"{name}_steps")[i])
            for i in range(NUM_SCORE_LEVELS - 1)
        ]
        return sum(thresholds_met, F.lit(1)).alias(name)

    thresholds = materialize(_score_thresholds(rfm_df, metrics))
    return join_dimension(rfm_df, thresholds, ["currency"]).select(
        *rfm_df.columns, *map(compute_score, metrics)
    )


def _score_thresholds(rfm_df: DataFrame, metrics: dict[str, Column]) -> DataFrame:
    """Return each metric's minimum value for scores 2 to 5 per currency; null if none qualifies."""
    histogram = materialize(
        rfm_df.select(
            "currency",
            *[metric.cast("double").alias(n) for n, metric in metrics.items()],
        )
        .unpivot("currency", list(metrics), "score", "merit")
        .groupBy("currency", "score", "merit")
        .count()
    )
    group_cols = ["currency", "score"]
    group_sizes = histogram.groupBy(*group_cols).agg(F.sum("count").alias("size"))
    cumulative = with_running_totals(
        histogram, group_cols, ["merit"], {"up_to": F.col("count")}
    )
    count_below = F.col("up_to") - F.col("count")

    def compute_thresholds(name: str) -> Column:
        metric = F.when(F.col("score") == name, F.col("merit"))
        candidates = [
            F.when(NUM_SCORE_LEVELS * count_below >= i * F.col("size"), metric)
            for i in range(1, NUM_SCORE_LEVELS)
        ]
        return F.array(*map(F.min, candidates)).alias(f"{name}_steps")

    return (
        cumulative.join(group_sizes, group_cols)
        .groupBy("currency")
        .agg(*map(compute_thresholds, metrics))
    )


def identity_groups(raw_customers: DataFrame) -> DataFrame:
    """Group accounts linked by shared phone numbers, directly or transitively."""
    accounts = raw_customers.dropna(subset=["customer_id"])
    phone_numbers = materialize(
        accounts.select(
            "customer_id", F.regexp_replace("phone", "[^0-9]", "").alias("number")
        )
        .filter(F.col("number").rlike("[1-9]"))
        .distinct()
    )
    # Linking to one account per number gives the same components as linking every pair.
    representatives = materialize(
        phone_numbers.groupBy("number")
        .agg(F.min("customer_id").alias("holder"), F.max("customer_id").alias("other"))
        .filter(F.col("holder") != F.col("other"))
        .drop("other")
    )
    edges = join_dimension(phone_numbers, representatives, ["number"], "inner").select(
        "customer_id", "holder"
    )
    members = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "customer_id"
    )
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        accounts.select("customer_id")
        .distinct()
        .join(join_dimension(members, groups, ["component"]), "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
