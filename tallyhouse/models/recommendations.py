"""Recommend products using product families (clusters of co-purchased products).

A basket is the set of products a customer first bought on one day, and its leader is the product
with the most buyers. Each product joins the family of the leader it co-occurs with most
significantly. A customer's next purchase is modelled in two steps: choose a family, based on their
own purchases and global popularity, then a product, based on its share of that family's buyers.

Every purchase has equal weight regardless of basket or history size, and the result is the model's
exact top N. This needs neither all product pairs nor scoring against the full catalogue: within a
family, and outside a customer's families, products rank by popularity.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ranking import top_per_group, with_running_totals
from tallyhouse.sources.scratch import materialize

SUGGESTIONS = 10
# Linking to a leader requires a count this many standard errors above LIFT times the expected one.
STANDARD_ERRORS = 2.5
LIFT = 2
# Weight of the global popularity prior, as a pseudo-count of customer purchases.
PRIOR_PURCHASES = 100
# Chunk size for exploding long candidate lists across tasks. Does not affect results.
PIECE_PLACES = 1000


def suggest_products(
    lines: DataFrame, cutoff_date: date, count: int = SUGGESTIONS
) -> DataFrame:
    """Return the top ``count`` products that each customer had not bought before the cutoff.

    Only purchases before ``cutoff_date`` are used. ``score`` is the predicted probability that the
    customer buys the product next. Fewer are returned only if the catalogue has too few products.
    """
    history_df = materialize(
        lines.filter(F.col("transaction_date") < cutoff_date)
        .dropna(subset=["customer_id", "product_id"])
        .groupBy("customer_id", "product_id")
        .agg(F.min("transaction_date").alias("bought_on"))
    )
    purchase_count = history_df.count()
    products = materialize(
        history_df.groupBy("product_id").agg(F.count("*").alias("buyers"))
    )
    families_df = _families(history_df, products, purchase_count)
    customers_df = materialize(
        history_df.groupBy("customer_id").agg(F.count("*").alias("owned"))
    )

    # Global popularity is an extra ranking over all products, weighted only by the prior.
    global_key = F.lit("").alias("chart")
    family_key = F.concat(F.lit("family "), "family").alias("chart")
    members_df = families_df.join(products, "product_id").select(
        family_key, "product_id", "buyers"
    )
    rankings_df = _rank_products(
        members_df.unionByName(products.select(global_key, "*"))
    )
    preferences_df = (
        join_dimension(history_df, families_df, ["product_id"], "inner")
        .groupBy("customer_id", family_key)
        .agg(F.count("*").alias("owned"), F.count("*").alias("weight"))
        .unionByName(customers_df.select("*", global_key, F.lit(0).alias("weight")))
    )
    weight_per_buyer = F.col("weight") / F.col("chart_buyers") + PRIOR_PURCHASES / max(
        purchase_count, 1
    )
    candidates_df = join_dimension(
        _candidate_ranks(preferences_df, count),
        rankings_df,
        ["chart", "place"],
        "inner",
    ).select(
        "customer_id", "product_id", (F.col("buyers") * weight_per_buyer).alias("odds")
    )
    unpurchased_df = (
        candidates_df.unionByName(
            history_df.drop("bought_on"), allowMissingColumns=True
        )
        .groupBy("customer_id", "product_id")
        .agg(
            F.max("odds").alias("odds"),
            F.bool_or(F.col("odds").isNull()).alias("is_owned"),
        )
        .filter(~F.col("is_owned"))
    )
    sort_order = [F.desc("odds"), "product_id"]
    score = (F.col("odds") / (F.col("owned") + PRIOR_PURCHASES)).alias("score")
    return (
        top_per_group(
            unpurchased_df, ["customer_id"], sort_order, count, "suggestion_rank"
        )
        .join(customers_df, "customer_id")
        .select("customer_id", "suggestion_rank", "product_id", score)
    )


def _families(
    history_df: DataFrame, products: DataFrame, purchase_count: int
) -> DataFrame:
    """Assign a ``family`` to each product that has a significant co-purchase link."""
    basket_keys = ["customer_id", "bought_on"]
    purchases_df = join_dimension(history_df, products, ["product_id"], "inner")
    leader = F.min_by("product_id", F.struct(-F.col("buyers"), "product_id")).alias(
        "leader"
    )
    cooccurrences_df = materialize(
        join_dimension(
            purchases_df,
            materialize(purchases_df.groupBy(*basket_keys).agg(leader)),
            basket_keys,
            "inner",
        )
        .filter(F.col("product_id") != F.col("leader"))
        .groupBy("product_id", "buyers", "leader")
        .agg(F.count("*").alias("times"))
    )
    leader_totals_df = cooccurrences_df.groupBy("leader").agg(
        F.sum("times").alias("followers")
    )
    expected_count = F.col("buyers") / max(purchase_count, 1) * F.col("followers")
    # Variance-stabilising transform: twice the root of a Poisson count has a standard error of 1.
    z_score = 2 * (F.sqrt("times") - F.sqrt(LIFT * expected_count))
    significant_df = join_dimension(
        cooccurrences_df, leader_totals_df, ["leader"], "inner"
    ).filter(z_score > STANDARD_ERRORS)
    links_df = top_per_group(
        significant_df, ["product_id"], [z_score.desc(), "leader"], 1, "place"
    )
    edges_df = links_df.select("product_id", "leader").toDF("a", "b")
    return connected_components(edges_df).toDF("product_id", "family")


def _rank_products(df: DataFrame) -> DataFrame:
    """Add the popularity rank (``place``) and total buyers (``chart_buyers``) per ``chart``."""
    totals_df = df.groupBy("chart").agg(F.sum("buyers").alias("chart_buyers"))
    sort_order = [F.desc("buyers"), "product_id"]
    ranked_df = with_running_totals(df, ["chart"], sort_order, {"place": F.lit(1)})
    return materialize(join_dimension(ranked_df, totals_df, ["chart"], "inner"))


def _candidate_ranks(preferences_df: DataFrame, count: int) -> DataFrame:
    """Generate enough top ranks per customer and ranking to cover ``count`` unbought products."""
    max_rank = F.col("owned") + count
    start = F.col("start")
    chunk = F.sequence(start, F.least(start + PIECE_PLACES - 1, max_rank))
    return (
        preferences_df.withColumn(
            "start", F.explode(F.sequence(F.lit(1), max_rank, F.lit(PIECE_PLACES)))
        )
        .repartition("customer_id", "start")
        .withColumn("place", F.explode(chunk))
    )
