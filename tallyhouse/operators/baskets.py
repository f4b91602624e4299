"""Frequent itemset mining over distinct (``basket``, ``item``) rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_all
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.sources.scratch import materialize

# Approximate number of basket items stored per row (one tile).
TILE_ITEMS = 256
# Once no itemset has more candidate items than this, all extensions are counted in one pass.
LAST_STEP_ITEMS = 8


def find_frequent_pairs(
    items_df: DataFrame, min_baskets: int, tile_items: int = TILE_ITEMS
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` whose exact support (``baskets``) is at least ``min_baskets``.

    Infrequent items are pruned before pairing. Oversized baskets need not be fully expanded: the
    smallest basket containing a frequent pair cannot be among the ``min_baskets`` - 1 largest for
    either item. Those rows of oversized baskets are deferred, and only probed for candidate pairs
    from other baskets that could still reach the threshold. The rest of each basket is split into
    tiles to bound the work per row.
    """
    items_df = _filter_frequent_items(items_df, min_baskets)
    sizes_df = items_df.groupBy("basket").agg(F.count("*").alias("size"))
    oversized_df = materialize(sizes_df.filter(F.col("size") > tile_items))
    if oversized_df.isEmpty():
        return _count_pairs(_pairs_from_small_baskets(items_df)).filter(
            F.col("baskets") >= min_baskets
        )

    # From here on, each item is a struct including the number of oversized baskets containing it.
    oversized_counts_df = (
        join_dimension(items_df, oversized_df, ["basket"], "inner")
        .groupBy("item")
        .count()
    )
    item = F.struct("item", F.zeroifnull("count").alias("spare")).alias("item")
    items_df = join_dimension(
        items_df, materialize(oversized_counts_df), ["item"]
    ).select("basket", item)
    sized_df = join_dimension(items_df, oversized_df, ["basket"])
    large_df = materialize(sized_df.filter(F.col("size").isNotNull()))
    sort_order = [F.desc("size"), "basket"]
    deferred_df = materialize(
        top_per_group(large_df, ["item"], sort_order, min_baskets - 1, "place").select(
            "item", "basket"
        )
    )
    remaining_df = large_df.join(deferred_df, ["item", "basket"], "left_anti")
    pairs = _pairs_from_small_baskets(sized_df.filter(F.col("size").isNull()))
    max_extra_support = F.least("a.spare", "b.spare")
    candidates_df = materialize(
        _count_pairs(
            pairs.union(_pairs_from_large_baskets(remaining_df, tile_items))
        ).filter(F.col("baskets") + max_extra_support >= min_baskets)
    )
    extra_support_df = _count_pairs(
        _count_deferred_baskets(
            candidates_df.filter(max_extra_support > 0), deferred_df, large_df
        )
    )
    counts_df = candidates_df.union(extra_support_df).withColumns(
        {"a": F.col("a.item"), "b": F.col("b.item")}
    )
    return _sum_support(counts_df, "a", "b").filter(F.col("baskets") >= min_baskets)


def _filter_frequent_items(items_df: DataFrame, min_baskets: int) -> DataFrame:
    frequent_df = items_df.groupBy("item").count().filter(F.col("count") >= min_baskets)
    return join_dimension(
        items_df, materialize(frequent_df.select("item")), ["item"], "inner"
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count("*").alias("baskets"))


def _ascending_pairs(
    tiles_df: DataFrame, left_column: str, right_column: str
) -> DataFrame:
    return (
        tiles_df.select(F.explode(left_column).alias("a"), right_column)
        .select("a", F.explode(right_column).alias("b"))
        .filter(F.col("a") < F.col("b"))
    )


def _pairs_from_small_baskets(items_df: DataFrame) -> DataFrame:
    baskets_df = items_df.groupBy("basket").agg(F.collect_list("item").alias("items"))
    return _ascending_pairs(baskets_df, "items", "items")


def _pairs_from_large_baskets(items_df: DataFrame, tile_items: int) -> DataFrame:
    tile_count = F.ceil(F.col("size") / tile_items)
    tiles_df = (
        items_df.groupBy(
            "basket", "size", F.pmod(F.xxhash64("item"), tile_count).alias("own")
        )
        .agg(F.collect_list("item").alias("items"))
        .select(
            "basket", "own", F.explode(F.sequence(F.lit(0), tile_count - 1)), "items"
        )
    )
    # Joining on both tile indices spreads one basket over as many tasks as it has tile pairs.
    left_df = tiles_df.toDF("basket", "row", "column", "left_items")
    right_df = tiles_df.toDF("basket", "column", "row", "right_items")
    tile_pairs_df = left_df.join(right_df.hint("merge"), ["basket", "row", "column"])
    return _ascending_pairs(tile_pairs_df, "left_items", "right_items")


def _count_deferred_baskets(
    pairs: DataFrame, deferred_df: DataFrame, large_df: DataFrame
) -> DataFrame:
    """Return the baskets that contain both items of a pair but were deferred for at least one."""

    def build_probes(join_key: str, probe_column: str) -> DataFrame:
        baskets_df = deferred_df.withColumnRenamed("item", join_key)
        return join_dimension(
            pairs.select("a", "b"), baskets_df, [join_key], "inner"
        ).select("a", "b", "basket", F.col(probe_column).alias("item"))

    matched_df = (
        build_probes("a", "b")
        .union(build_probes("b", "a"))
        .join(large_df, ["basket", "item"], "left_semi")
    )
    return matched_df.select("a", "b", "basket").distinct()


def find_frequent_itemsets(
    items_df: DataFrame, min_baskets: int, last_step_items: int = LAST_STEP_ITEMS
) -> DataFrame:
    """Return all sorted sets of two or more ``items`` with support (``baskets``) >= ``min_baskets``.

    Infrequent items are pruned first, which bounds basket size without affecting any count.
    Itemsets are then extended by one item per iteration: each row represents the baskets that share
    a prefix (``items``) and a suffix of candidate items (``rest``). Only frequent extensions stay
    in the suffix, so the row count drops quickly. Unlike Spark's FP-growth, this avoids recursion
    as deep as the longest basket.
    """
    prefixes_df = (
        _filter_frequent_items(items_df, min_baskets)
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("rest"))
        .select(F.slice("rest", 1, 0).alias("items"), "rest", F.lit(1).alias("baskets"))
    )
    levels = []
    while True:
        prefixes_df = materialize(
            _sum_support(prefixes_df.filter(F.size("rest") > 1), "items", "rest")
        )
        if prefixes_df.filter(F.size("rest") > last_step_items).isEmpty():
            remaining_df = _sum_support(_enumerate_extensions(prefixes_df), "items")
            return union_all(
                [*levels, remaining_df.filter(F.col("baskets") >= min_baskets)]
            )

        extended_df = _extend_itemsets(prefixes_df)
        candidates_df = _sum_support(
            extended_df.withColumn("item", F.explode("rest")), "items", "item"
        )
        frequent_df = materialize(candidates_df.filter(F.col("baskets") >= min_baskets))
        levels.append(frequent_df.select(_append_item(), "baskets"))
        next_items_df = frequent_df.groupBy("items").agg(
            F.collect_list("item").alias("options")
        )
        prefixes_df = join_dimension(
            extended_df, next_items_df, ["items"], "inner"
        ).withColumn("rest", F.array_intersect("rest", "options"))


def _extend_itemsets(prefixes_df: DataFrame) -> DataFrame:
    """Extend each prefix by each item in ``rest``, tiling long suffixes across tasks."""
    size, start = F.size("rest"), F.col("start")
    tile_starts = F.explode(F.sequence(F.lit(1), size, F.lit(TILE_ITEMS)))
    tiled_df = (
        prefixes_df.filter(size > TILE_ITEMS)
        .withColumn("start", tile_starts)
        .repartition("rest", "start")
    )
    return (
        prefixes_df.filter(size <= TILE_ITEMS)
        .withColumn("start", F.lit(1))
        .union(tiled_df)
        .select(
            "*", F.posexplode(F.slice("rest", start, TILE_ITEMS)).alias("at", "item")
        )
        .withColumn("rest", F.slice("rest", start + F.col("at") + 1, size))
        .select(_append_item(), "rest", "baskets")
    )


def _sum_support(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.groupBy(*columns).agg(F.sum("baskets").alias("baskets"))


def _append_item() -> Column:
    return F.array_append("items", F.col("item")).alias("items")


def _enumerate_extensions(prefixes_df: DataFrame) -> DataFrame:
    """Extend each row's ``items`` by every subset of ``rest`` with at least two items."""
    bitmasks = F.sequence(F.lit(1), F.pow(F.lit(2), F.size("rest")).cast("int") - 1)
    subset = F.filter("rest", lambda _, i: F.bit_get("choice", i) == 1)
    return (
        prefixes_df.withColumn("choice", F.explode(bitmasks))
        .filter(F.bit_count("choice") > 1)
        .select(F.concat("items", subset).alias("items"), "baskets")
    )
