"""Tests for the generic operators, each compared with a naive reference implementation."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import baskets as baskets_module
from tallyhouse.operators import joins
from tallyhouse.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from tallyhouse.operators.change_feed import as_of, build_version_history
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.cube import exact_cube
from tallyhouse.operators.heavy_hitters import heavy_hitters
from tallyhouse.operators.ranking import with_next_row, with_running_totals
from tallyhouse.sources.scratch import materialize
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_sorted


@pytest.fixture
def many_partitions(settings):
    """Prevent AQE from coalescing the small shuffle partitions used in tests."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def skewed_facts(spark):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 5000)
    return spark.range(0, 120_000, 1, 4).select("id", key.cast("int").alias("key"))


@pytest.fixture
def dimension(spark):
    keys_df = spark.range(4000).toDF("key")
    return materialize(keys_df.withColumn("label", F.hash("key")))


@pytest.mark.parametrize(
    ("how", "row_key"), [("left", []), ("inner", []), ("left", ["id"])]
)
def test_large_dimension_join_salts_skewed_keys(
    skewed_facts, dimension, monkeypatch, settings, many_partitions, how, row_key
):
    monkeypatch.setattr(joins, "BROADCAST_FILE_BYTES", 100)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = joins.join_dimension(
        skewed_facts, dimension, ["key"], how, row_key=row_key
    )

    assert "Broadcast" not in get_physical_plan(joined_df)
    assert collect_sorted(joined_df) == collect_sorted(
        skewed_facts.join(dimension, "key", how)
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.25 * sum(partition_sizes)


def test_small_dimension_is_broadcast(skewed_facts, dimension):
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.join_dimension(skewed_facts, dimension, ["key"])
    )


@pytest.fixture
def uneven_groups(spark):
    rng = random.Random(1)
    groups = ["big"] * 30 + [None] * 15 + [f"g{n}" for n in range(30)]
    rows = [
        (rng.choice(groups), position, rng.randrange(9))
        for position in rng.sample(range(9999), 500)
    ]
    return make_df(spark, rows, "name string, at long, value long")


@pytest.mark.parametrize("groups", [["name"], []])
def test_running_totals_match_window_sum(uneven_groups, many_partitions, groups):
    totals = {"rank": F.lit(1), "total": F.col("value")}
    order_by = [F.desc("value"), "at"]
    window = Window.partitionBy(*groups).orderBy(*order_by)
    expected_df = uneven_groups.withColumns(
        {name: F.sum(expr).over(window) for name, expr in totals.items()}
    )
    assert collect_sorted(
        with_running_totals(uneven_groups, groups, order_by, totals)
    ) == collect_sorted(expected_df)


def test_next_row_matches_window_lead(uneven_groups, many_partitions):
    next_row = F.lead(F.struct("at", "value")).over(
        Window.partitionBy("name").orderBy("at")
    )
    assert collect_sorted(
        with_next_row(uneven_groups, ["name"], ["at"], ["value"])
    ) == collect_sorted(uneven_groups.withColumn("next", next_row))


def test_as_of_returns_snapshot_for_each_version(spark):
    changes_df = make_df(
        spark,
        [
            (1, 0, "insert", "a", 1),
            (2, 1, "update_preimage", "a", 1),
            (3, 1, "update_postimage", "a", 2),
            (4, 1, "update_postimage", "a", 3),
            (5, 2, "delete", "a", 3),
            (6, 3, "insert", "a", 4),
            (7, 0, "insert", None, 9),
        ],
        "change_id long, commit_version long, change_type string, key string, value int",
    )
    history_df = build_version_history(changes_df, ["key"], ["value"])
    snapshots = [
        collect_sorted(as_of(history_df, version).select("value"))
        for version in range(4)
    ]
    assert snapshots == [[(1,)], [(3,)], [], [(4,)]]


def test_exact_cube_matches_spark_grouping_sets(spark):
    rng = random.Random(2)
    rows = [
        (
            *rng.choices(["x", "y", None], k=3),
            rng.choice([1, 1, 1, 2, 3, 4, 5, None]),
            rng.choice([1, None]),
        )
        for _ in range(80)
    ]
    facts_df = make_df(
        spark, rows, "fixed string, a string, b string, who long, amount long"
    )
    expected_df = facts_df.groupingSets(
        [["fixed", *subset] for subset in ([], ["a"], ["b"], ["a", "b"])],
        "fixed",
        "a",
        "b",
    ).agg(F.grouping_id(), F.sum("amount"), F.count_distinct("who"))
    cube_df = exact_cube(
        facts_df, ["fixed"], ["a", "b"], {"total": F.col("amount")}, {"people": "who"}
    )
    actual_df = cube_df.select("fixed", "a", "b", "rolled_up", "total", "people")
    assert collect_sorted(actual_df) == collect_sorted(expected_df)


def test_heavy_hitters_are_exact_at_threshold(spark):
    values = ["at"] * 10 + ["below"] * 9 + [None] * 300 + [f"v{n}" for n in range(681)]
    actual_df = heavy_hitters(
        make_df(spark, zip(values), "name string"), ["name"], one_in=100
    )
    assert collect_sorted(actual_df) == [("name", "at", 10)]


def test_connected_components_handles_long_chains_and_stars(spark):
    chain_nodes = random.Random(3).sample(range(1000), 150)
    star_edges = [(5000, leaf) for leaf in range(5001, 5400)]
    degenerate_edges = [(7000, 7000), (7001, None), (8000, 8001), (8001, 8000)]
    labels_df = connected_components(
        make_df(
            spark,
            [*pairwise(chain_nodes), *star_edges, *degenerate_edges],
            "a long, b long",
        )
    )
    components = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    expected = [sorted(chain_nodes), [*range(5000, 5400)], [8000, 8001]]
    assert sorted(nodes for _, nodes in components) == expected
    assert all(component in nodes for component, nodes in components)


def make_baskets_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return make_df(spark, rows, "basket long, item long")


@pytest.mark.parametrize(("min_baskets", "tile_items"), [(3, 256), (3, 4), (1, 4)])
def test_frequent_pairs_match_brute_force_counts(spark, min_baskets, tile_items):
    rng = random.Random(4)
    baskets = [
        rng.sample(range(40), size)
        for size in [1, 2, 3, 4] * 15 + [9, 9, 12, 20, 20, 40]
    ]
    counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    assert_same_rows(
        collect_sorted(
            find_frequent_pairs(
                make_baskets_df(spark, baskets), min_baskets, tile_items
            )
        ),
        [(*pair, count) for pair, count in counts.items() if count >= min_baskets],
    )


def test_oversized_baskets_are_counted_without_pair_explosion(spark):
    all_items = range(60_000)
    baskets = [all_items, all_items, *([n, n + 1] for n in all_items[::2])]
    pairs_df = find_frequent_pairs(make_baskets_df(spark, baskets), min_baskets=3)
    assert collect_sorted(pairs_df) == [(n, n + 1, 3) for n in all_items[::2]]


def test_oversized_basket_does_not_materialize_pairs_that_cannot_reach_min_support(
    spark, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(baskets_module, "materialize", materialize_spy)
    baskets = [*combinations(range(30), 2), (0, 1), range(10)]
    pairs_df = find_frequent_pairs(
        make_baskets_df(spark, baskets), min_baskets=3, tile_items=4
    )
    assert collect_sorted(pairs_df) == [(0, 1, 3)]
    assert [df.count() for df in materialized_dfs if "a" in df.columns] == [1]


@pytest.mark.parametrize("last_step_items", [1, 4, 8])
def test_frequent_itemsets_match_brute_force_counts(spark, last_step_items):
    rng = random.Random(5)
    baskets = [rng.sample(range(12), rng.randint(1, 6)) for _ in range(60)] + [
        range(7)
    ] * 4
    counts = Counter(
        subset
        for items in baskets
        for size in range(2, 8)
        for subset in combinations(sorted(items), size)
    )
    assert_same_rows(
        collect_sorted(
            find_frequent_itemsets(make_baskets_df(spark, baskets), 4, last_step_items)
        ),
        [(list(subset), count) for subset, count in counts.items() if count >= 4],
    )


def test_frequent_itemsets_handle_basket_with_all_frequent_items(spark):
    all_items = range(3000)
    baskets = [all_items, *([n, n + 1] for n in all_items[::2])]
    itemsets_df = find_frequent_itemsets(make_baskets_df(spark, baskets), min_baskets=2)
    assert collect_sorted(itemsets_df) == [([n, n + 1], 2) for n in all_items[::2]]
