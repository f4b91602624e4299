"""Large groups are split without changing any result."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import groups
from tests.support import make_df, collect_sorted


def test_skewed_group_is_aggregated_correctly_and_spread_across_partitions(
    spark, settings
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    key = F.when(F.col("id") % 3 == 1, -1).otherwise(F.floor(F.col("id") / 3))
    aggregates = {"rows": F.count("*"), "first": F.min("id")}
    result = groups.with_group_aggregates(
        spark.range(30_000).withColumn("key", key), "key", aggregates
    )
    rows = result.withColumn("task", F.spark_partition_id()).toArrow().to_pylist()
    for row in rows:
        expected = (10_000, 1) if row["key"] < 0 else (2, 3 * row["key"])
        assert (row["rows"], row["first"]) == expected
    assert max(Counter(row["task"] for row in rows).values()) < 30_000 / 6


def test_each_pair_in_a_cell_is_assigned_to_one_bounded_tile(spark):
    df = spark.range(121).selectExpr("id AS node", "id DIV 120 AS cell")
    tiles = defaultdict(list)
    for row in groups.in_tiles(groups.filter_shared_cells(df), slice_rows=20).collect():
        tiles[row.low, row.high].append(row)
    pairs = [
        tuple(sorted((left.node, right.node)))
        for (low, high), members in tiles.items()
        for left, right in combinations(members, 2)
        if (left.slice, right.slice) == (low, high)
    ]
    assert sorted(pairs) == list(combinations(range(120), 2))
    assert max(map(len, tiles.values())) < 60


@pytest.mark.parametrize("task_links", [20, 1000])
def test_component_id_is_min_node_id(spark, monkeypatch, task_links):
    monkeypatch.setattr(groups, "TASK_LINKS", task_links)
    edges = [(node + 2, node) for node in range(100)] + [(7, 7), (2, 0)]
    components = groups.assign_component_ids(make_df(spark, edges, "a long, b long"))
    assert collect_sorted(components) == [(node, node % 2) for node in range(102)]
