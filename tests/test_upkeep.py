"""Tests for row counts, compaction, and the shared scratch directory."""

import shutil
from types import SimpleNamespace

import pytest

from tallyhouse import upkeep
from tallyhouse.operators.upsert import MergeRule
from tallyhouse.plans.operations.jobs import gold_table_clustering
from tallyhouse.sources.scratch import materialize, scratch_folder
from tallyhouse.warehouse import BRONZE, GOLD, SILVER, Warehouse
from tests.support import connect, make_df, get_physical_plan, collect_sorted


def test_row_counts_use_one_scan_per_layer_with_aggregate_pushdown(spark, warehouse):
    for name, num_rows in [("few", 3), ("many", 300)]:
        warehouse.table(BRONZE, name).append(spark.range(num_rows))
    conf_before = spark.conf.getAll
    counts_df = upkeep.row_counts(warehouse)
    plan = get_physical_plan(counts_df)
    assert plan.count("ReadSchema") == plan.count("PushedAggregation: [COUNT(*)]") == 1
    assert collect_sorted(counts_df) == [(BRONZE, "few", 3), (BRONZE, "many", 300)]
    assert spark.conf.getAll == conf_before


def test_row_counts_reflect_current_snapshot_of_each_table(spark, tmp_path):
    warehouse = Warehouse.at(
        spark, str(tmp_path / "odd [name]"), str(tmp_path / "checkpoints")
    )
    rule = MergeRule(("id",), null_safe=True)

    def make_ids_df(*values):
        return make_df(spark, zip(values), "id long")

    for _ in range(2):
        warehouse.table(BRONZE, "appended").append(make_ids_df(1, 1, None))
        warehouse.table(BRONZE, "replaced").replace(make_ids_df(1, None))
        warehouse.table(SILVER, "updated").merge(make_ids_df(1, 2, None), rule)
        warehouse.table(GOLD, "compacted").merge(make_ids_df(1, 2, None), rule)
    shutil.copytree(
        *[warehouse.table(BRONZE, name).folder.path for name in ("appended", "copy")]
    )
    warehouse.table(BRONZE, "copy").append(make_ids_df(2))
    warehouse.table(SILVER, "updated").merge(
        make_ids_df(), rule, covers=lambda target_df: target_df.filter("id = 2")
    )
    warehouse.table(GOLD, "compacted").compact(["id"])
    warehouse.table(GOLD, "empty").replace(make_ids_df())
    warehouse.audit("outside_the_layers").append(make_ids_df(1))

    assert upkeep.row_counts(warehouse).collect() == [
        (BRONZE, "appended", 6),
        (BRONZE, "copy", 7),
        (BRONZE, "replaced", 2),
        (SILVER, "updated", 2),
        (GOLD, "compacted", 3),
        (GOLD, "empty", 0),
    ]


def test_table_is_compacted_only_when_fragmented(spark, warehouse, monkeypatch):
    monkeypatch.setattr(upkeep, "FRAGMENTED_FOLDERS", 3)
    table = warehouse.table(SILVER, "things")
    stored_row_counts = []
    for value in range(4):
        table.merge(
            make_df(spark, [(1, value)], "id long, value long"), MergeRule(("id",))
        )
        upkeep.compact_fragmented([table])
        stored_row_counts.append(table.stored_rows().count())
        assert collect_sorted(table.read()) == [(1, value)]
        assert (1, value) in collect_sorted(table.last_changes().select("id", "value"))
    assert stored_row_counts == [1, 2, 1, 2]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="made-up", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
