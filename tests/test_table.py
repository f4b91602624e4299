"""Tests for table upserts, change feeds, versioning, and write failures."""

import random
import re
import shutil

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.upsert import MergeRule
from tallyhouse.sources import table as table_module
from tallyhouse.sources.file_stream import Batch
from tallyhouse.sources.table import Table
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_sorted

SCHEMA = "id long, seq long, value string"
KEEP_LATEST = MergeRule(("id",), "seq", "last")


@pytest.fixture
def table(spark, folder):
    return Table(spark, folder / "a [table]", preimages=True)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, SCHEMA)


@pytest.mark.parametrize("keep", ["first", "last"])
@pytest.mark.parametrize(
    "broadcast_keys",
    [None, 1000, 8, 0],
    ids=["whole", "by keys", "by stretches", "by range"],
)
def test_merge_is_order_independent(table, rows, monkeypatch, keep, broadcast_keys):
    if broadcast_keys is not None:
        monkeypatch.setattr(table_module, "PRUNE_ABOVE_BYTES", 0)
        monkeypatch.setattr(table_module, "BROADCAST_KEYS", broadcast_keys)
    rng = random.Random(keep)
    records = [
        (rng.choice([*range(25), None]), seq, rng.choice("ab")) for seq in range(60)
    ]
    shuffled = rng.sample(records, len(records))
    for batch in (shuffled[:30], shuffled[30:33], [], shuffled[30:]):
        table.merge(rows(*batch), MergeRule(("id",), "seq", keep, null_safe=True))

    expected_by_key = {
        row[0]: row for row in (reversed(records) if keep == "first" else records)
    }
    assert_same_rows(collect_sorted(table.read()), expected_by_key.values())


@pytest.fixture
def updated_table(spark, table, monkeypatch, settings):
    """Return a table with updated rows, configured to behave like a large table."""
    monkeypatch.setattr(table_module, "PRUNE_ABOVE_BYTES", 0)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    for seq, step in [(0, 1), (1, 10)]:
        table.merge(
            spark.range(0, 10_000, step).withColumn("seq", F.lit(seq)), KEEP_LATEST
        )
    return table


@pytest.mark.parametrize("broadcast_keys", [1000, 50], ids=["by keys", "by stretches"])
def test_read_around_prunes_rows_before_shuffle_despite_outlier_keys(
    spark, updated_table, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(table_module, "BROADCAST_KEYS", broadcast_keys)
    keys_df = make_df(spark, zip([0, *range(9900, 10_100), 2**62]), "id long")
    pruned_df = updated_table.read_around(keys_df, ["id"])
    operators = " ".join(
        re.findall(r"^\(\d+\) (\w+)", get_physical_plan(pruned_df), re.MULTILINE)
    )
    table_operators = re.sub("LocalTableScan.*?BroadcastExchange", "", operators)
    pre_shuffle_stages = re.findall(r"\bScan\b.*?\bExchange\b", table_operators)
    assert len(pre_shuffle_stages) == 2 and all(
        "BroadcastHashJoin" in stage for stage in pre_shuffle_stages
    )

    actual_rows = set(collect_sorted(pruned_df))
    assert actual_rows >= {
        (key, int(key % 10 == 0)) for key in [0, *range(9900, 10_000)]
    }
    assert len({key for key, _ in actual_rows}) == len(actual_rows) < 120


def test_merge_evaluates_batch_once(spark, updated_table):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    batch_df = spark.range(9990, 10_010).withColumn("seq", F.lit(2))
    updated_table.merge(batch_df.mapInArrow(count_rows, batch_df.schema), KEEP_LATEST)
    assert row_counter.value == updated_table.read().filter("seq = 2").count() == 20


def test_read_avoids_shuffle_when_few_rows_are_updated(updated_table, monkeypatch):
    broadcast_df = updated_table.read()
    monkeypatch.setattr(table_module, "BROADCAST_WHOLE_KEYS", 10)
    shuffled_df = updated_table.read()
    assert ") Exchange" not in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(shuffled_df)
    assert (
        collect_sorted(broadcast_df)
        == collect_sorted(shuffled_df)
        == [(n, n % 10 == 0) for n in range(10_000)]
    )


@pytest.mark.parametrize("deduplicated", [False, True])
def test_merge_materializes_only_keys_of_rereadable_batch(
    table, rows, monkeypatch, deduplicated
):
    materialized_columns = set()
    original_materialize = table_module.materialize

    def materialize_spy(df):
        materialized_columns.update(df.columns)
        return original_materialize(df)

    monkeypatch.setattr(table_module, "PRUNE_ABOVE_BYTES", 0)
    monkeypatch.setattr(table_module, "materialize", materialize_spy)
    rule = MergeRule(("id",), "seq", deduplicated=deduplicated)
    table.merge(rows((1, 1, "old"), (2, 1, "kept")), rule)
    batch_df = rows((1, 2, None), (2, 0, "stale"), (3, 2, "new"), (None, 2, "keyless"))
    table.merge(batch_df, rule, rereadable=True)
    assert "value" not in materialized_columns
    assert collect_sorted(table.read()) == [(1, 2, None), (2, 1, "kept"), (3, 2, "new")]
    preimages_df = table.changes(kinds=["update_preimage"])
    assert collect_sorted(preimages_df) == [(1, 1, "old", "update_preimage", 1)]


def test_change_feed_and_time_travel_reflect_each_upsert(table, rows):
    table.merge(rows((1, 1, "old"), (2, 1, "kept"), (None, 1, "keyless")), KEEP_LATEST)
    initial_df = table.read()
    table.merge(rows((1, 2, None), (2, 0, "stale"), (3, 2, "new")), KEEP_LATEST)

    assert collect_sorted(table.read()) == [(1, 2, None), (2, 1, "kept"), (3, 2, "new")]
    assert (
        collect_sorted(initial_df)
        == collect_sorted(table.read(0))
        == [(1, 1, "old"), (2, 1, "kept")]
    )
    assert collect_sorted(table.changes(after=0)) == [
        (1, 1, "old", "update_preimage", 1),
        (1, 2, None, "update_postimage", 1),
        (3, 2, "new", "insert", 1),
    ]


@pytest.mark.parametrize(
    "rule", [MergeRule(("id",)), KEEP_LATEST], ids=["unsequenced", "sequenced"]
)
def test_in_scope_rows_missing_from_source_are_deleted_and_can_be_reinserted(
    table, rows, rule
):
    table.merge(rows((1, 1, "a"), (2, 1, "b"), (3, 1, "c")), rule)
    table.merge(
        rows((3, 1, "c")), rule, covers=lambda target_df: target_df.filter("id >= 2")
    )
    assert collect_sorted(table.read()) == [(1, 1, "a"), (3, 1, "c")]
    assert collect_sorted(table.changes(kinds=["delete"])) == [(2, 1, "b", "delete", 1)]

    table.merge(rows((2, 5, "back")), rule)
    assert (2, 5, "back") in collect_sorted(table.read())


def test_replayed_batch_is_ignored(table, rows):
    for batch_id in (0, 0, 1, 1, 0):
        table.append(rows((batch_id, 0, "x")), Batch("stream", batch_id))
    assert collect_sorted(table.read()) == [(0, 0, "x"), (1, 0, "x")]


def test_first_batch_of_new_stream_resets_table(table, rows):
    table.merge(rows((1, 9, "old")), KEEP_LATEST, Batch("one", 0))
    table.merge(rows((2, 1, "new")), KEEP_LATEST, Batch("two", 0))
    assert collect_sorted(table.read()) == [(2, 1, "new")]
    assert collect_sorted(table.changes()) == [(2, 1, "new", "insert", 1)]


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.append(rows((1, 1, "a")))
    failing_df = spark.range(0, 8, 1, 8).select(
        "id",
        F.col("id").alias("seq"),
        F.when(F.col("id") < 7, "ok").otherwise(F.raise_error("disk")),
    )
    with pytest.raises(Exception, match="disk"):
        table.append(failing_df.toDF("id", "seq", "value"))
    table.append(rows((2, 1, "b")))
    assert collect_sorted(table.read()) == [(1, 1, "a"), (2, 1, "b")]


def test_concurrent_write_conflict_fails_later_commit(table, rows):
    table.merge(rows((1, 1, "a")), KEEP_LATEST)

    def commit_concurrent_write(target_df):
        table.merge(rows((2, 1, "fast")), KEEP_LATEST)
        return target_df.limit(0)

    with pytest.raises(FileExistsError):
        table.merge(rows((3, 1, "slow")), KEEP_LATEST, covers=commit_concurrent_write)
    assert collect_sorted(table.read()) == [(1, 1, "a"), (2, 1, "fast")]


def test_schema_evolution_adds_columns_by_name_and_rejects_type_changes(
    spark, table, rows
):
    table.merge(rows((1, 1, "a")), KEEP_LATEST)
    table.merge(
        make_df(spark, [(True, 2, 2)], "extra boolean, seq long, id long"), KEEP_LATEST
    )
    assert table.read().columns == ["id", "seq", "value", "extra"]
    assert collect_sorted(table.read()) == [(1, 1, "a", None), (2, 2, None, True)]
    with pytest.raises(TypeError, match="seq"):
        table.append(make_df(spark, [(3, 1.5)], "id long, seq double"))


def test_compaction_clusters_files_and_preserves_rows_and_change_feed(table, rows):
    for seq in range(3):
        table.merge(
            rows(*[(n, seq, str(n % 7)) for n in range(seq, 300, seq + 1)]), KEEP_LATEST
        )
    rows_before = collect_sorted(table.read())
    changes_before = collect_sorted(table.changes())
    table.compact(["value"], file_bytes=table.commit().size // 2)

    assert collect_sorted(table.read()) == rows_before
    assert collect_sorted(table.changes()) == changes_before
    stored_df = table.stored_rows()
    assert stored_df.count() == 300
    assert 1 < stored_df.select("file").distinct().count() <= 3
    assert stored_df.select("file", "value").distinct().count() == 7

    table.merge(rows((0, 9, "later")), KEEP_LATEST)
    assert collect_sorted(table.read()) == [(0, 9, "later"), *rows_before[1:]]


def test_unused_folders_are_safe_to_delete(table, rows):
    table.replace(rows((0, 0, "gone")))
    table.replace(rows((1, 1, "a")))
    table.compact(["id"])
    table.merge(rows((1, 2, "b")), KEEP_LATEST)
    table.compact(["id"])
    unused_paths = table.versions.unused_folders()
    assert len(unused_paths) == 2
    for path in unused_paths:
        shutil.rmtree(path)
    assert collect_sorted(table.read()) == [(1, 2, "b")]
    assert len(collect_sorted(table.changes())) == 3


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError, match="no table"):
        table.read()


def test_merge_rule_rejects_invalid_arguments():
    with pytest.raises(ValueError, match="sequence"):
        MergeRule(("id",), keep="first")
    with pytest.raises(ValueError, match="newest"):
        MergeRule(("id",), "seq", "newest")
