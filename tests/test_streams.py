"""Tests that incremental jobs give the same results regardless of batch boundaries or restarts."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyhouse.bookkeeping import drop_metadata_columns
from tallyhouse.layers.facts import (
    CORRECTED_ITEMS,
    ITEMS,
    RETURNS,
    SHIPMENTS,
    build_returns_fact,
)
from tallyhouse.layers.summary import summarise
from tallyhouse.plans.changes.jobs import order_items_change_feed
from tallyhouse.plans.sql_statements import build_statement
from tallyhouse.sources.archive import Archive, with_arrival
from tallyhouse.sources.replay import RowReplay
from tallyhouse.sources.storage import Location
from tallyhouse.streaming.alerts import raise_unshipped_alerts
from tallyhouse.streaming.bounded_dedup import deduplicate_stream
from tallyhouse.streaming.fact_job import FactJob
from tallyhouse.streaming.live_sales import (
    EXACT_DAILY_SUMMARY,
    HOURLY_SALES,
    aggregate_order_line_stream,
)
from tallyhouse.streaming.refunds import update_returned_lines
from tallyhouse.streaming.runner import Progress, ProgressMismatch
from tallyhouse.streaming.totals import update_totals
from tallyhouse.streaming.upstream import update_upstream_summary
from tallyhouse.warehouse import BRONZE, GOLD, LAYERS, SILVER
from tests.archives import day
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    make_df,
    collect_sorted,
)


@pytest.fixture
def archive(spark, awkward_archive):
    return Archive(spark, awkward_archive)


@pytest.fixture
def assert_equals(awkward_archive):
    def assert_matches_statement(df, statement_name):
        result = drop_metadata_columns(df).toArrow()
        assert_matches_sql(
            result, connect(awkward_archive), build_statement(statement_name)
        )

    return assert_matches_statement


@pytest.fixture
def with_a_stop_after_every_write(monkeypatch):
    """Provide a runner that fails a job after each table write and retries until it succeeds."""
    original_publish = Location.publish_as

    def publish_and_fail(staged, target):
        original_publish(staged, target)
        raise RuntimeError("stopped for the test")

    def run_with_restarts(job):
        with monkeypatch.context() as patch:
            patch.setattr(Location, "publish_as", publish_and_fail)
            for restart_count in range(10):
                try:
                    result = job()
                except (StreamingQueryException, RuntimeError) as error:
                    assert "stopped for the test" in str(error)
                else:
                    assert restart_count > 0
                    return result
        pytest.fail("the job writes again what it has written")

    return run_with_restarts


def replay_in_arrival_order(raw_df):
    """Replay rows in arrival order as three batches, split partway through landing days."""
    arrival_position = F.datediff("landed_on", F.lit(day(0))) * 10_000 + F.col("row_id")
    return RowReplay(
        raw_df.withColumn("place", arrival_position), "place", [142_500, 222_500]
    )


def replay_out_of_order(raw_df, hash_column="row_id"):
    return RowReplay(
        raw_df.withColumn("place", F.pmod(F.hash(hash_column), F.lit(3))),
        "place",
        [0, 1],
    )


def test_returns_job_recovers_from_failure_after_every_write(
    archive, warehouse, assert_equals, with_a_stop_after_every_write
):
    job = FactJob(warehouse, RETURNS)
    replay = replay_in_arrival_order(archive.raw(RETURNS.feed))
    for _ in replay:
        with_a_stop_after_every_write(lambda: job.run(replay.fact_stream()))
    assert job.table(BRONZE).read().count() == archive.raw(RETURNS.feed).count()
    assert warehouse.silver(RETURNS.name).filter("processed_time IS NULL").isEmpty()
    assert_equals(warehouse.gold(RETURNS.name), "gold_order_returns")


@pytest.mark.parametrize("lost", ["silver_folder", "gold_folder", "audit_folder"])
def test_missing_table_is_restored_with_full_history(
    archive, warehouse, folder, assert_equals, caplog, lost
):
    replay = RowReplay(archive.raw(RETURNS.feed), "landed_on", [day(30)])
    damaged_warehouse = replace(warehouse, **{lost: folder / "empty"})
    for current_warehouse, _ in zip(
        (warehouse, damaged_warehouse), replay, strict=True
    ):
        FactJob(current_warehouse, RETURNS).run(replay.fact_stream())
    assert "lacks batches that its progress record shows" in caplog.text
    assert_equals(damaged_warehouse.gold(RETURNS.name), "gold_order_returns")


def test_incremental_runs_resume_after_rebuild(archive, warehouse, assert_equals):
    replay = RowReplay(archive.raw(RETURNS.feed), "landed_on", [day(30)])
    next(replay)
    FactJob(warehouse, build_returns_fact(0)).run(replay.fact_stream())
    job = FactJob(warehouse, RETURNS)
    with pytest.raises(ProgressMismatch, match="0 days to return"):
        job.run(replay.fact_stream())
    bronze_commit = job.table(BRONZE).commit()
    job.rebuild()
    assert job.table(BRONZE).commit() == bronze_commit

    next(replay)
    job.run(replay.fact_stream())
    assert job.table(GOLD).commit().batch_number == 1
    assert_equals(warehouse.gold(RETURNS.name), "gold_order_returns")


def test_incremental_totals_match_full_recompute_after_corrections(
    archive, warehouse, folder, with_a_stop_after_every_write
):
    job = FactJob(warehouse, CORRECTED_ITEMS)
    replay = replay_in_arrival_order(archive.raw(ITEMS.feed))
    totals_table = warehouse.table(GOLD, "totals")
    progress = Progress(folder / "progress")
    for _ in replay:
        job.load_silver(replay.fact_stream())
        with_a_stop_after_every_write(
            lambda: update_totals(
                job.table(SILVER), totals_table, EXACT_DAILY_SUMMARY, progress
            )
        )
        expected_df = summarise(ITEMS.to_gold(warehouse.silver(ITEMS.name)))
        assert_same_rows(
            collect_sorted(totals_table.read()), collect_sorted(expected_df)
        )
    assert not totals_table.changes(kinds=["delete"]).isEmpty()


def test_upstream_summary_handles_out_of_order_changes(
    archive, warehouse, assert_equals
):
    replay = replay_out_of_order(archive.table("order_item_changes"), "change_id")
    for _ in replay:
        summary_table = update_upstream_summary(warehouse, replay.stream())
    assert_equals(summary_table.read(), "daily_summary_from_changes")


def test_alerts_are_raised_exactly_once_across_restarts(
    archive, warehouse, assert_equals, with_a_stop_after_every_write
):
    lines_replay, shipments_replay = (
        replay_in_arrival_order(archive.raw(fact.feed)) for fact in (ITEMS, SHIPMENTS)
    )
    for _ in zip(lines_replay, shipments_replay, strict=True):
        alerts_table = with_a_stop_after_every_write(
            lambda: raise_unshipped_alerts(
                warehouse, lines_replay.stream(), shipments_replay.stream()
            )
        )
    assert_equals(alerts_table.read(), "stream_unshipped_orders")


@pytest.mark.parametrize(
    "cutoffs", [(40, 10), (10, 40)], ids=["lines ahead", "shipments ahead"]
)
def test_alerts_wait_for_lagging_feed(archive, warehouse, assert_equals, cutoffs):
    lines_replay, shipments_replay = (
        RowReplay(archive.raw(fact.feed), "landed_on", [day(cutoff)])
        for fact, cutoff in zip((ITEMS, SHIPMENTS), cutoffs)
    )
    for _ in zip(lines_replay, shipments_replay, strict=True):
        alerts_table = raise_unshipped_alerts(
            warehouse, lines_replay.stream(), shipments_replay.stream()
        )
    assert_equals(alerts_table.read(), "stream_unshipped_orders")


def test_explicit_watermark_advances_idle_feed_and_rejects_late_rows(spark, warehouse):
    schema = "order_id long, landed_on date"
    lines_df = make_df(spark, [(1, day(1)), (2, day(2)), (3, day(0))], schema)
    lines_replay = RowReplay(lines_df, "order_id", [2])
    shipments_replay = RowReplay(make_df(spark, [], schema), "order_id", [])
    next(lines_replay)

    def run_alerts(complete_before):
        streams = lines_replay.stream(), shipments_replay.stream()
        return collect_sorted(
            raise_unshipped_alerts(warehouse, *streams, complete_before).read()
        )

    assert run_alerts(None) == []
    assert run_alerts(day(9)) == [(1, day(1), day(8))]
    next(lines_replay)
    with pytest.raises(StreamingQueryException, match="landed before"):
        run_alerts(day(20))


@pytest.mark.parametrize("fact", [CORRECTED_ITEMS, RETURNS], ids=["lines", "returns"])
def test_withdrawn_rows_remain_excluded_after_later_runs_and_rebuilds(
    archive, warehouse, fact
):
    raw_df = archive.raw(fact.feed)
    withdrawn_dates = [day(offset) for offset in range(20, 35)]
    job = FactJob(warehouse, fact)
    replay = RowReplay(raw_df, "landed_on", [day(30)])
    remaining_df = with_arrival(
        raw_df.filter(~F.col("landed_on").isin(withdrawn_dates))
    )
    expected = collect_sorted(fact.to_gold(fact.to_silver(remaining_df)))
    for _ in replay:
        job.run(replay.fact_stream())
        job.withdraw(withdrawn_dates)
    assert collect_sorted(drop_metadata_columns(warehouse.gold(fact.name))) == expected
    assert job.table(BRONZE).read().count() == raw_df.count()
    job.rebuild()
    assert collect_sorted(drop_metadata_columns(warehouse.gold(fact.name))) == expected


def test_withdraw_recovers_from_failures_and_is_idempotent(
    archive, warehouse, with_a_stop_after_every_write
):
    job = FactJob(warehouse, ITEMS)
    withdrawn_dates = [day(offset) for offset in range(10)]
    job.run(archive.fact_stream(ITEMS.feed))
    with_a_stop_after_every_write(lambda: job.withdraw(withdrawn_dates))
    remaining_df = with_arrival(
        archive.raw(ITEMS.feed).filter(F.col("landed_on") >= day(10))
    )
    expected = collect_sorted(ITEMS.to_gold(ITEMS.to_silver(remaining_df)))
    assert collect_sorted(drop_metadata_columns(warehouse.gold(ITEMS.name))) == expected

    versions = [job.table(layer).commit().version for layer in LAYERS]
    job.withdraw([*withdrawn_dates, day(-5)])
    assert [job.table(layer).commit().version for layer in LAYERS] == versions


def test_bounded_dedup_evicts_expired_state_and_recovers_from_failures(
    archive, warehouse, folder, assert_equals, with_a_stop_after_every_write
):
    replay = replay_in_arrival_order(archive.raw(ITEMS.feed))
    progress = Progress(folder / "progress")
    output_table = warehouse.audit("passed")
    state_table = warehouse.audit("memory")
    for _ in replay:
        with_a_stop_after_every_write(
            lambda: deduplicate_stream(
                replay.stream(), ITEMS.feed.keys, output_table, state_table, progress
            )
        )
    actual_df = output_table.read().select(
        "row_id", "landed_on", *ITEMS.feed.keys, "quantity", "unit_price"
    )
    assert_equals(actual_df, "stream_dedup_bounded")
    state_date_range_df = state_table.read().agg(F.min("landed_on"), F.max("landed_on"))
    assert collect_sorted(state_date_range_df) == [(day(42), day(49))]


def test_bounded_dedup_rejects_out_of_order_batches(archive, warehouse, folder):
    replay = replay_out_of_order(archive.raw(ITEMS.feed))
    progress = Progress(folder / "progress")
    output_table = warehouse.audit("passed")
    state_table = warehouse.audit("memory")
    with pytest.raises(StreamingQueryException, match="landed before"):
        for _ in replay:
            deduplicate_stream(
                replay.stream(), ITEMS.feed.keys, output_table, state_table, progress
            )
