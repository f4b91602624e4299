"""Warehouse operations simulated on the archive: loads, restarts, recovery and maintenance."""

from collections.abc import Collection
from dataclasses import replace
from datetime import date
from functools import partial
from operator import call

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import loading, upkeep
from tallyhouse.bookkeeping import drop_metadata_columns
from tallyhouse.feeds import FEEDS
from tallyhouse.layers.facts import FACTS, ITEMS, RETURNS, SHIPMENTS, build_returns_fact
from tallyhouse.layers.summary import DAILY_SUMMARY, GROUP_KEYS, refresh_summary
from tallyhouse.operators.frames import labelled_union, union_all
from tallyhouse.operators.joins import join_on
from tallyhouse.publishing import MONTH_COLUMN, publish_gold, summarize_published_months
from tallyhouse.session import run_concurrently
from tallyhouse.sources.archive import Archive
from tallyhouse.sources.file_stream import Batch
from tallyhouse.sources.replay import (
    RowReplay,
    catch_up_cutoff,
    split_at_cutoffs,
    even_cutoffs,
    export_as_csv,
    weekly_cutoffs,
)
from tallyhouse.sources.scratch import materialize, scratch_folder
from tallyhouse.sources.storage import Location
from tallyhouse.streaming.fact_job import FactJob
from tallyhouse.warehouse import BRONZE, GOLD, LAYERS, SILVER, Warehouse

# Landing dates for one week of faulty deliveries.
FAULTY_DAYS = tuple(date(2025, 12, day) for day in range(8, 15))


def warehouse_full_load(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Run a full load from CSV exports of the eight feeds and return row counts per table."""
    landing_dir = export_as_csv(Archive(spark, archive_dir), list(FEEDS.values()))
    tables_dir = scratch_folder(spark)
    checkpoint_dir = scratch_folder(spark)
    warehouse = loading.load_warehouse(
        spark, landing_dir.path, tables_dir.path, checkpoint_dir.path
    )
    return upkeep.row_counts(warehouse)


def warehouse_incremental_run(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Run three fact loads (history, last two weeks, no new data) and return metrics per run."""
    archive = Archive(spark, archive_dir)
    warehouse = Warehouse.scratch(spark)
    raw_dfs = [archive.raw(fact.feed) for fact in FACTS]
    cutoff = catch_up_cutoff(*raw_dfs)
    replays = run_concurrently(
        spark, lambda df: RowReplay(df, "landed_on", [cutoff]), raw_dfs
    )
    tables = {
        (layer, f.name): warehouse.table(layer, f.name)
        for layer in LAYERS
        for f in FACTS
    }

    versions: dict[tuple[str, str], list[int]] = {table_key: [] for table_key in tables}
    for _ in range(3):
        for replay in replays:
            next(replay, None)
        sources = {
            f.name: replay.fact_stream()
            for f, replay in zip(FACTS, replays, strict=True)
        }
        loading.load_facts(warehouse, sources)
        for table_key, table in tables.items():
            versions[table_key].append(table.commit().version)

    run_metrics = [
        upkeep.growth_by_run(table, versions[layer, feed]).select(
            "run_no",
            F.lit(layer).alias("layer"),
            F.lit(feed).alias("feed"),
            "row_count",
            "inserted",
            "updated",
        )
        for (layer, feed), table in tables.items()
    ]
    return union_all(run_metrics)


def gold_publish_for_bi(
    spark: SparkSession, archive_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and publish the history, then the last two weeks, and report the rewritten months."""
    archive = Archive(spark, archive_dir)
    warehouse = Warehouse.scratch(spark)
    folder = Location(spark, output_dir) if output_dir else scratch_folder(spark)
    facts = loading.Settings(apply_corrections=True).facts
    raw_dfs = [archive.raw(fact.feed) for fact in facts]
    cutoff = catch_up_cutoff(*raw_dfs)
    replays = run_concurrently(
        spark, lambda df: RowReplay(df, "landed_on", [cutoff]), raw_dfs
    )

    snapshots = {}
    for name, *_ in zip(("before", "after"), *replays, strict=True):
        sources = {
            f.name: replay.fact_stream()
            for f, replay in zip(facts, replays, strict=True)
        }
        load_tasks = [
            partial(loading.refresh_dimensions, warehouse, archive.export),
            partial(loading.load_facts, warehouse, sources, facts),
        ]
        run_concurrently(spark, call, load_tasks)
        loading.update_summary(warehouse, window_days=None)
        publish_gold(warehouse, folder)
        snapshots[name] = materialize(summarize_published_months(warehouse, folder))

    def get_metric(snapshot: str, column: str) -> Column:
        return F.max(F.when(F.col("publication") == snapshot, F.col(column)))

    same_files = get_metric("before", "first_file").eqNullSafe(
        get_metric("after", "first_file")
    )
    return (
        labelled_union("publication", snapshots)
        .groupBy("table_name", MONTH_COLUMN)
        .agg(
            F.zeroifnull(get_metric("before", "row_count")).alias("rows_before"),
            F.zeroifnull(get_metric("after", "row_count")).alias("rows_after"),
            F.zeroifnull(get_metric("after", "key_count")).alias("key_count"),
            get_metric("after", "control_total").alias("control_total"),
            (~same_files).alias("rewritten"),
        )
    )


def order_items_withdraw_deliveries(
    spark: SparkSession, archive_dir: str, landing_dates: Collection[date] = FAULTY_DAYS
) -> DataFrame:
    """Load all order lines, roll back those from ``landing_dates``, and return the new summary."""
    warehouse = Warehouse.scratch(spark)
    FactJob(warehouse, ITEMS).run(Archive(spark, archive_dir).fact_stream(ITEMS.feed))
    loading.update_summary(warehouse, window_days=None)
    before_df = warehouse.gold(ITEMS.name)
    loading.withdraw_deliveries(warehouse, ITEMS.name, landing_dates)

    snapshots = {"lines_before": before_df, "lines_after": warehouse.gold(ITEMS.name)}
    line_counts_df = (
        labelled_union("state", snapshots)
        .groupBy("date_id", F.col("unit_price_currency").alias("currency"))
        .agg(*[F.count_if(F.col("state") == name).alias(name) for name in snapshots])
    )
    summary_df = warehouse.gold(DAILY_SUMMARY).select(
        F.lit(True).alias("in_summary"), "*"
    )
    return join_on(line_counts_df, summary_df, GROUP_KEYS, "left").fillna(
        {"in_summary": False}
    )


class SimulatedFailure(Exception):
    """Injected failure that stops a job after a batch is written but before it is checkpointed."""


def order_items_restart(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Fail each layer once before checkpointing, restart, and count rows by layer and month."""
    raw_df = Archive(spark, archive_dir).raw(ITEMS.feed)
    replay = RowReplay(
        raw_df, "landed_on", even_cutoffs("landed_on", len(LAYERS), raw_df)
    )
    pending_failures = {(layer, batch_id) for batch_id, layer in enumerate(LAYERS)}

    def fail_once(layer: str, batch: Batch) -> None:
        if (layer, batch.number) in pending_failures:
            pending_failures.remove((layer, batch.number))
            raise SimulatedFailure(
                f"stopping {layer} after writing batch {batch.number}"
            )

    job = FactJob(Warehouse.scratch(spark), ITEMS, after_write=fail_once)
    for _ in replay:
        num_pending = len(pending_failures)
        try:
            job.run(replay.fact_stream())
        except StreamingQueryException:
            if len(pending_failures) == num_pending:
                raise
            job.run(replay.fact_stream())

    gold_date = F.col("transaction_date").alias("dt")
    layer_dfs = {
        "bronze_rows": job.table(BRONZE)
        .read()
        .select("dt", F.lit(None).alias("quantity")),
        "silver_rows": job.table(SILVER)
        .read()
        .select("dt", F.lit(None).alias("quantity")),
        "change_rows": job.table(SILVER)
        .changes()
        .select("dt", F.lit(None).alias("quantity")),
        "gold_rows": job.table(GOLD).read().select(gold_date, "quantity"),
    }
    return (
        labelled_union("counted_as", layer_dfs)
        .groupBy(F.trunc("dt", "month").alias("month"))
        .agg(
            *[
                F.count_if(F.col("counted_as") == name).alias(name)
                for name in layer_dfs
            ],
            F.sum("quantity").alias("gold_quantity"),
        )
    )


def returns_reprocess_new_policy(
    spark: SparkSession, archive_dir: str, policy_days: int = 30
) -> DataFrame:
    """Load returns, reprocess them from bronze under a new policy, and report both policy flags."""
    warehouse = Warehouse.scratch(spark)
    FactJob(warehouse, RETURNS).run(
        Archive(spark, archive_dir).fact_stream(RETURNS.feed)
    )
    before_df = warehouse.gold(RETURNS.name).select(
        "transaction_id", F.col("within_policy").alias("within_policy_before")
    )
    FactJob(warehouse, build_returns_fact(policy_days)).rebuild()
    return (
        warehouse.gold(RETURNS.name)
        .join(before_df, "transaction_id", "left")
        .select(
            "transaction_id",
            "return_days",
            "within_policy_before",
            "within_policy",
            "is_late_return",
        )
    )


def shipments_recover_lost_table(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Simulate losing silver and gold between two runs; the second restores them from bronze."""
    raw_df = Archive(spark, archive_dir).raw(SHIPMENTS.feed)
    warehouse = Warehouse.scratch(spark)
    replay = RowReplay(raw_df, "landed_on", [catch_up_cutoff(raw_df)])
    # Keep the bronze tables and checkpoints, but point silver and gold at empty storage.
    empty_dir = scratch_folder(spark)
    damaged_warehouse = replace(
        warehouse, silver_folder=empty_dir / SILVER, gold_folder=empty_dir / GOLD
    )
    for current_warehouse, _ in zip(
        (warehouse, damaged_warehouse), replay, strict=True
    ):
        FactJob(current_warehouse, SHIPMENTS).run(replay.fact_stream())
    return drop_metadata_columns(damaged_warehouse.gold(SHIPMENTS.name))


def gold_table_clustering(
    spark: SparkSession, archive_dir: str, num_upserts: int = 4
) -> DataFrame:
    """Compact the gold lines and summary after weekly upserts; report layouts before and after."""
    raw_df = Archive(spark, archive_dir).raw(ITEMS.feed)
    warehouse = Warehouse.scratch(spark)
    lines_table = warehouse.table(GOLD, ITEMS.name)
    for delivery in split_at_cutoffs(
        raw_df, "landed_on", weekly_cutoffs(num_upserts, raw_df)
    ):
        loading.backfill_gold(lines_table, delivery)
        refresh_summary(lines_table.read(), warehouse.table(GOLD, DAILY_SUMMARY))
    return upkeep.cluster_by_date(warehouse, [ITEMS.name, DAILY_SUMMARY])
