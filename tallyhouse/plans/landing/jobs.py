"""Jobs for the archived landing files, stored as one row per line in ``landing_lines``."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.bookkeeping import (
    ARRIVAL,
    RESCUED_DATA,
    SOURCE_FILE,
    drop_metadata_columns,
)
from tallyhouse.feeds import FEEDS, Feed
from tallyhouse.layers.facts import FACTS, ITEMS, RETURNS, SHIPMENTS, Fact
from tallyhouse.layers.summary import DAILY_SUMMARY, refresh_summary
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.rescue import recover_columns, rescued_as_text
from tallyhouse.quality import landing_checks
from tallyhouse.session import run_concurrently
from tallyhouse.sources.archive import Archive
from tallyhouse.sources.file_replay import FileReplay, archived_name
from tallyhouse.sources.landing import LandingFolder
from tallyhouse.sources.table import Table
from tallyhouse.streaming.fact_job import FactJob
from tallyhouse.streaming.ingest import ingest_files
from tallyhouse.streaming.runner import Progress
from tallyhouse.warehouse import BRONZE, GOLD, SILVER, Warehouse


def bronze_order_items(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Ingest each order line file into bronze exactly once, rescuing schema mismatches."""
    return _build_bronze_report(spark, archive_dir, ITEMS)


def bronze_order_returns(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Ingest each return file into bronze exactly once, rescuing schema mismatches."""
    return _build_bronze_report(spark, archive_dir, RETURNS)


def bronze_order_shipments(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Ingest each shipment file into bronze exactly once, rescuing schema mismatches."""
    return _build_bronze_report(spark, archive_dir, SHIPMENTS)


def landing_files_to_summary(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Process order line files with header drift through all layers into the daily summary."""
    warehouse = Warehouse.scratch(spark)
    FactJob(warehouse, ITEMS).run(_land_files(spark, archive_dir, ITEMS))
    summary_table = warehouse.table(GOLD, DAILY_SUMMARY)
    refresh_summary(warehouse.gold(ITEMS.name), summary_table)
    return summary_table.read()


def ingested_file_state(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Report which of three runs ingested each file: first half, second half, then no new files."""
    replay = FileReplay(
        _lines(spark, archive_dir),
        lambda rank, file_count: rank > F.ceil(file_count / 2),
    )
    warehouse = Warehouse.scratch(spark)
    feed_names = [row.feed for row in replay.files.select("feed").distinct().collect()]
    all_files_df = replay.files.withColumns(
        {"run": F.lit(None).cast("int"), "rows": F.lit(0)}
    )
    ingestion_dfs = run_concurrently(
        spark, partial(_load_in_three_runs, replay, warehouse), feed_names
    )
    return (
        union_all([all_files_df, *ingestion_dfs])
        .groupBy("feed", "file_name")
        .agg(F.min("run").alias("loaded_in_run"), F.sum("rows").alias("rows_loaded"))
    )


def landing_schema_inference(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Infer and store each column's type from its first file; validate later files against it."""
    schemas_table = Warehouse.scratch(spark).audit(landing_checks.SCHEMAS_TABLE)
    return landing_checks.infer_schemas(_lines(spark, archive_dir), schemas_table)


def inferred_schema_load(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Load each fact with the schema inferred from its first file, and report per-file metrics."""
    lines_df = _lines(spark, archive_dir).filter(F.col("file_name").endswith(".csv"))
    replay = FileReplay(lines_df, lambda rank, _file_count: rank > 1)
    warehouse = Warehouse.scratch(spark)

    def load_fact(fact: Fact) -> DataFrame:
        job = FactJob(warehouse, fact)
        for delivery in (0, 1):
            job.run(replace(replay.land(fact.name, delivery), infer_types=True))
        return _count_rows_by_file(job)

    return union_all(run_concurrently(spark, load_fact, FACTS))


def landing_header_drift(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find files with new, missing or reordered columns compared with their feed's first file."""
    return landing_checks.header_drift(_lines(spark, archive_dir))


def rescued_field_report(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Count rescued values by feed, field and cause, to guide schema changes."""
    return landing_checks.rescued_fields(_lines(spark, archive_dir))


def rescued_columns_recovered(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Recover gift notes and channels that were rescued as unknown columns in bronze."""
    column_types = {"channel": "string", "gift_note": "string"}
    bronze_df = _load_bronze(spark, archive_dir, ITEMS)
    return recover_columns(bronze_df, F.col(RESCUED_DATA), column_types).select(
        SOURCE_FILE, *ITEMS.feed.keys, *column_types
    )


def duplicate_file_report(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Find duplicate files that were redelivered under a different name."""
    return landing_checks.duplicate_files(_lines(spark, archive_dir))


def _lines(spark: SparkSession, archive_dir: str) -> DataFrame:
    return Archive(spark, archive_dir).table("landing_lines")


def _land_files(spark: SparkSession, archive_dir: str, fact: Fact) -> LandingFolder:
    replay = FileReplay(_lines(spark, archive_dir).filter(F.col("feed") == fact.name))
    return replay.land(fact.name)


def _load_bronze(spark: SparkSession, archive_dir: str, fact: Fact) -> DataFrame:
    job = FactJob(Warehouse.scratch(spark), fact)
    job.load_bronze(_land_files(spark, archive_dir, fact))
    return (
        job.table(BRONZE)
        .read()
        .withColumn(SOURCE_FILE, archived_name(F.col(SOURCE_FILE)))
    )


def _build_bronze_report(
    spark: SparkSession, archive_dir: str, fact: Fact
) -> DataFrame:
    rescued = rescued_as_text(F.col(RESCUED_DATA)).alias("rescued")
    return _load_bronze(spark, archive_dir, fact).select(
        SOURCE_FILE, *fact.feed.columns, rescued
    )


def _load_in_three_runs(
    replay: FileReplay, warehouse: Warehouse, name: str
) -> DataFrame:
    """Ingest a feed, returning a row per ledger entry after each run and one per bronze row."""
    # Feeds without a declared schema are still loaded, with all their fields rescued.
    feed = FEEDS.get(name, Feed(name, keys=(), types={}))
    bronze_table = warehouse.table(BRONZE, name)
    ledger_table = warehouse.audit(f"{name}_files")
    progress = Progress(warehouse.checkpoints / BRONZE / name)

    def read_file_records(table: Table, run: int | None, row_count: int) -> DataFrame:
        return table.read().select(
            F.lit(name).alias("feed"),
            archived_name(F.col(SOURCE_FILE)).alias("file_name"),
            F.lit(run).alias("run"),
            F.lit(row_count).alias("rows"),
        )

    ledger_snapshots = []
    for run in (1, 2, 3):
        ingest_files(
            replay.land(name, delivery=run - 1),
            feed,
            bronze_table,
            ledger_table,
            progress,
        )
        ledger_snapshots.append(read_file_records(ledger_table, run, row_count=0))
    return union_all(
        [*ledger_snapshots, read_file_records(bronze_table, None, row_count=1)]
    )


def _count_rows_by_file(job: FactJob) -> DataFrame:
    """Count a fact's bronze rows and the gold rows derived from them, per source file."""
    fact = job.fact
    bronze_df = job.table(BRONZE).read()
    gold_df = job.table(GOLD).read()
    bronze_types = [
        dtype.removesuffix("_ntz")
        for _, dtype in drop_metadata_columns(bronze_df).dtypes
    ]
    silver_df = job.table(SILVER).read()
    lineage_df = silver_df.select(
        *fact.in_gold(*fact.gold_keys), f"{ARRIVAL}.{SOURCE_FILE}"
    )
    missing_cols = dict.fromkeys(
        {"net_amount", "quantity"} - {*gold_df.columns}, F.lit(None).cast("int")
    )
    gold_with_source_df = gold_df.join(lineage_df, list(fact.gold_keys)).withColumns(
        missing_cols | {"is_gold": F.lit(True)}
    )
    return (
        gold_with_source_df.unionByName(
            bronze_df.select(SOURCE_FILE, RESCUED_DATA), allowMissingColumns=True
        )
        .withColumn(SOURCE_FILE, archived_name(F.col(SOURCE_FILE)))
        .groupBy(F.lit(fact.name).alias("feed"), SOURCE_FILE)
        .agg(
            F.lit(",".join(bronze_types)).alias("bronze_types"),
            F.count_if(F.col("is_gold").isNull()).alias("bronze_rows"),
            F.count(RESCUED_DATA).alias("rescued_rows"),
            F.count("is_gold").alias("gold_rows"),
            F.count("date_id").alias("dated_rows"),
            F.count("net_amount").alias("priced_rows"),
            F.zeroifnull(F.sum("quantity")).alias("units"),
        )
    )
