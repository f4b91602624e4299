"""Query plan tests for scalability: scan pruning, shuffle counts and data skew handling."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.layers import summary
from tallyhouse.layers.views import Views
from tallyhouse.operators import joins, upsert
from tallyhouse.operators.dedup import first_per_key
from tallyhouse.plans.reports import jobs as reports
from tallyhouse.reports.sales import headline_figures
from tallyhouse.sources.scratch import materialize
from tallyhouse.warehouse import GOLD
from tests.support import connect, get_physical_plan


def parse_operators(plan: str) -> list[str]:
    """Return the operator names in a physical plan, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def columns_read(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


@pytest.fixture(scope="module")
def stored_lines(spark, sample_archive):
    return materialize(Views(spark, sample_archive).gold("order_items"))


def test_duplicate_keys_are_dropped_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).withColumn("key", F.col("id") % 2)
    operators = parse_operators(get_physical_plan(first_per_key(df, ["key"], ["id"])))
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_report_prunes_unused_raw_columns(spark, sample_archive):
    plan = get_physical_plan(reports.repeat_customer_rate(spark, sample_archive))
    (columns,) = columns_read(plan)
    assert columns == {
        "landed_on",
        "row_id",
        "order_id",
        "item_seq",
        "dt",
        "customer_id",
    }


def test_headline_figures_aggregate_before_expand(stored_lines):
    operators = parse_operators(get_physical_plan(headline_figures(stored_lines)))
    assert operators.count("Expand") == 1
    assert operators.index("HashAggregate") < operators.index("Expand")


def test_rolling_refresh_pushes_down_date_filter(warehouse, stored_lines, monkeypatch):
    table = warehouse.table(GOLD, summary.DAILY_SUMMARY)
    merge_plans = []
    summary.refresh_summary(stored_lines, table)
    monkeypatch.setattr(
        table, "merge", lambda df, *_, **__: merge_plans.append(get_physical_plan(df))
    )
    summary.refresh_summary(stored_lines, table)

    (plan,) = merge_plans
    (latest_date,) = stored_lines.agg(F.max("transaction_date")).first()
    start = date.fromordinal(latest_date.toordinal() - summary.WINDOW_DAYS)
    assert re.search(
        rf"PushedFilters: .*GreaterThanOrEqual\(transaction_date,{start}\)", plan
    )
    assert columns_read(plan) == [
        {"transaction_date", *summary.SOURCE_COLUMNS.values()}
    ]
    assert parse_operators(plan).count("Exchange") == 1


def test_upsert_reads_only_key_and_sequence_columns_from_target(
    spark, stored_lines, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    rule = upsert.MergeRule(("transaction_id", "seq_no"), "transaction_ts")
    plan = get_physical_plan(
        upsert.compute_upsert_changes(stored_lines, materialize(stored_lines), rule)
    )
    assert {*rule.keys, rule.sequence} in columns_read(plan)
    # One shuffle per side: the batch uses the same shuffle for deduplication and the join.
    assert parse_operators(plan).count("Exchange") == 2


def test_skewed_keys_are_sampled_before_order_lines_are_shuffled(
    spark, sample_archive, monkeypatch
):
    samples = []
    monkeypatch.setattr(joins, "BROADCAST_FILE_BYTES", 0)
    monkeypatch.setattr(
        joins, "_salts_needed", lambda sample, _: samples.append(sample)
    )
    reports.star_order_items(spark, sample_archive)
    _products_sample, lines_sample = samples
    plan_details = get_physical_plan(lines_sample).partition("(1) Scan")[2]
    assert plan_details.index("hash(order_id") < plan_details.index("Exchange")


@pytest.mark.parametrize(
    "report",
    [
        reports.star_order_items,
        reports.sales_cube,
        reports.top_brands,
        reports.top_products_per_category,
        reports.customers_by_region,
        reports.order_fulfilment,
        reports.return_rate_by_brand,
        reports.carrier_mix_by_region,
        reports.approx_rolling_active_customers,
    ],
)
def test_large_tables_use_only_shuffled_equi_joins(
    spark, sample_archive, settings, monkeypatch, report
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "BROADCAST_FILE_BYTES", 0)
    operators = " ".join(
        parse_operators(get_physical_plan(report(spark, sample_archive)))
    )
    assert not re.search("Broadcast|Cartesian|Python", operators)


def test_order_aggregation_reuses_deduplication_sort(spark, sample_archive):
    operators = parse_operators(
        get_physical_plan(reports.order_fulfilment(spark, sample_archive))
    )
    stage = " ".join(operators[: operators.index("SortAggregate")]).rpartition(
        "Exchange"
    )[2]
    assert stage.split().count("Sort") == 1 and "Union" not in stage


@pytest.fixture
def large_dimensions(settings, monkeypatch):
    """Treat every dimension but the calendar as too large to broadcast."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(
        joins,
        "input_bytes_within",
        lambda df, _: 1 if "date_id" in df.columns else None,
    )


def test_sales_cube_input_is_partitioned_by_customer(
    spark, sample_archive, large_dimensions
):
    lines_df = spark.read.parquet(
        *reports.sales_cube(spark, sample_archive).inputFiles()
    )
    customer_files_df = lines_df.select("customer_id", "_metadata.file_name").distinct()
    assert (
        customer_files_df.count() == lines_df.select("customer_id").distinct().count()
    )
    assert len(lines_df.inputFiles()) > 1
