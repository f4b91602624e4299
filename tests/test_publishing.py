"""Tests for publishing gold tables as plain Parquet, rewriting only changed month partitions."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse import loading, publishing
from tallyhouse.bookkeeping import with_provenance
from tallyhouse.layers.facts import CORRECTED_ITEMS, RETURNS, SHIPMENTS
from tallyhouse.operators.upsert import MergeRule
from tallyhouse.publishing import publish_gold, summarize_published_months
from tallyhouse.sources.archive import Archive
from tallyhouse.sources.replay import RowReplay
from tallyhouse.streaming.fact_job import FactJob
from tallyhouse.warehouse import GOLD
from tests.archives import day, write_archive
from tests.support import make_df, sort_rows, get_physical_plan, collect_sorted

MERGE_BY_ID = MergeRule(("id",), null_safe=True)


def files_by_month(table: Path) -> dict[str, str]:
    files = table.glob("*/*.parquet")
    return {file.parent.name.removeprefix("month_id="): file.name for file in files}


def test_corrections_rewrite_and_remove_only_affected_partitions(
    spark, warehouse, folder, tmp_path
):
    # Tuples are (batch, order, month, quantity). The second batch resends order 1 unchanged,
    # corrects order 2, moves order 3 out of March, and fills in the missing date of order 4.
    order_lines = [
        (0, 1, 1, "1"),
        (0, 2, 2, "1"),
        (0, 3, 3, "1"),
        (0, 4, None, "1"),
        (0, 5, 5, "1"),
    ]
    order_lines += [(1, 1, 1, "1"), (1, 2, 2, "7"), (1, 3, 4, "1"), (1, 4, 4, "2")]
    rows = [
        dict(
            row_id=row_id,
            landed_on=day(landing_day),
            order_id=order_id,
            item_seq=1,
            quantity=quantity,
        )
        | {"dt": month and date(2025, month, 9)}
        for row_id, (landing_day, order_id, month, quantity) in enumerate(order_lines)
    ]
    archive = Archive(
        spark, write_archive(tmp_path / "archive", {"raw_order_items": rows})
    )
    loading.refresh_dimensions(
        warehouse, lambda feed: with_provenance(archive.raw(feed))
    )
    other_streams = {
        fact.name: archive.fact_stream(fact.feed) for fact in (RETURNS, SHIPMENTS)
    }
    loading.load_facts(warehouse, other_streams, [RETURNS, SHIPMENTS])
    table_paths = [tmp_path / "bi" / name for name in ("order_items", "daily_summary")]

    def publish() -> list[dict[str, str]]:
        loading.update_summary(warehouse, window_days=None)
        publish_gold(warehouse, folder / "bi")
        return list(map(files_by_month, table_paths))

    job = FactJob(warehouse, CORRECTED_ITEMS)
    file_listings = []
    replay = RowReplay(archive.raw(job.fact.feed), "landed_on", [day(0)])
    for _ in replay:
        job.run(replay.fact_stream())
        file_listings.append(publish())

    for before, after in zip(*file_listings):
        assert len(before) == 5 and after.keys() == {
            "202501",
            "202502",
            "202504",
            "202505",
        }
        assert {month for month, _ in before.items() & after.items()} == {
            "202501",
            "202505",
        }
    published_rows = pq.read_table(
        table_paths[0], columns=["transaction_id", "month_id", "quantity"]
    ).to_pylist()
    expected = [
        (1, 202501, 1),
        (2, 202502, 7),
        (3, 202504, 1),
        (4, 202504, 2),
        (5, 202505, 1),
    ]
    assert sort_rows(tuple(row.values()) for row in published_rows) == expected

    job.rebuild()
    assert publish() == file_listings[-1]


def test_initial_publish_skips_row_comparison(
    spark, warehouse, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(publishing, "PUBLISHED_TABLES", ["order_items"])
    monkeypatch.delattr(publishing, "_unequal_digests")
    lines_df = make_df(
        spark, [(20250109, 1), (20250209, 2), (None, 3)], "date_id int, quantity int"
    )
    warehouse.table(GOLD, "order_items").replace(lines_df)
    publish_gold(warehouse, folder / "bi")
    month_files = files_by_month(tmp_path / "bi" / "order_items")
    assert month_files.keys() == {"202501", "202502", "__HIVE_DEFAULT_PARTITION__"}


@pytest.fixture
def gold_lines(warehouse, monkeypatch):
    """Return the gold order lines table and restrict publishing to it."""
    monkeypatch.setattr(publishing, "PUBLISHED_TABLES", ["order_items"])
    return warehouse.table(GOLD, "order_items")


@pytest.fixture
def lines(spark):
    return lambda *rows: make_df(spark, rows, "id long, date_id int, quantity int")


def test_report_scans_published_table_once(warehouse, folder, gold_lines, lines):
    gold_lines.append(lines((1, 20250109, 1)), keys=["id"])
    publish_gold(warehouse, folder / "bi")
    assert (
        get_physical_plan(summarize_published_months(warehouse, folder / "bi")).count(
            "ReadSchema"
        )
        == 1
    )


def test_report_counts_duplicate_and_null_keys_once_per_month(
    warehouse, folder, tmp_path, settings, gold_lines, lines
):
    settings("spark.sql.files.maxRecordsPerFile", 2)
    january_rows = [
        (key, 20250109, quantity) for key in (1, None) for quantity in (2, 2, None)
    ]
    gold_lines.append(
        lines(*january_rows, (1, 20250209, None), (1, None, 5)), keys=["id"]
    )
    publish_gold(warehouse, folder / "bi")

    def get_first_file_name(month: str) -> str:
        return min(
            file.name for file in tmp_path.glob(f"bi/*/month_id={month}/*.parquet")
        )

    assert collect_sorted(
        summarize_published_months(warehouse, folder / "bi").drop("table_name")
    ) == [
        (202501, 6, 2, 8, get_first_file_name("202501")),
        (202502, 1, 1, None, get_first_file_name("202502")),
        (None, 1, 1, 5, get_first_file_name("__HIVE_DEFAULT_PARTITION__")),
    ]


def test_report_has_no_rows_for_empty_table(warehouse, folder, gold_lines, lines):
    gold_lines.append(lines(), keys=["id"])
    publish_gold(warehouse, folder / "bi")
    assert collect_sorted(summarize_published_months(warehouse, folder / "bi")) == []


@pytest.fixture
def republish(spark, warehouse, folder, tmp_path, gold_lines):
    """Provide a helper that publishes order lines, verifies them and returns the changed months."""

    def publish() -> set[str]:
        table_path = tmp_path / "bi" / "order_items"
        gold_df = gold_lines.read()
        files_before = files_by_month(table_path)
        publish_gold(warehouse, folder / "bi")
        published_df = (
            spark.read.schema(gold_df.schema).parquet(str(table_path)).drop("month_id")
        )
        assert collect_sorted(published_df) == collect_sorted(gold_df)
        return {
            month
            for month, _ in files_before.items() ^ files_by_month(table_path).items()
        }

    return publish


def test_changed_partitions_are_detected_without_reading_published_files(
    gold_lines, lines, republish, monkeypatch
):
    monkeypatch.delattr(publishing, "_read_published")
    initial_rows = [(month, 20250009 + 100 * month, 1) for month in range(1, 6)]
    gold_lines.merge(lines(*initial_rows, (None, None, None)), MERGE_BY_ID)
    republish()

    # January's row is resent, February's is updated then reverted, June's is inserted then deleted.
    gold_lines.merge(
        lines(initial_rows[0], (2, 20250209, 9), (6, 20250609, 1), (None, None, 1)),
        MERGE_BY_ID,
    )
    gold_lines.compact(["date_id"])
    # March's row moves to July, and April's is deleted.
    updates_df = lines(initial_rows[1], (3, 20250709, 1))
    gold_lines.merge(
        updates_df,
        MERGE_BY_ID,
        covers=lambda target_df: target_df.filter("id IN (4, 6)"),
    )
    assert republish() == {"202503", "202504", "202507", "__HIVE_DEFAULT_PARTITION__"}

    gold_lines.merge(lines(), MERGE_BY_ID)
    assert republish() == set()
    gold_lines.merge(
        lines(initial_rows[0], initial_rows[4]).selectExpr(
            "*", "nullif(id, 1) AS added"
        ),
        MERGE_BY_ID,
    )
    assert republish() == {"202505"}


def test_republish_overwrites_reverted_change_after_partial_publish(
    gold_lines, lines, republish, monkeypatch
):
    gold_lines.merge(lines((1, 20250109, 1)), MERGE_BY_ID)
    republish()
    gold_lines.merge(lines((1, 20250109, 2)), MERGE_BY_ID)
    original_swap = publishing._swap

    def swap_and_fail(*folders) -> None:
        original_swap(*folders)
        raise OSError("disk")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk"):
        patch.setattr(publishing, "_swap", swap_and_fail)
        republish()
    gold_lines.merge(lines((1, 20250109, 1)), MERGE_BY_ID)
    assert republish() == {"202501"}
