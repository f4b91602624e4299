"""Tests for CSV ingestion. All file contents, including malformed records, are synthetic."""

import json
import os
import random
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyhouse.bookkeeping import drop_metadata_columns
from tallyhouse.layers.facts import ITEMS, RETURNS
from tallyhouse.operators.rescue import recover_columns, rescued_as_text
from tallyhouse.quality import landing_checks
from tallyhouse.sources import broken_records
from tallyhouse.sources.csv_exports import read_export, write_export
from tallyhouse.sources.file_replay import FileReplay, archived_name
from tallyhouse.sources.landing import LandingFolder
from tallyhouse.streaming.fact_job import FactJob
from tallyhouse.streaming.runner import ProgressMismatch
from tallyhouse.warehouse import BRONZE
from tests.archives import csv_line
from tests.support import assert_same_rows, make_df, collect_sorted

HEADER = "order_id,order_dt,return_ts,reason"
LINE_SCHEMA = "feed string, file_name string, line_id long, line_text string"
EDGE_CASE_TEXTS = [" padded ", 'a "b", c', "one\ntwo", "one\r\ntwo", "cr\r", "\n\n"]
EDGE_CASE_TEXTS += ['"', "\\", '\\"', "#", "é😀", "\t"]


@pytest.fixture
def job(warehouse):
    return FactJob(warehouse, RETURNS)


@pytest.fixture
def landing(folder):
    (folder / "land ing").make_folder()
    return LandingFolder(folder / "land ing")


@pytest.fixture
def deliver(tmp_path, landing):
    def write_file(name: str, *lines: str, end: str = "\n"):
        path = tmp_path / "land ing" / name
        path.write_bytes("".join(line + end for line in lines).encode())
        return path

    return write_file


def collect_loaded_rows(job, *columns):
    ordered_df = job.table(BRONZE).read().orderBy("arrival")
    return [tuple(row) for row in ordered_df.select(*columns).collect()]


def test_loads_each_file_exactly_once(job, landing, deliver):
    job.load_bronze(landing)
    assert collect_loaded_rows(job, "order_id") == []

    deliver("a.csv", HEADER, "1,,,x", "1,,,x")
    deliver("a.csv.tmp", HEADER, "9,,,unfinished")
    job.load_bronze(landing)
    os.utime(deliver("b.csv", HEADER, "2,,,copied with its old time"), (0, 1e9))
    deliver("c.csv", HEADER)
    job.load_bronze(replace(landing, files_per_batch=1))
    version = job.table(BRONZE).commit().version
    job.load_bronze(landing)

    assert job.table(BRONZE).commit().version == version
    assert collect_loaded_rows(job, "source_file", "order_id") == [
        ("a.csv", 1),
        ("a.csv", 1),
        ("b.csv", 2),
    ]
    assert job.table(BRONZE).read().filter("ingested_at IS NULL").isEmpty()
    ledger_df = job.file_ledger.read().select("source_file", "line_count")
    assert collect_sorted(ledger_df) == [("a.csv", 3), ("b.csv", 2), ("c.csv", 1)]


def test_rescues_schema_mismatches_as_json(job, landing, deliver):
    header = "\N{BYTE ORDER MARK}reason,note,order_id,reason"
    deliver("a+b %.csv", header, 'late,"x;y=""z""",one,again,more', end="\r\n")
    job.load_bronze(landing)
    columns = ["source_file", "order_id", "reason", "rescued_data"]
    ((source_file, order_id, reason, rescued),) = collect_loaded_rows(job, *columns)
    assert (source_file, order_id, reason) == ("a+b %.csv", None, "late")
    assert [tuple(field.values()) for field in json.loads(rescued)] == [
        ("note", 'x;y="z"', "unknown_column"),
        ("order_id", "one", "wrong_type"),
        ("reason", "again", "unknown_column"),
        ("_c4", "more", "surplus_field"),
    ]


def test_recovers_rescued_fields_as_columns(job, landing, deliver):
    deliver(
        "a.csv",
        "order_id,reason,Reason,kg",
        "1,kept,other,2.5",
        "2,,found,heavy",
        "x,,,",
    )
    job.load_bronze(landing)
    column_types = {"order_id": "bigint", "reason": "string", "kg": "double"}
    recovered_df = recover_columns(
        job.table(BRONZE).read(), F.col("rescued_data"), column_types
    )
    expected = [(1, "kept", 2.5), (2, "found", None), (None, None, None)]
    assert collect_sorted(recovered_df.select(*column_types)) == expected


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_parses_multiline_records_across_input_splits(
    job, landing, deliver, settings, end
):
    settings("spark.sql.files.maxPartitionBytes", 150)
    rng = random.Random(end)
    records = [
        (n, rng.choice([*EDGE_CASE_TEXTS, "plain", "long\n" * 90])) for n in range(80)
    ]
    deliver(
        "a.csv",
        "order_id,reason",
        *[csv_line(list(record)) for record in records],
        end=end,
    )
    job.load_bronze(replace(landing, multiline=True))
    expected = [(*record, None) for record in records]
    assert collect_loaded_rows(job, "order_id", "reason", "rescued_data") == expected


def test_unbalanced_quote_does_not_corrupt_other_lines(job, landing, deliver):
    deliver("a.csv", "order_id,reason", '1,"open', "2,fine")
    job.load_bronze(landing)
    assert collect_loaded_rows(job, "order_id", "reason") == [(1, '"open'), (2, "fine")]
    assert collect_sorted(job.file_ledger.read().select("open_quotes")) == [(1,)]


@pytest.mark.parametrize("split_bytes", [25, 1 << 20])
def test_parses_file_with_unbalanced_quotes_and_multiline_records(
    job, landing, deliver, settings, monkeypatch, split_bytes
):
    settings("spark.sql.files.maxPartitionBytes", split_bytes)
    monkeypatch.setattr(broken_records, "MOST_RECORD_LINES", 4)
    reasons = ['5" crack', "fine", '"one\ntwo"', '"never closed', "fine", '"a, b"']
    reasons += [
        '"cut short',
        '"three\n""3""\nlines"',
        '"open too long',
        "x",
        "x",
        "x",
        '7"',
    ]
    reasons += ['"open at the end', "x"]
    deliver(
        "a.csv",
        "order_id,reason",
        *[f"{n},{reason}" for n, reason in enumerate(reasons)],
    )
    deliver("b.csv", "order_id,reason", '99,9"')
    job.load_bronze(replace(landing, multiline=True))
    parsed_reasons = {2: "one\ntwo", 5: "a, b", 7: 'three\n"3"\nlines', 99: '9"'}
    assert collect_loaded_rows(job, "order_id", "reason") == list(
        (dict(enumerate(reasons)) | parsed_reasons).items()
    )


@pytest.mark.parametrize("lost", ["bronze_folder", "checkpoints"])
def test_load_fails_if_bronze_table_or_checkpoint_is_missing(
    job, landing, deliver, folder, lost
):
    deliver("a.csv", HEADER, "1,,,x")
    job.load_bronze(landing)
    mismatched_job = FactJob(
        replace(job.warehouse, **{lost: folder / "empty"}), RETURNS
    )
    with pytest.raises(ProgressMismatch):
        mismatched_job.load_bronze(landing)


def test_replay_splits_large_file_evenly_despite_line_id_gaps(spark, job):
    lines = ["reason,order_id", *[f"r,{n}" for n in range(50)]]
    rows = [
        ("returns", name, start + n + 10**12 * (n >= 45), line)
        for n, line in enumerate(lines)
        for name, start in {"_a%20+/b.csv": 0, "b.txt": 100}.items()
    ]
    job.load_bronze(
        FileReplay(make_df(spark, rows[::-1], LINE_SCHEMA), lines_per_part=5).land(
            "returns"
        )
    )
    assert collect_sorted(job.file_ledger.read().select("line_count")) == [
        (2,),
        (5,),
        *[(6,)] * 9,
    ]
    expected = [("_a%20+/b.csv", n) for n in range(50)]
    assert (
        collect_loaded_rows(job, archived_name(F.col("source_file")), "order_id")
        == expected
    )


def test_schema_inference_keeps_first_inferred_type(spark, warehouse):
    schema_table = warehouse.audit("schemas")
    files = {
        "b.csv": ["order_id,kg", "1,2"],
        "a.csv": ["kg,order_id,day", "2.5,2,2025-01-31"],
    }
    for name, lines in files.items():
        lines_df = make_df(
            spark,
            [(RETURNS.name, name, *line) for line in enumerate(lines)],
            LINE_SCHEMA,
        )
        report_df = landing_checks.infer_schemas(lines_df, schema_table)
    drift_df = report_df.filter("misfit_count > 0").select(
        "column_name", "kept_type", "overall_type"
    )
    assert collect_sorted(drift_df) == [("kg", "bigint", "double")]


def test_inferred_types_propagate_to_gold(warehouse, landing, deliver):
    job = FactJob(warehouse, ITEMS)
    landing = replace(landing, infer_types=True)
    job.run(landing)
    header = "order_id,item_seq,order_ts,quantity,unit_price,Quantity,arrival"
    first_file = deliver("1.csv", header, "1,1.0,2025-03-09T02:30:00,2,0.00001,x,y")
    deliver("2.csv", header, "2,1,,Two,12345678,x,y", "3,1.5,,1,1,x,y")
    job.run(landing)
    first_file.write_text("other\ncolumns\n")
    deliver("3.csv", "quantity,item_seq,order_id,channel", "3,2,1,web")
    job.run(landing)

    bronze_types = [
        dtype for _, dtype in drop_metadata_columns(job.table(BRONZE).read()).dtypes
    ]
    assert bronze_types == [
        "bigint",
        "double",
        "timestamp_ntz",
        "bigint",
        "double",
        "string",
        "string",
    ]
    rescued = collect_loaded_rows(job, rescued_as_text(F.col("rescued_data")))
    assert rescued == [(None,), ("quantity=Two",), (None,), ("channel=web",)]
    columns = (
        "transaction_id",
        "seq_no",
        "transaction_ts",
        "quantity",
        "unit_price",
        "channel",
    )
    assert collect_sorted(warehouse.gold(ITEMS.name).select(*columns)) == [
        (1, 1, datetime(2025, 3, 9, 2, 30), 2, 0.00001, None),
        (1, 2, None, 3, None, None),
        (2, 1, None, None, 12345678.0, None),
    ]
    with pytest.raises(ProgressMismatch, match="inferred types"):
        job.run(replace(landing, infer_types=False))


def test_rescued_fields_report_ignores_bom_like_loader(spark):
    lines = ["\N{BYTE ORDER MARK}order_id,reason", "1,late"]
    lines_df = make_df(
        spark,
        [(RETURNS.name, "a.csv", *line) for line in enumerate(lines)],
        LINE_SCHEMA,
    )
    assert landing_checks.rescued_fields(lines_df).isEmpty()


def test_reads_single_multiline_export_in_multiple_partitions(
    tmp_path, folder, settings
):
    settings("spark.sql.files.maxPartitionBytes", 400)
    rows = [(str(n), "one\ntwo" if n % 50 == 0 else "plain") for n in range(200)]
    (tmp_path / "all.csv").write_text("\n".join(map(csv_line, [("a", "b"), *rows])))
    actual = read_export(folder).select("a", "b", F.spark_partition_id()).collect()
    assert_same_rows([row[:2] for row in actual], rows)
    assert len({row[2] for row in actual}) >= 4


def test_export_round_trip(spark, folder):
    rows = [(text, text) for text in [*EDGE_CASE_TEXTS, "x", "x", None, "null"]]
    export_df = make_df(spark, [*rows, ("", "y")], "a string, b string")
    write_export(export_df.repartition(3), folder / "export")
    result_df = read_export(folder / "export")
    assert_same_rows(
        collect_sorted(drop_metadata_columns(result_df)), [*rows, (None, "y")]
    )
    has_provenance = "source_file LIKE '%.csv' AND ingested_at IS NOT NULL"
    assert result_df.filter(has_provenance).count() == len(rows) + 1


def test_read_export_rejects_mismatched_headers(tmp_path, folder):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(ValueError, match="one header"):
        read_export(folder).collect()
