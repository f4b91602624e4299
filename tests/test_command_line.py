"""End-to-end tests of the warehouse CLI, using synthetic CSV files."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main
from tallyhouse.layers.views import Views
from tallyhouse.reports.catalog import REPORTS
from tallyhouse.session import run_concurrently
from tests.support import sort_rows

ITEMS_HEADER = "order_id,item_seq,dt,customer_id,product_id,quantity,unit_price,discount_pct,tax_amount"
PRODUCTS_HEADER = "product_id,sku,category_code,brand_code,material,weight_grams,length_cm,rating_count"

FIRST_DELIVERY = {
    "brands/all.csv": ["brand_code,brand_name,category_code", "B-1, Ash ,TOYS"],
    "categories/all.csv": ["category_code,category_name", "toy,Toys", "TOY,Toys"],
    "customers/all.csv": [
        "customer_id,phone,country_code,country,state",
        "c1,,IN,India,MH",
    ],
    "calendar/all.csv": [
        "date,year,day_name,quarter,week_of_year",
        "2025-01-04,2025,Saturday,1,1",
    ],
    "products/all.csv": [PRODUCTS_HEADER, 'p1,s1,toy,b1,Ruber,20g,"1,5",-3'],
    "order_items/1.csv": [
        ITEMS_HEADER,
        "1,1,2025-01-04,c1,p1,Two,$10,10%,1",
        "1,1,2025-01-04,,,9,1,0,0",
    ],
    "order_returns/1.csv": [
        "order_id,order_dt,return_ts",
        "1,2025-01-04,2025-01-24 09:00:00",
    ],
    "order_shipments/1.csv": [
        "shipment_id,order_id,order_dt,carrier",
        "7,1,2025-01-04,delhivery",
    ],
}
SECOND_DELIVERY = {
    "order_items/2.csv": [f"note,{ITEMS_HEADER}", "gift,2,1,2025-01-05,c1,p1,1,5,0,0"],
    "order_shipments/2.csv": FIRST_DELIVERY["order_shipments/1.csv"],
}


class Workspace:
    """A landing directory and a warehouse under one root directory."""

    def __init__(self, root: Path):
        self.root = root
        self.landing = ["--landing", f"{root}/landing"]
        self.places = [
            "--tables",
            f"{root}/tables",
            "--checkpoints",
            f"{root}/checkpoints",
        ]

    def deliver(self, files: dict[str, list[str]]) -> None:
        for name, lines in files.items():
            path = self.root / "landing" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text("\n".join(lines))

    def run(self, *args: str) -> list[tuple]:
        output = self.root / f"output-{len(list(self.root.glob('output-*')))}"
        main([*args, *self.places, "--output", str(output)])
        return sort_rows(
            tuple(row.values()) for row in pq.read_table(output).to_pylist()
        )

    def load(self) -> dict[str, int]:
        return {
            f"{layer}_{name}": count
            for layer, name, count in self.run("load", *self.landing)
        }


@pytest.fixture
def site(spark, tmp_path):
    workspace = Workspace(tmp_path)
    workspace.deliver(FIRST_DELIVERY)
    return workspace


def test_warehouse_lifecycle(site, capsys):
    counts = site.load()
    assert len(counts) == 23
    assert counts == dict.fromkeys(counts, 1) | {
        "bronze_categories": 2,
        "bronze_order_items": 2,
    }
    assert site.load() == counts

    site.deliver(SECOND_DELIVERY)
    updated_tables = ["silver_order_items", "gold_order_items", "gold_daily_summary"]
    bronze_counts = {"bronze_order_items": 3, "bronze_order_shipments": 2}
    assert site.load() == counts | dict.fromkeys(updated_tables, 2) | bronze_counts
    daily_sql = "SELECT date_id, total_amount FROM gold_daily_summary"
    assert site.run("sql", daily_sql) == [(20250104, 19.0), (20250105, 5.0)]
    assert site.run("report", "top-brands") == [(None, 1, "Ash", 24.0, 3)]
    assert site.run("show", "audit", "categories_findings") == [("TOY", 2, 1)]
    assert len(site.run("show", "gold", "order_items", "--version", "0")) == 1
    assert ("phone", 1, 1, 0, 1.0) in site.run("profile", "bronze", "customers")

    layouts = {row[:2]: row[3] for row in site.run("compact")}
    assert (layouts["order_items", "before"], layouts["order_items", "after"]) == (2, 1)

    site.run("rebuild", "order_items", "--apply-corrections")
    unused_paths = site.run("unused")
    assert unused_paths
    for (path,) in unused_paths:
        shutil.rmtree(path)
    assert site.run("sql", daily_sql) == [(20250104, 9.0), (20250105, 5.0)]

    site.run("withdraw", "order_items", "2.csv", "--apply-corrections")
    assert ("order_items", 202501, 1) in site.run(
        "publish", "--to", f"{site.root}/published"
    )
    published = pq.read_table(site.root / "published/daily_summary")
    assert published["total_amount"].to_pylist() == [9.0]

    main(["show", "gold", "dim_products", *site.places])
    assert "Rubber" in capsys.readouterr().out


def test_inspects_landing_files_before_load(site):
    site.deliver(SECOND_DELIVERY)

    def inspect(check):
        return site.run("inspect", check, *site.landing)

    assert inspect("headers") == [("order_items", "2.csv", "note", "", False, 1)]
    assert inspect("rescued") == [
        ("order_items", "note", "unknown_column", 1, 1, "2.csv", "gift")
    ]
    assert inspect("copies") == [("order_shipments", "2.csv", "1.csv", 2)]
    assert ("order_items", "dt", "1.csv", "date", "date", 3, 0) in inspect("schemas")


def test_catalog_reports_accept_their_declared_input_tables(spark, empty_archive):
    def get_report_columns(name):
        report, tables = REPORTS[name]
        return report(*map(Views(spark, empty_archive).gold, tables)).columns

    assert all(run_concurrently(spark, get_report_columns, REPORTS))
