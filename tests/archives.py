"""Small test archives. All names, phone numbers and malformed values are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse import feeds

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_NEXT_PRODUCT_COLUMNS = [c for c in feeds.PRODUCTS.columns if c != "size"] + [
    "origin_country"
]
_LANDING_TYPES = {"row_id": "bigint", "landed_on": "date"}
_CHANGE_FEED_TYPES = {
    "change_id": "bigint",
    "commit_version": "bigint",
    "change_type": "string",
}
_NUMERIC_TYPES = {"quantity": "int", "unit_price": "double", "discount_pct": "double"}

TABLE_TYPES = {
    **{
        f"raw_{f.name}": dict.fromkeys(f.columns, "string")
        for f in feeds.DIMENSION_FEEDS
    },
    **{f"raw_{f.name}": _LANDING_TYPES | f.types for f in feeds.FACT_FEEDS},
    "raw_products_next": dict.fromkeys(_NEXT_PRODUCT_COLUMNS, "string"),
    "landing_lines": {"line_id": "bigint"}
    | dict.fromkeys(["feed", "file_name", "line_text"], "string"),
    "order_item_changes": _CHANGE_FEED_TYPES | feeds.ORDER_ITEMS.types | _NUMERIC_TYPES,
}

FIRST_DAY = date(2025, 5, 20)


def write_archive(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write a Parquet archive. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(exist_ok=True)
    for name, types in TABLE_TYPES.items():
        schema = pa.schema(
            {column: _ARROW_TYPES[dtype] for column, dtype in types.items()}
        )
        arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


_DAYS = [day(n) for n in range(0, 75, 3)] + [date(1970, 1, 1), date(2024, 6, 15), None]
_DAY_TEXTS = [str(day(n)) for n in range(0, 30, 4)] + [
    *[f" {day(1)} ", "2025-02-30", "2025-6-1", "01/06/2025", f"{day(2)}\n", "", None]
]
_CUSTOMERS = (
    [f"C{n}" for n in range(25)]
    + ["GUEST"] * 10
    + ["c1", "C1 ", "Ünal", "😀", "ｚ", None]
)
_PRODUCTS = [f"P{n}" for n in range(14)] + ["P0", "P1", "P2"] * 4 + ["p1", "é", None]
_CATEGORIES = ["toy", "TOY", "TOYS", "BKS", "BOOKS", "books", "GRCY", "GROCERY"]
_CATEGORIES += [" toy", "odd", None]
_BRANDS = ["B1", "B2", "B3", "B4", "b1", " B-2!", "B_3", "***", "Bé4", None]
_INTEGERS = ["1", "2", "4", "2025", "-3", " 7 ", "007", "-0"]
_INTEGERS += ["+1", "1.0", "1234567890", "x", "", None]

_PRODUCT_VALUES = {
    "product_id": _PRODUCTS + ["unsold", "P20", "P21", "P22"],
    "sku": ["s", "s", "s", None],
    "category_code": _CATEGORIES,
    "brand_code": _BRANDS + ["B1", "b2", "b3"],
    "color": ["red", "red", None],
    "size": ["L", None],
    "material": [
        "Coton",
        "Cotton",
        "coton",
        "Alumium",
        "Ruber",
        'a, "b"\nc',
        " ",
        "\\",
        None,
    ],
    "weight_grams": ["250g", " 9 g", "g10g", "1.5kg", "250G", "-4g", "", None],
    "length_cm": [
        "12,5",
        "12.50",
        "9",
        "100",
        "30cm",
        "1,2,3",
        ".5",
        "1e3",
        "NaN",
        None,
    ],
    "width_cm": ["1", None],
    "height_cm": [" 2", None],
    "rating_count": _INTEGERS,
    "origin_country": ["IN", None],
}
_LINE_VALUES = {
    "order_id": [*range(90), *[7] * 20, -1, 2**62, None],
    "item_seq": [1, 1, 2, 3, 4, 5, 6, -1, None],
    "dt": _DAYS,
    # Includes times in New York's DST gap and overlap.
    "order_ts": [datetime(2025, 3, 9, 2, 30), datetime(2025, 11, 2, 1, 59, 59), None]
    + [datetime(2025, 6, 1, hour, 0) for hour in (0, 9, 23)],
    "customer_id": _CUSTOMERS + ["stranger"],
    "product_id": _PRODUCTS + ["unlisted"],
    "quantity": ["1", "2", "3", "5"] * 4
    + ["Two", "two", " Two", "0", "-1", " 3 ", "1.0", "3\n", "", None],
    "unit_price": ["700", "$19.99", "5.25"] * 5
    + ["$ 5$", "-2.5", "0", "1,299.00", "£3", "1e2", "", None],
    "unit_price_currency": ["INR"] * 8 + ["USD", "USD", "inr", None],
    "discount_pct": ["7%", "0%", "12.5"] * 5
    + ["%5%", "100%", "120%", "-5%", "ten", None],
    "tax_amount": [1.5, 0.0, 20.25] * 4 + [-1.0, -0.0, None],
    "channel": ["web", "app", "web", "app", "WEB", "app ", "kiosk", None],
    "coupon_code": [None, None, "SAVE", " save ", "", "  ", '5", off', "É\t"],
}
_VALUES = {
    "raw_brands": {
        "brand_code": _BRANDS,
        "brand_name": [" Ash ", "Birch", "Cedar\t", "Élan", "Not Available", None],
        "category_code": _CATEGORIES + ["TOYS", "BOOKS", "GRCY"] * 3,
    },
    "raw_categories": {
        "category_code": _CATEGORIES[:7] + [None],
        "category_name": ["Toys", "É", None],
    },
    "raw_customers": {
        "customer_id": _CUSTOMERS + [f"idle{n}" for n in range(20)],
        "phone": [f"+999-{n}" for n in range(30)]
        + [f"(999) {n}" for n in range(30)]
        + ["000", "0-0", "none", "", "٣", None, None] * 3,
        "country_code": ["IN", None],
        "country": ["India", "India", "Canada"]
        + ["United Arab Emirates", "United Arab Emirated", None],
        "state": ["MH", "KA", "IL", "DU", "mh", "MH ", None],
    },
    "raw_calendar": {
        "date": [str(day(n)) for n in range(0, 60, 3)] + _DAY_TEXTS,
        "year": ["2025"] * 20 + _INTEGERS,
        "day_name": [
            "SATURDAY",
            "sUNDAY",
            "monday",
            " sunday",
            "boxing  day",
            "mid-week",
            None,
        ],
        "quarter": _INTEGERS,
        "week_of_year": _INTEGERS,
    },
    "raw_products": _PRODUCT_VALUES,
    "raw_products_next": _PRODUCT_VALUES,
    "raw_order_items": _LINE_VALUES,
    "raw_order_returns": {
        "order_id": [*range(0, 100, 3), 7, 7, 7, None],
        "order_dt": [str(day(0))] * 20 + _DAY_TEXTS,
        "return_ts": [
            f"{day(n)}{sep}10:00:00" for n in (-2, 15, 16, 30, 31) for sep in " T"
        ]
        + [
            f" {day(15)} 23:59:59 ",
            f"{day(3)} 24:00:00",
            f"{day(3)}",
            "2025-03-09 02:30:00",
            None,
        ],
        "reason": ["late", " LATE ", "late\t", "zu groß"]
        + ['said "no",\nthen left', "a\r\nb", "", None],
    },
    "raw_order_shipments": {
        "shipment_id": [1, 2, 3, None],
        "order_id": [*range(20, 100), *[7] * 20, None],
        "order_dt": _DAY_TEXTS,
        "carrier": [
            " bluedart ",
            "Delhivery",
            "delhivery\t",
            "Ecom Express",
            "Zéphira",
            None,
        ],
    },
    "order_item_changes": _LINE_VALUES
    | {
        "commit_version": [*range(0, 60, 4), 30, 31],
        "change_type": ["insert", "update_preimage", "update_postimage", "delete"] * 3
        + ["INSERT"],
        "order_id": [*range(12), 7, 7, 7, 7, None],
        "quantity": [1, 2, 3, -1, None],
        "unit_price": [700.0, 19.99, 5.25, None],
        "discount_pct": [7.0, 0.0, 12.5, None],
    },
}
_ROW_COUNTS = {
    "raw_brands": 16,
    "raw_categories": 14,
    "raw_order_items": 700,
    "order_item_changes": 400,
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables with low-cardinality, skewed keys, many conflicts and unordered row IDs."""
    rng = random.Random(seed)
    tables = {
        name: [
            _random_row(rng, column_choices) for _ in range(_ROW_COUNTS.get(name, 100))
        ]
        for name, column_choices in _VALUES.items()
    }
    for rows in tables.values():
        rows.extend(dict(row) for row in rng.sample(rows, len(rows) // 8))
        for row, row_id in zip(rows, rng.sample(range(-50, 5000), len(rows))):
            row.update(
                row_id=row_id, change_id=row_id, landed_on=day(rng.randrange(50))
            )
    tables["raw_products_next"] = (
        tables["raw_products_next"][:12] + tables["raw_products"][:50]
    )
    return tables | {"landing_lines": _landing_lines(rng)}


def _random_row(rng: random.Random, column_choices: dict[str, list]) -> dict:
    return {column: rng.choice(choices) for column, choices in column_choices.items()}


def _landing_lines(rng: random.Random) -> list[dict]:
    unknown_feed_lines = ["n,when", "1,2025-01-01T10:00:00", "2.5,2025-01-01 11:00:00"]
    malformed_lines = ["", " ", ",", '""', '1,"open', '2,5" x']
    files = {("other_feed", "a.csv"): unknown_feed_lines}
    for feed in feeds.FACT_FEEDS:
        columns = feed.columns
        headers = {
            "01.csv": columns,
            "02 b+c%20[é].csv": rng.sample(columns, len(columns)),
            "03.csv": [*columns, "note", "order_id", "a,b"],
            "04.csv": [*columns[1:-1], columns[-1].title(), ""],
            "05.csv.tmp": columns,
            "06.CSV": columns,
            "01/at 10:00.csv": columns,
            "Z=1.csv": [*columns, "never_filled"][::-1],
        }
        for name, header in headers.items():
            body = [_landing_line(rng, feed, header) for _ in range(25)]
            files[feed.name, name] = [csv_line(header), *body, *malformed_lines]
        original = files[feed.name, "01.csv"]
        files[feed.name, "01.csv.again.csv"] = original
        files[feed.name, "01_swapped.csv"] = [
            original[0],
            original[2],
            original[1],
            *original[3:],
        ]
        files[feed.name, "01_cut.csv"] = original[:-1]
        files[feed.name, "07.csv"] = [csv_line([*columns, "only_in_header"])]
    # Interleave the lines of all files and assign increasing, non-contiguous line IDs.
    file_keys = [file_key for file_key, lines in files.items() for _ in lines]
    rng.shuffle(file_keys)
    line_iters = {file_key: iter(lines) for file_key, lines in files.items()}
    return [
        dict(
            line_id=3 * i - 40,
            feed=feed,
            file_name=name,
            line_text=next(line_iters[feed, name]),
        )
        for i, (feed, name) in enumerate(file_keys)
    ]


def _landing_line(rng: random.Random, feed: feeds.Feed, header: list[str]) -> str:
    row = _random_row(rng, _VALUES[f"raw_{feed.name}"]) | {"never_filled": None}
    invalid_values = ["x", " 1", "1.5", "3000000000", "9" * 20]
    invalid_values += ["2025-02-30", "2025-06-01T10:00:00", "a=b;c"]
    values = [
        (
            rng.choice(invalid_values)
            if name not in row or rng.random() < 0.06
            else row[name]
        )
        for name in header
    ]
    values = rng.choice([values] * 8 + [values[:2], [*values, "", 'say "hi", ok']])
    fields = ["" if value is None else str(value) for value in values]
    return csv_line([field.replace("\n", " ").replace("\r", " ") for field in fields])


def csv_line(values: list[str]) -> str:
    """Format values as one CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")
