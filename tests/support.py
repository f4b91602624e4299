"""Helpers for comparing results."""

import contextlib
import io
import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def connect(archive_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the archive."""
    connection = duckdb.connect()
    for path in Path(archive_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including operator details."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sort_rows(tuple(row) for row in df.collect())


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls last. Floats only break ties, as rounding errors could reorder rows."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (v is None, 0 if v is None or isinstance(v, float) else v) for v in row
        ]
        return exact_key, [v for v in row if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    actual: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that an Arrow table has the same columns and rows as the SQL query result."""
    expected = connection.sql(sql).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def _to_tuples(table: pa.Table):
    return zip(*[column.to_pylist() for column in table.columns])


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
