"""Split raw rows into accepted and quarantined rows, recording the reasons for each rejection."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.feeds import ORDER_ITEMS, Feed
from tallyhouse.functions.columns import any_of, concat_matching_names
from tallyhouse.functions.parsing import read_date, read_int
from tallyhouse.layers.facts import ITEMS
from tallyhouse.session import run_concurrently
from tallyhouse.warehouse import Warehouse

MISSING_KEY = "missing_key"

# Maps each declared type to its parser and the rule that an unparseable value violates.
_TYPE_PARSERS = {"int": (read_int, "not_integer"), "date": (read_date, "not_date")}

# Error codes for unparseable values in the numeric columns of an order line.
NUMERIC_ERROR_CODES = {
    "quantity": "bad_quantity",
    "unit_price": "bad_price",
    "discount_pct": "bad_discount",
}


@dataclass(frozen=True)
class Sorted:
    """A validation result. Every input row is in exactly one of the two DataFrames."""

    accepted: DataFrame
    quarantined: DataFrame

    def store(self, warehouse: Warehouse, name: str) -> "Sorted":
        """Overwrite and reload the audit tables ``<name>_accepted`` and ``<name>_quarantine``."""

        def write_audit_table(output: tuple[str, DataFrame]) -> DataFrame:
            suffix, df = output
            table = warehouse.audit(f"{name}_{suffix}")
            table.replace(df)
            return table.read()

        outputs = {"accepted": self.accepted, "quarantine": self.quarantined}
        return Sorted(
            *run_concurrently(warehouse.spark, write_audit_table, outputs.items())
        )


def enforce_schema(raw_df: DataFrame, feed: Feed) -> Sorted:
    """Validate an all-string dimension export against its declared schema.

    Accepted rows are cast to their declared types. Quarantined rows keep their raw values and list
    each violation in ``faults``. String keys must be non-null and typed values must be parseable.
    """
    typed_cols, violations = {}, []
    for name, type_name in feed.types.items():
        if type_name in _TYPE_PARSERS:
            parse, rule = _TYPE_PARSERS[type_name]
            typed_cols[name] = parse(F.col(name))
            violations.append(
                _violation_struct(
                    name, rule, F.col(name).isNotNull() & typed_cols[name].isNull()
                )
            )
        elif name in feed.keys:
            violations.append(
                _violation_struct(name, MISSING_KEY, F.col(name).isNull())
            )
    is_invalid = F.coalesce(*violations).isNotNull()
    return Sorted(
        accepted=raw_df.filter(~is_invalid).withColumns(typed_cols),
        quarantined=raw_df.filter(is_invalid).withColumn(
            "faults", F.array_compact(F.array(*violations))
        ),
    )


def _violation_struct(column: str, rule: str, is_violated: Column) -> Column:
    return F.when(
        is_violated,
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.col(column).alias("raw_value"),
        ),
    )


def count_violations(quarantined: DataFrame) -> DataFrame:
    """Count a dimension's quarantined rows by column, rule and invalid value."""
    violations = quarantined.select(F.inline("faults"))
    return violations.groupBy(*violations.columns).agg(F.count("*").alias("row_count"))


def validate_order_items(raw_df: DataFrame) -> Sorted:
    """Quarantine order lines with a missing key or a number that silver would convert to null."""
    cleaned_cols = ITEMS.column_rules()
    violations = {MISSING_KEY: any_of(F.col(key).isNull() for key in ORDER_ITEMS.keys)}
    for column, error_code in NUMERIC_ERROR_CODES.items():
        violations[error_code] = (
            F.col(column).isNotNull() & cleaned_cols[column].isNull()
        )
    is_invalid = any_of(violations.values())
    return Sorted(
        accepted=raw_df.filter(~is_invalid),
        quarantined=raw_df.filter(is_invalid).withColumn(
            "reasons", concat_matching_names(violations)
        ),
    )
