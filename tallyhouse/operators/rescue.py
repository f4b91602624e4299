"""Apply a fixed schema to CSV records by header name, keeping mismatched fields as rescued data."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import any_of, named
from tallyhouse.functions.parsing import parse_strict

WRONG_TYPE = "wrong_type"
UNKNOWN_COLUMN = "unknown_column"
SURPLUS_FIELD = "surplus_field"

RESCUED_TYPE = "array<struct<name: string, value: string, cause: string>>"


def with_header_layout(files_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Precompute the ``header`` layout that ``apply_schema`` needs, once per file.

    ``slots`` holds the 0-based index of each declared column's first occurrence, or -1 if missing.
    """
    positions = F.array(*[F.array_position("header", name) - 1 for name in types]).cast(
        "array<int>"
    )
    return files_df.withColumn("slots", positions).withColumn(
        "has_unknown_names", F.size("header") > F.size(F.array_remove("slots", -1))
    )


def apply_schema(records_df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse ``fields`` into typed columns using the source file's ``header`` and its layout.

    Other columns of ``records_df`` are preserved. The new ``rescued`` column lists, in field
    order, each non-empty field that has the wrong type, has an unknown or duplicate column name,
    or has no corresponding header entry. It is null if no fields were rescued.
    """
    fields = F.col("fields")
    header = F.col("header")
    slots = F.col("slots")
    positions = {name: F.get(slots, index) for index, name in enumerate(types)}
    raw_cols = {name: f"_text_{index}" for index, name in enumerate(types)}
    has_value = {name: F.col(raw_cols[name]) != "" for name in types}
    # Use a separate projection per step so that each field is extracted and parsed only once.
    typed_df = records_df.withColumns(
        {raw_cols[name]: F.get(fields, positions[name]) for name in types}
    )
    typed_df = typed_df.withColumns(
        {
            name: F.when(
                has_value[name], parse_strict(F.col(raw_cols[name]), types[name])
            )
            for name in types
        }
    )

    # Per-field inspection is slow, so skip it for records that clearly match the schema.
    type_mismatches = {
        n: has_value[n] & named(n).isNull() for n in types if types[n] != "string"
    }
    has_extra_fields = F.col("has_unknown_names") | (F.size(fields) > F.size(header))
    mismatch_positions = F.array(
        *[
            F.when(is_mismatch, positions[name])
            for name, is_mismatch in type_mismatches.items()
        ]
    )
    rescue_candidate = F.struct(
        fields, header, slots, mismatch_positions.cast("array<int>").alias("misfits")
    )
    return (
        typed_df.withColumn(
            "_suspect",
            F.when(
                has_extra_fields | any_of(type_mismatches.values()), rescue_candidate
            ),
        )
        .withColumn("rescued", _rescued_fields(F.col("_suspect")))
        .withColumn("rescued", F.when(F.size("rescued") > 0, F.col("rescued")))
        .drop(
            "fields",
            "header",
            "slots",
            "has_unknown_names",
            "_suspect",
            *raw_cols.values(),
        )
    )


def _rescued_fields(record: Column) -> Column:
    def classify_field(value: Column, index: Column) -> Column:
        cause = (
            F.when(index >= F.size(record["header"]), SURPLUS_FIELD)
            .when(~F.array_contains(record["slots"], index), UNKNOWN_COLUMN)
            .when(F.array_contains(record["misfits"], index), WRONG_TYPE)
        )
        name = F.coalesce(F.get(record["header"], index), F.concat(F.lit("_c"), index))
        return F.struct(name.alias("name"), value.alias("value"), cause.alias("cause"))

    return F.filter(
        F.transform(record["fields"], classify_field),
        lambda field: field["cause"].isNotNull() & (field["value"] != ""),
    )


def rescued_as_text(rescued_json: Column) -> Column:
    """Format JSON-encoded rescued fields as ``name=value;name=value``."""
    fields = F.from_json(rescued_json, RESCUED_TYPE)
    return F.array_join(
        F.transform(fields, lambda f: F.concat_ws("=", f["name"], f["value"])), ";"
    )


def recover_columns(
    df: DataFrame, rescued_json: Column, types: Mapping[str, str]
) -> DataFrame:
    """Backfill columns from fields rescued as unknown columns, without rereading source files.

    This recovers columns that appeared in files before being added to the schema, and columns
    whose header differed in case. Existing non-null values are preserved.
    """
    fields = F.from_json(rescued_json, RESCUED_TYPE)

    def recover_column(name: str) -> Column:
        matching_fields = F.filter(
            fields,
            lambda f: (f["cause"] == UNKNOWN_COLUMN)
            & (F.lower(f["name"]) == name.lower()),
        )
        value = parse_strict(F.get(matching_fields, 0)["value"], types[name])
        return F.coalesce(name, value) if name in df.columns else value

    return df.withColumns({name: recover_column(name) for name in types})
