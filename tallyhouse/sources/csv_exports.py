"""Read and write full exports as folders of CSV files with headers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.bookkeeping import INGESTED_AT, SOURCE_FILE
from tallyhouse.functions.columns import named
from tallyhouse.functions.parsing import format_feed_value
from tallyhouse.sources.landing import LandingFolder, lines_with_split_info, with_fields
from tallyhouse.sources.storage import Location

# Standard CSV: embedded quotes are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_export(folder: Location, multiline: bool = True) -> DataFrame:
    """Read a folder's .csv files as raw strings with provenance columns. Empty values become null.

    Column names come from the header, which must be identical across all files. Large files are
    read in parallel, even when ``multiline`` allows line breaks in quoted fields.
    """
    scan = folder.spark.read.text(folder.pattern, lineSep="\n", pathGlobFilter="*.csv")
    records, splits = LandingFolder(folder, multiline).records(
        lines_with_split_info(scan)
    )
    header, max_header = splits.agg(F.min("header"), F.max("header")).first()
    if header is None or header != max_header:
        raise ValueError(
            f"the files in {folder} must have one header, not {header} and {max_header}"
        )
    columns = [
        F.nullif(F.get("fields", i), F.lit("")).alias(name)
        for i, name in enumerate(header)
    ]
    return with_fields(records, splits).select(
        *columns,
        F.col("path").alias(SOURCE_FILE),
        F.current_timestamp().alias(INGESTED_AT),
    )


def write_export(df: DataFrame, folder: Location) -> None:
    """Write a DataFrame to a new folder as one CSV file per partition, named in partition order.

    Timestamps and numbers use the feed format: no ``T`` separator and no scientific notation.
    """
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    formatted = df.withColumns(
        {name: format_feed_value(named(name), "double") for name in double_cols}
    )
    formatted.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss"
    ).csv(folder.path)
