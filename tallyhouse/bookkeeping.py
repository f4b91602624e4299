"""Metadata columns that record each row's lineage and load times."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SOURCE_FILE = "source_file"
INGESTED_AT = "ingested_at"
RESCUED_DATA = "rescued_data"
PROCESSED_TIME = "processed_time"
# A struct that sorts all rows of a fact feed in arrival order.
ARRIVAL = "arrival"
# The position in the upstream change feed that a row was last written from.
SOURCE_VERSION = "source_version"

METADATA_COLUMNS = (
    SOURCE_FILE,
    INGESTED_AT,
    RESCUED_DATA,
    PROCESSED_TIME,
    ARRIVAL,
    SOURCE_VERSION,
)


def with_provenance(df: DataFrame) -> DataFrame:
    """Add the source file path and ingestion timestamp to a DataFrame read directly from files."""
    return df.withColumns(
        {SOURCE_FILE: F.col("_metadata.file_path"), INGESTED_AT: F.current_timestamp()}
    )


def drop_metadata_columns(df: DataFrame) -> DataFrame:
    """Drop all warehouse metadata columns."""
    return df.drop(*METADATA_COLUMNS)
