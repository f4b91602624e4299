"""The feed archive: the full history of delivered rows, stored as one Parquet table per feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.bookkeeping import ARRIVAL, with_provenance
from tallyhouse.feeds import FACT_FEEDS, FEEDS, Feed
from tallyhouse.sources.file_stream import MAX_BATCH_BYTES, Stream, file_reader
from tallyhouse.sources.storage import Location, input_bytes_within

# Archived fact rows include their delivery date and their sequence number within the feed.
LANDING_COLUMNS = {"landed_on": "date", "row_id": "bigint"}

# Files up to this size rarely have more than one or two row groups, which limits parallelism.
SMALL_TABLE_BYTES = 24 << 20
MIN_TASK_BYTES = 512 << 10


def with_arrival(rows: DataFrame) -> DataFrame:
    """Replace the landing columns of archived fact rows with a single arrival-order struct."""
    return rows.withColumn(ARRIVAL, F.struct(*LANDING_COLUMNS)).drop(*LANDING_COLUMNS)


def repartition_if_small(
    rows: DataFrame, table: DataFrame, fraction: float = 1.0
) -> DataFrame:
    """Repartition ``rows``, a ``fraction`` of ``table``, to parallelize writes of a small table.

    A large table is already partitioned by its input files, so it is not shuffled.
    """
    size_bytes = input_bytes_within(table, SMALL_TABLE_BYTES) or 0
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(int(size_bytes * fraction) // MIN_TASK_BYTES, parallelism)
    return (
        rows.repartition(num_partitions, rows.columns[0])
        if num_partitions > 1
        else rows
    )


@dataclass(frozen=True)
class Archive:
    """A folder of tables named ``<name>.parquet``, each a single file or a folder of files."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self._pattern}/{name}.parquet")

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed's raw rows: facts with their declared types, dimensions as strings."""
        is_fact = FEEDS[feed.name] in FACT_FEEDS
        types = (
            LANDING_COLUMNS | feed.types
            if is_fact
            else dict.fromkeys(feed.types, "string")
        )
        schema = ", ".join(f"{name} {type_name}" for name, type_name in types.items())
        return self.spark.read.schema(schema).parquet(
            f"{self._pattern}/raw_{feed.name}.parquet"
        )

    def export(self, feed: Feed) -> DataFrame:
        """Read a dimension feed and add the provenance columns for the bronze layer."""
        return with_provenance(self.raw(feed))

    def stream(self, name: str) -> Stream:
        """Stream a table directly from the archive."""
        return Stream(self._read_stream(name, self.table(name)))

    def fact_stream(self, feed: Feed) -> Stream:
        """Read a fact feed as a stream of bronze rows."""
        table = self.raw(feed)
        rows = with_provenance(self._read_stream(f"raw_{feed.name}", table))
        return Stream(with_arrival(repartition_if_small(rows, table)))

    def _read_stream(self, name: str, table: DataFrame) -> DataFrame:
        reader = file_reader(self.spark).option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        # The file stream source only accepts a single file if its path is a glob pattern.
        return reader.schema(table.schema).parquet(
            f"{self._pattern}/{{{name}.parquet}}"
        )

    @property
    def _pattern(self) -> str:
        return Location(self.spark, self.path).pattern
