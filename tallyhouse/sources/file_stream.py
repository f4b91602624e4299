"""File-based streaming sources and their micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Cap the micro-batch size to limit the work lost on failure when processing a backlog.
MAX_BATCH_BYTES = 1 << 40


@dataclass(frozen=True)
class Batch:
    """Identifies a micro-batch of a stream. Each batch is committed to a table at most once."""

    stream: str
    number: int


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame and an identifier for its source's history.

    ``origin`` changes when the source table is rebuilt, which signals downstream jobs to
    reprocess from the beginning.
    """

    rows: DataFrame
    origin: str = "files"

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Stream":
        return replace(self, rows=func(self.rows))

    def union(self, other: "Stream") -> "Stream":
        return Stream(
            self.rows.unionByName(other.rows), f"{self.origin}-{other.origin}"
        )


def file_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that picks up every new file regardless of its age.

    By default Spark skips files more than a week older than the newest it has seen, which would
    drop late-arriving files that retain their original modification time.
    """
    return spark.readStream.option("maxFileAge", "36500d")
