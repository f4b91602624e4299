"""Basic file and folder operations on any Hadoop-compatible file system."""

import re
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or folder path. Its operations never delete or overwrite data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        child = Location(self.spark, f"{self.path}/{name}")
        child._system = self._system
        return child

    def __str__(self) -> str:
        return self.path

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark readers treat it literally."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    def exists(self) -> bool:
        return self._system.exists(self._hadoop_path)

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._system.makeQualified(self._hadoop_path).depth()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        entries = self._system.listStatus(self._hadoop_path)
        return sorted(entries[i].getPath().getName() for i in range(len(entries)))

    def last_name(self, prefix: str = "") -> str | None:
        """Return the lexicographically last entry name that starts with ``prefix``, or None."""
        wildcard = Location(self.spark, f"{self.pattern}/{prefix}*")
        entries = self._system.globStatus(wildcard._hadoop_path)
        return entries[-1].getPath().getName() if entries else None

    def make_folder(self) -> None:
        self._system.mkdirs(self._hadoop_path)

    def read_text(self) -> str:
        stream = self._system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_as(self, target: "Location") -> None:
        """Publish this file or folder atomically by renaming it to ``target``."""
        if target.exists():
            raise FileExistsError(f"{target} exists already")
        self._system.mkdirs(target._hadoop_path.getParent())
        if not self._system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self} to {target}")
        # If a concurrent writer just created the target folder, the rename nests the source in it.
        if (target / self.path.rpartition("/")[2]).exists():
            raise FileExistsError(f"another writer published {target} first")


def input_bytes_within(df: DataFrame, max_bytes: int) -> int | None:
    """Return the total size of a DataFrame's input files, or None if unknown or over ``max_bytes``."""
    total_bytes = 0
    for file_uri in df.inputFiles():
        total_bytes += Location(df.sparkSession, unquote(file_uri)).size()
        if total_bytes > max_bytes:
            return None
    return total_bytes or None
