"""Parquet tables that support overwrite, append, upsert and streaming change feed reads.

An upsert writes only the changed rows, so its cost scales with the batch rather than the table.
The same files back both the table and its change feed (merge-on-read): a snapshot is all inserts
and postimages not superseded by a later version. Concurrent writers are not supported.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tallyhouse.functions.columns import named
from tallyhouse.operators import upsert
from tallyhouse.operators.frames import empty_dataframe, union_all, align_to_schema
from tallyhouse.operators.joins import join_on
from tallyhouse.operators.upsert import CHANGE_TYPE, COMMIT_VERSION, MergeRule
from tallyhouse.sources.file_stream import Batch, Stream, file_reader
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.storage import Location
from tallyhouse.sources.versions import COMPACTED, ORIGIN, Commit, VersionLog

# Below this table size, a full scan is cheaper than computing pruning filters.
PRUNE_ABOVE_BYTES = 256 << 20
# Maximum number of batch keys, or key prefixes, to broadcast as 8-byte hashes.
BROADCAST_KEYS = 2_000_000
# Maximum number of full keys to broadcast to avoid shuffling a large table.
BROADCAST_WHOLE_KEYS = 500_000
# Compaction targets large files, but uses smaller ones if cores would otherwise be idle.
FILE_BYTES, LEAST_FILE_BYTES = 256 << 20, 2 << 20


class Table:
    """A versioned table in a folder. With ``preimages``, its change feed includes pre-update rows.

    Writes that pass a ``batch`` are idempotent: a batch that is already committed is skipped, so
    a stream can safely retry it after a failure.
    """

    def __init__(
        self, spark: SparkSession, path: str | Location, *, preimages: bool = False
    ):
        self.spark = spark
        self.folder = path if isinstance(path, Location) else Location(spark, path)
        self.versions = VersionLog(self.folder)
        self.preimages = preimages

    def commit(self, version: int | None = None) -> Commit:
        """Return the commit metadata for a version, by default the latest."""
        if version is not None:
            return self.versions.get(version)
        if (latest := self.versions.latest()) is None:
            raise FileNotFoundError(f"there is no table at {self.folder}")
        return latest

    def exists(self) -> bool:
        return self.versions.latest() is not None

    def holds(self, batch: Batch | None) -> bool:
        """Return whether this micro-batch has already been committed."""
        latest = batch and self.versions.latest()
        return bool(latest) and latest.holds(batch)

    def continues(self, batch: Batch | None) -> bool:
        """Return whether a write builds on existing rows. A stream's first batch overwrites."""
        return self._base_for(batch) is not None

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the latest or given version. Later writes don't affect the result."""
        commit = self.commit(version)
        return self._rows(commit, count_endings=commit.size > PRUNE_ABOVE_BYTES)

    def stored_rows(self, version: int | None = None) -> DataFrame:
        """Return every row a read scans, including superseded ones, with its ``file`` path."""
        commit = self.commit(version)
        df = self._scan(commit, commit.image_folders)
        return df.withColumn("file", F.col("_metadata.file_path"))

    def read_around(
        self, wanted: DataFrame, keys: Sequence[str], version: int | None = None
    ) -> DataFrame:
        """Read a superset of the rows matching ``wanted`` on ``keys``, a full or partial table key.

        A range filter on the first key column lets the scan skip older files and row groups. The
        remaining rows and tombstones are filtered before any shuffle: by key for small lookups,
        and otherwise by key prefix, so outlier keys pull in little extra data.
        """
        commit = self.commit(version)
        if commit.size <= PRUNE_ABOVE_BYTES:
            return self._rows(commit)
        first_key = F.col(keys[0])
        count, low, high = wanted.agg(
            F.count("*"), F.min(first_key), F.max(first_key)
        ).first()
        in_range = first_key.between(low, high) | first_key.isNull()
        if count <= BROADCAST_KEYS:
            key_hash = F.xxhash64(
                *[F.col(key).cast(commit.columns[key].dataType) for key in keys]
            )
        elif isinstance(commit.columns[keys[0]].dataType, IntegralType):
            key_hash = F.xxhash64(_broadcastable_key_prefix(wanted, first_key))
        else:
            return self._rows(commit, lambda df: df.filter(in_range))
        hashes = F.broadcast(wanted.select(key_hash.alias("_wanted")).distinct())
        hash_matches = key_hash == F.col("_wanted")
        return self._rows(
            commit, lambda df: df.filter(in_range).join(hashes, hash_matches, "semi")
        )

    def changes(
        self,
        after: int = -1,
        up_to: int | None = None,
        kinds: Sequence[str] = upsert.CHANGE_TYPES,
    ) -> DataFrame:
        """Read the change feed for a version range, going back no further than the last rebuild."""
        last = self.commit(up_to)
        commits = (
            self.commit(version) for version in range(after + 1, last.version + 1)
        )
        folders = [
            name
            for c in commits
            if c.origin == last.origin
            for name in c.change_folders
        ]
        df = self._scan(last, [name for name in folders if name.endswith(tuple(kinds))])
        return df.select(*map(named, last.columns.names), CHANGE_TYPE, COMMIT_VERSION)

    def last_changes(self) -> DataFrame:
        """Return the row changes from the most recent write."""
        version = self.commit().last_write
        return self.changes(version - 1, version)

    def change_stream(self, batch_bytes: int | None = None) -> Stream:
        """Stream changes since the last rebuild. Without a limit, batches hold whole versions."""
        commit = self.commit()
        reader = file_reader(self.spark).schema(_file_schema(commit))
        if batch_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        change_glob = commit.folder_of("{" + ",".join(upsert.CHANGE_TYPES) + "}")
        changes = reader.option("basePath", self.folder.path).parquet(
            f"{self.folder.pattern}/{COMMIT_VERSION}=*/{change_glob}"
        )
        return Stream(changes.drop(ORIGIN), commit.origin)

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite all rows. Existing columns missing from ``rows`` are kept as nulls."""
        if self.holds(batch):
            return
        if base := self._base_for(batch):
            rows = align_to_schema(rows, base.columns)
        self._insert(rows, Commit.afresh(self.versions.latest(), rows.schema, batch))

    def append(
        self, rows: DataFrame, batch: Batch | None = None, keys: Sequence[str] = ()
    ) -> None:
        """Append rows, creating the table if needed. Callers must ensure any ``keys`` are new."""
        if self.holds(batch):
            return
        if base := self._base_for(batch):
            rows = align_to_schema(rows, base.columns)
            commit = base.following(rows.schema, batch)
        else:
            commit = Commit.afresh(self.versions.latest(), rows.schema, batch)
        self._insert(rows, replace(commit, keys=keys or commit.keys))

    def merge(
        self,
        rows: DataFrame,
        rule: MergeRule,
        batch: Batch | None = None,
        *,
        covers: Callable[[DataFrame], DataFrame] | None = None,
        rereadable: bool = False,
    ) -> None:
        """Upsert rows by key, creating the table if needed.

        ``covers`` selects the target rows for which ``rows`` is a full snapshot: any of them
        whose key is missing from ``rows`` is deleted. Set ``rereadable`` if reading ``rows`` twice
        is cheap and yields the same keys, so it doesn't need to be materialized.
        """
        if self.holds(batch):
            return
        key_options = {"keys": rule.keys, "null_safe": rule.null_safe}
        if not (base := self._base_for(batch)):
            commit = Commit.afresh(self.versions.latest(), rows.schema, batch)
            self._insert(rule.winners(rows), replace(commit, **key_options))
            return

        rows = align_to_schema(rows, base.columns)
        commit = replace(base.following(rows.schema, batch), **key_options)
        is_large = base.size > PRUNE_ABOVE_BYTES
        if covers is not None or (is_large and not rereadable):
            # Materialize the batch: it is read several times and may be expensive to recompute.
            rows = materialize(rule.winners(rows))
            rule = replace(rule, deduplicated=True)
        if is_large:
            keys = rows.select(*rule.keys)
            target = self._rivals(materialize(keys) if rereadable else keys, rule)
        else:
            target = self._rows(base)
        staging_dir = self.versions.staging()
        _write_changes(
            upsert.compute_upsert_changes(target, rows, rule), commit, staging_dir
        )

        # Read full target rows only for keys that were updated or deleted.
        postimage_dir = staging_dir / commit.folder_of(upsert.POSTIMAGE)
        updated, old_rows = rows.limit(0), []
        if postimage_dir.exists():
            updated = self.spark.read.schema(commit.columns).parquet(
                postimage_dir.pattern
            )
            if self.preimages:
                candidates = (
                    self.read_around(updated, rule.keys) if is_large else target
                )
                old_rows.append(upsert.preimages(candidates, updated, rule))
        if covers is not None:
            matched = rows if rule.sequence else updated
            deleted = rule.join(
                covers(self._rows(base)), matched.select(*rule.keys), "left_anti"
            )
            old_rows.append(deleted.withColumn(CHANGE_TYPE, F.lit(upsert.DELETE)))
        if old_rows:
            _write_changes(union_all(old_rows), commit, staging_dir)
        self.versions.publish_changes(commit, staging_dir)

    def compact(self, cluster_by: Sequence[str], file_bytes: int | None = None) -> None:
        """Rewrite the current snapshot into a few files, range-partitioned by ``cluster_by``.

        Reads no longer need to anti-join superseded rows, and filters on the leading column skip
        most files. The data is unchanged, so change streams emit nothing.
        """
        base = self.commit()
        staging_dir = self.versions.staging()
        commit = base.following(base.columns, None)
        if file_bytes is None:
            bytes_per_core = math.ceil(
                base.size / self.spark.sparkContext.defaultParallelism
            )
            file_bytes = min(max(bytes_per_core, LEAST_FILE_BYTES), FILE_BYTES)
        clustered = (
            self._rows(base)
            .repartitionByRange(math.ceil(base.size / file_bytes), *cluster_by)
            .sortWithinPartitions(*cluster_by)
        )
        clustered.write.parquet((staging_dir / commit.folder_of(COMPACTED)).path)
        self.versions.publish_compacted(commit, staging_dir)

    def _base_for(self, batch: Batch | None) -> Commit | None:
        return self.versions.latest() if batch is None or batch.number > 0 else None

    def _rivals(self, keys: DataFrame, rule: MergeRule) -> DataFrame:
        """Return the key and sequence columns of a superset of the target rows matching ``keys``.

        A batch with one row per key needs no shuffle to deduplicate. Its matches are looked up by
        key alone and broadcast if there are few, which avoids shuffling the batch for the join.
        """
        sequence = [rule.sequence] if rule.sequence else []
        target = self.read_around(keys, rule.keys).select(
            *dict.fromkeys([*rule.keys, *sequence])
        )
        if sequence and not rule.deduplicated:
            return target
        return _broadcast_if_small(materialize(rule.join(target, keys, "left_semi")))

    def _rows(
        self,
        commit: Commit,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
        count_endings: bool = False,
    ) -> DataFrame:
        df = key_filter(self._scan(commit, commit.image_folders))
        if commit.ending_folders:
            tombstones = key_filter(self._scan(commit, commit.ending_folders)).select(
                *commit.keys, F.col(COMMIT_VERSION).alias("_ended_in")
            )
            if count_endings:
                tombstones = _broadcast_if_small(tombstones)
            is_stale = F.col(COMMIT_VERSION) < F.col("_ended_in")
            df = join_on(
                df,
                tombstones,
                commit.keys,
                "left_anti",
                null_safe=commit.null_safe,
                condition=is_stale,
            )
        return df.drop(CHANGE_TYPE, COMMIT_VERSION)

    def _scan(self, commit: Commit, folders: Sequence[str]) -> DataFrame:
        if folders:
            reader = self.spark.read.option("basePath", self.folder.path)
            paths = [(self.folder / name).pattern for name in folders]
            df = reader.schema(_file_schema(commit)).parquet(*paths)
        else:
            df = empty_dataframe(self.spark, _file_schema(commit))
        return df.drop(ORIGIN)

    def _insert(self, rows: DataFrame, commit: Commit) -> None:
        staging_dir = self.versions.staging()
        rows.write.parquet((staging_dir / commit.folder_of(upsert.INSERT)).path)
        self.versions.publish_changes(commit, staging_dir)


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    return F.broadcast(keys) if keys.count() <= BROADCAST_WHOLE_KEYS else keys


def _broadcastable_key_prefix(wanted: DataFrame, key: Column) -> Column:
    """Return the longest bit prefix of ``key`` with few enough distinct values to broadcast."""
    prefixes = [F.shiftright(key.cast("long"), bits) for bits in range(0, 64, 3)]
    counts = wanted.agg(*map(F.approx_count_distinct, prefixes)).first()
    broadcastable = (
        prefix for prefix, count in zip(prefixes, counts) if count <= BROADCAST_KEYS
    )
    return next(broadcastable, prefixes[-1])


def _write_changes(changes: DataFrame, commit: Commit, staging_dir: Location) -> None:
    (
        changes.sortWithinPartitions(CHANGE_TYPE, *commit.keys)
        .write.mode("append")
        .partitionBy(CHANGE_TYPE)
        .parquet((staging_dir / commit.data_folder).path)
    )


def _file_schema(commit: Commit) -> StructType:
    """Return the commit's schema with the partition columns appended."""
    schema = commit.columns.add(COMMIT_VERSION, "long")
    return schema.add(ORIGIN, "string").add(CHANGE_TYPE, "string")
