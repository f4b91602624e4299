"""Table version log and commit protocol.

Each write goes to a staging folder that is renamed to the next version on completion, so
readers never see a partial write. Folders use Hive-style partition names, so a row's version and
change type are read as columns without being stored in the data files::

    order_items/_commit_version=0000000007/_commit.json
    order_items/_commit_version=0000000007/_origin=5c1f/_change_type=insert/
    order_items/_commit_version=0000000007/_origin=5c1f/_change_type=update_postimage/
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql.types import StructType

from tallyhouse.operators.upsert import (
    CHANGE_TYPE,
    CHANGE_TYPES,
    COMMIT_VERSION,
    ENDINGS,
    NEW_IMAGES,
)
from tallyhouse.sources.file_stream import Batch
from tallyhouse.sources.storage import Location

ORIGIN = "_origin"
# Placeholder change type for rows rewritten by compaction.
COMPACTED = "compacted"

_COMMIT_FILE = "_commit.json"


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version. Folder paths are relative to the table root.

    The snapshot is the rows in ``image_folders`` with no later tombstone (a row with the same key
    in ``ending_folders``); ``change_folders`` hold this version's own changes. ``origin`` is an ID
    shared by all versions since the last overwrite. ``size`` is the total bytes of these folders,
    and ``compact_size`` is the size after the last full rewrite. ``last_write`` is the latest
    version so far that wasn't a compaction.
    """

    version: int
    origin: str
    schema: dict
    keys: Sequence[str] = ()
    null_safe: bool = False
    stream: str | None = None
    batch_number: int = -1
    last_write: int = 0
    size: int = 0
    compact_size: int = 0
    only_inserts: bool = True
    image_folders: list[str] = field(default_factory=list)
    ending_folders: list[str] = field(default_factory=list)
    change_folders: list[str] = field(default_factory=list)

    @classmethod
    def afresh(
        cls, latest: "Commit | None", schema: StructType, batch: Batch | None
    ) -> "Commit":
        """Create the commit after ``latest``, discarding all existing rows."""
        version = latest.version + 1 if latest else 0
        return cls(version, uuid.uuid4().hex[:12], schema.jsonValue())._written_by(
            batch
        )

    def following(self, schema: StructType, batch: Batch | None) -> "Commit":
        """Create the next commit, keeping existing rows. Column type changes are rejected."""
        for column in self.columns:
            old = column.dataType.simpleString()
            new = schema[column.name].dataType.simpleString()
            if old != new:
                raise TypeError(
                    f"{column.name} is stored as {old}, but arrives as {new}"
                )
        commit = replace(self, version=self.version + 1, change_folders=[])
        return replace(commit, schema=schema.jsonValue())._written_by(batch)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def data_folder(self) -> str:
        """The data path, relative to this version's folder."""
        return f"{ORIGIN}={self.origin}"

    def folder_of(self, change_type: str) -> str:
        return f"{self.data_folder}/{CHANGE_TYPE}={change_type}"

    def holds(self, batch: Batch | None) -> bool:
        """Return whether the micro-batch was committed in this version or an earlier one."""
        return (
            bool(batch)
            and self.stream == batch.stream
            and self.batch_number >= batch.number
        )

    def _written_by(self, batch: Batch | None) -> "Commit":
        return (
            replace(self, stream=batch.stream, batch_number=batch.number)
            if batch
            else self
        )


@dataclass(frozen=True)
class VersionLog:
    """A table's commit log. If two writers race to commit a version, the second one fails."""

    folder: Location

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if the table has never been written."""
        name = self.folder.last_name(f"{COMMIT_VERSION}=")
        return self.get(int(name.partition("=")[2])) if name else None

    def get(self, version: int) -> Commit:
        return Commit(
            **json.loads(
                (self.folder / _version_folder_name(version) / _COMMIT_FILE).read_text()
            )
        )

    def staging(self) -> Location:
        """Return a unique staging location for a new write."""
        return self.folder / f"staging-{uuid.uuid4().hex}"

    def publish_changes(self, commit: Commit, staging_dir: Location) -> None:
        """Commit the staged row changes as a new table version."""
        folders_by_type = {
            change_type: f"{_version_folder_name(commit.version)}/{commit.folder_of(change_type)}"
            for change_type in CHANGE_TYPES
            if (staging_dir / commit.folder_of(change_type)).exists()
        }
        image_folders = [folders_by_type[t] for t in NEW_IMAGES if t in folders_by_type]
        tombstone_folders = [
            folders_by_type[t] for t in ENDINGS if t in folders_by_type
        ]
        size = commit.size + staging_dir.size()
        updated_commit = replace(
            commit,
            last_write=commit.version,
            size=size,
            compact_size=commit.compact_size or size,
            only_inserts=commit.only_inserts and not tombstone_folders,
            image_folders=commit.image_folders + image_folders,
            ending_folders=commit.ending_folders + tombstone_folders,
            change_folders=list(folders_by_type.values()),
        )
        self._publish(updated_commit, staging_dir)

    def publish_compacted(self, commit: Commit, staging_dir: Location) -> None:
        """Commit a compacted snapshot as a new version with no row changes."""
        size = staging_dir.size()
        folder = f"{_version_folder_name(commit.version)}/{commit.folder_of(COMPACTED)}"
        self._publish(
            replace(
                commit,
                size=size,
                compact_size=size,
                image_folders=[folder],
                ending_folders=[],
            ),
            staging_dir,
        )

    def unused_folders(self) -> list[str]:
        """List folders unused by the current snapshot and change feed, for a retention policy.

        Nothing is deleted here, since a reader may still be using an older version.
        """
        if (latest := self.latest()) is None:
            return []
        history = [self.get(version) for version in range(latest.version)]
        written = {name for c in history for name in c.image_folders + c.change_folders}
        in_feed = {
            name
            for c in history
            if c.origin == latest.origin
            for name in c.change_folders
        }
        unused = written - in_feed - set(latest.image_folders)
        return [(self.folder / name).path for name in sorted(unused)]

    def _publish(self, commit: Commit, staging_dir: Location) -> None:
        (staging_dir / _COMMIT_FILE).write_text(json.dumps(asdict(commit)))
        staging_dir.publish_as(self.folder / _version_folder_name(commit.version))


def _version_folder_name(version: int) -> str:
    return f"{COMMIT_VERSION}={version:010d}"
