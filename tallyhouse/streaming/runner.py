"""Run a stream until all available data is processed, writing each batch exactly once."""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.operators.frames import empty_dataframe
from tallyhouse.sources.file_stream import Batch, Stream
from tallyhouse.sources.storage import Location
from tallyhouse.sources.table import Table

log = logging.getLogger(__name__)

# Sentinel origin that matches no source, so a checkpoint tagged with it is never resumed.
_ABANDONED = "abandoned"

type BatchWriter = Callable[[DataFrame, Batch | None], None]


class ProgressMismatch(RuntimeError):
    """A stream's checkpoint is inconsistent with a target table or the job's options."""


@dataclass(frozen=True)
class Progress:
    """Checkpoint state for one streaming job.

    Each reset creates a new Spark checkpoint in ``folder`` and leaves earlier ones in place.
    ``after_write`` is called after a batch is written but before it is committed to the checkpoint.
    ``rules`` describes the job's options, which must be unchanged for the job to resume.
    """

    folder: Location
    after_write: Callable[[Batch], None] | None = None
    rules: str = ""

    def current(self, origin: str) -> str | None:
        """Return the active checkpoint's name if it matches the source's origin, else None."""
        latest = self.folder.last_name()
        return latest if latest and latest.endswith(f"_{origin}") else None

    def start_over(self, origin: str) -> str:
        """Create a new checkpoint so the next run replays its source and overwrites its tables."""
        latest = self.folder.last_name()
        sequence_number = int(latest.split("_")[0]) + 1 if latest else 0
        checkpoint = f"{sequence_number:06d}_{uuid.uuid4().hex[:12]}_{origin}"
        (self.folder / checkpoint / "rules").write_text(self.rules)
        return checkpoint

    def check_rules(self, checkpoint: str) -> None:
        """Raise if the job's options have changed, to avoid mixing incompatible rows in a table."""
        stored_rules = (self.folder / checkpoint / "rules").read_text()
        if stored_rules != self.rules:
            raise ProgressMismatch(
                f"{self.folder} was started with '{stored_rules}' and can't go on with '{self.rules}';"
                " use the earlier options, or rebuild it"
            )

    def abandon(self) -> None:
        """Invalidate the active checkpoint, if any, when another writer takes over its tables."""
        if self.folder.exists() and not self.current(_ABANDONED):
            self.start_over(_ABANDONED)

    def last_batch(self, checkpoint: str) -> Batch | None:
        """Return the latest batch committed to the checkpoint, if any."""
        batch_ids = [
            int(entry)
            for entry in (self.folder / checkpoint / "commits").names()
            if entry.isdigit()
        ]
        return Batch(checkpoint, max(batch_ids)) if batch_ids else None


def process_pending_batches(
    source: Stream,
    writer: BatchWriter,
    tables: Sequence[Table],
    progress: Progress,
    *,
    replayable: bool = True,
) -> None:
    """Pass every uncommitted batch to ``writer``, then stop.

    ``writer`` must commit each batch to all ``tables``, which skip batches they already contain.
    If a table is missing or behind the checkpoint, or the checkpoint is lost, the tables are
    rebuilt by replaying the source. If the source may not retain its full history
    (``replayable=False``), ``ProgressMismatch`` is raised instead.
    """
    checkpoint = _resolve_checkpoint(source, tables, progress, replayable)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(checkpoint, batch_id)
        writer(batch_df, batch)
        log.info("wrote batch %d of %s", batch_id, progress.folder)
        if progress.after_write:
            progress.after_write(batch)

    query = (
        source.rows.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", (progress.folder / checkpoint).path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not all(table.exists() for table in tables):
        writer(empty_dataframe(source.rows.sparkSession, source.rows.schema), None)


def _resolve_checkpoint(
    source: Stream, tables: Sequence[Table], progress: Progress, replayable: bool
) -> str:
    checkpoint = progress.current(source.origin)
    if checkpoint is None:
        out_of_sync = [
            table for table in tables if table.exists() and table.commit().stream
        ]
        reason = "has no progress record for its present source"
    else:
        progress.check_rules(checkpoint)
        last_batch = progress.last_batch(checkpoint)
        out_of_sync = [
            table for table in tables if last_batch and not table.holds(last_batch)
        ]
        reason = "lacks batches that its progress record shows as written"
    if out_of_sync:
        if not replayable:
            raise ProgressMismatch(f"{out_of_sync[0].folder} {reason}")
        log.warning(
            "%s %s; rebuilding it from the start", out_of_sync[0].folder, reason
        )
    return (
        checkpoint
        if checkpoint and not out_of_sync
        else progress.start_over(source.origin)
    )
