"""Incrementally maintain grouped aggregates from a table's change feed.

Spark's streaming aggregations only accept appended rows and need a watermark to bound their state,
which drops late data. Storing the aggregates in a table supports arbitrarily late rows, updates
and deletes. The source table must record update preimages.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import build_date_range_filter
from tallyhouse.operators.rollup import NEEDS_RECOMPUTE, Rollup
from tallyhouse.operators.upsert import CHANGE_TYPE, COMMIT_VERSION, MergeRule
from tallyhouse.sources.file_stream import Batch, Stream
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import Table
from tallyhouse.streaming.runner import Progress, process_pending_batches


def update_totals(
    source: Table, totals: Table, rollup: Rollup, progress: Progress
) -> None:
    """Update ``totals`` from the change feed of a table maintained by another job."""

    def write_batch(changes_df: DataFrame, batch: Batch | None) -> None:
        _apply_changes(changes_df, source, totals, rollup, batch)

    def prune_columns(changes_df: DataFrame) -> DataFrame:
        # Prune up front: a micro-batch reads every column of its stream, even unused ones.
        required_columns = [*rollup.reads, CHANGE_TYPE, COMMIT_VERSION]
        return changes_df.select(*required_columns) if rollup.reads else changes_df

    process_pending_batches(
        source.change_stream().transform(prune_columns), write_batch, [totals], progress
    )


def upsert_and_aggregate(
    source: Stream,
    rule: MergeRule,
    target: Table,
    totals: Table,
    rollup: Rollup,
    progress: Progress,
) -> None:
    """Upsert each batch into ``target`` to deduplicate by key, then update ``totals``."""

    def write_batch(batch_df: DataFrame, batch: Batch | None) -> None:
        target.merge(batch_df, rule, batch)
        _apply_changes(target.last_changes(), target, totals, rollup, batch)

    process_pending_batches(source, write_batch, [target, totals], progress)


def _apply_changes(
    changes_df: DataFrame,
    source: Table,
    totals: Table,
    rollup: Rollup,
    batch: Batch | None,
) -> None:
    """Update the affected groups, rereading the source only for those that need recomputing."""
    if totals.holds(batch):
        return
    updated_df = rollup.revise(
        totals.read() if totals.continues(batch) else None, changes_df
    )
    if source.commit().only_inserts:
        totals.merge(updated_df.select(*rollup.columns), rollup.rule, batch)
        return

    updated_df = materialize(updated_df)
    stale_df = updated_df.filter(F.col(NEEDS_RECOMPUTE))

    def filter_to_stale_groups(groups_df: DataFrame) -> DataFrame:
        return rollup.rule.join(groups_df, stale_df.select(*rollup.groups), "left_semi")

    recomputed_df = filter_to_stale_groups(
        rollup.total(_source_rows_for_groups(stale_df, source, rollup.day))
    )
    valid_df = updated_df.filter(~F.col(NEEDS_RECOMPUTE)).select(*rollup.columns)
    totals.merge(
        valid_df.unionByName(recomputed_df),
        rollup.rule,
        batch,
        covers=filter_to_stale_groups,
    )


def _source_rows_for_groups(
    groups_df: DataFrame, source: Table, day_column: str | None
) -> DataFrame:
    """Return a superset of the groups' source rows, as of the last version that changed them."""
    day = F.col(day_column) if day_column else F.lit(None).cast("date")
    version, days, has_null_day = groups_df.agg(
        F.max(COMMIT_VERSION), F.collect_set(day), F.bool_or(day.isNull())
    ).first()
    return source.read(version).filter(
        build_date_range_filter(day, days) | (day.isNull() & bool(has_null_day))
    )
