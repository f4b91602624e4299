"""SCD Type 2 dimension history built from full snapshots, and point-in-time joins against it.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). Versions from the
initial snapshot have a null ``valid_from``, and current versions have a null ``valid_to``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.change_feed import diff_snapshots
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.upsert import MergeRule
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import Table

VALID_FROM, VALID_TO = VALIDITY = ("valid_from", "valid_to")


def apply_export(
    history: Table,
    snapshot: DataFrame,
    keys: Sequence[str],
    effective_date: date | None = None,
) -> None:
    """Initialize or update a history table from a cleaned snapshot with one row per key.

    For later snapshots, versions are closed for deleted and changed keys and opened for new and
    changed keys as of ``effective_date``. Only those rows are written. Reapplying an unchanged
    snapshot is a no-op; any other snapshot needs an effective date after the last change.
    """
    rule = MergeRule((*keys, VALID_FROM), null_safe=True)
    null_date = F.lit(None).cast("date")
    if not history.exists():
        history.merge(snapshot.withColumns(dict.fromkeys(VALIDITY, null_date)), rule)
        return
    versions = history.read()
    current = versions.filter(F.col(VALID_TO).isNull())
    changed_keys = materialize(
        diff_snapshots(current.drop(*VALIDITY), snapshot, keys).select(*keys)
    )
    if changed_keys.isEmpty():
        return
    (last_change,) = versions.agg(F.max(F.greatest(*VALIDITY))).first()
    if effective_date is None or (last_change and effective_date <= last_change):
        raise ValueError(
            f"a changed export needs a day after the last change, {last_change}"
        )
    closed_versions = current.join(changed_keys, list(keys), "semi").withColumn(
        VALID_TO, F.lit(effective_date)
    )
    new_versions = snapshot.join(changed_keys, list(keys), "semi").withColumns(
        {VALID_FROM: F.lit(effective_date), VALID_TO: null_date}
    )
    history.merge(closed_versions.unionByName(new_versions), rule)


def join_version_as_of(
    facts: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    row_key: Sequence[str] = (),
) -> DataFrame:
    """Add a ``version`` struct with the dimension row valid on each fact's ``date_col``, or null.

    Each key's versions (at most one per snapshot) are collected into one row to avoid join fan-out.
    """
    version = F.struct(*[name for name in history.columns if name not in keys])
    versions = history.groupBy(*keys).agg(F.collect_list(version).alias("version"))

    def is_effective(version: Column) -> Column:
        has_started = F.coalesce(version[VALID_FROM], date_col) <= F.col(date_col)
        return has_started & (
            version[VALID_TO].isNull() | (F.col(date_col) < version[VALID_TO])
        )

    joined = join_dimension(facts, versions, keys, row_key=row_key)
    return joined.withColumn("version", F.get(F.filter("version", is_effective), 0))
