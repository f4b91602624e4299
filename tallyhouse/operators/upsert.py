"""Key-based upserts and the change records they produce."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.dedup import first_per_key, last_per_key
from tallyhouse.operators.joins import join_on

# Metadata columns that a change record has in addition to the table's columns.
CHANGE_TYPE = "_change_type"
COMMIT_VERSION = "_commit_version"

INSERT = "insert"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"
DELETE = "delete"
CHANGE_TYPES = (INSERT, PREIMAGE, POSTIMAGE, DELETE)

# Change types that contain a row's new state, and those that expire a key's previous version.
NEW_IMAGES = (INSERT, POSTIMAGE)
ENDINGS = (POSTIMAGE, DELETE)

type Keep = Literal["first", "last"]


@dataclass(frozen=True)
class MergeRule:
    """Conflict resolution rule that determines which row a table keeps for each key.

    With a ``sequence`` column, the first or last row by that column is kept across both existing
    and incoming rows, so the result is independent of batch boundaries and batch order. Without
    one, a batch must contain one row per key, which always overwrites the existing row.
    Set ``deduplicated`` to skip the sort when sequenced batches already have one row per key.

    Rows with a null in any key column are dropped unless ``null_safe`` is set.
    """

    keys: tuple[str, ...]
    sequence: str | None = None
    keep: Keep = "last"
    null_safe: bool = False
    deduplicated: bool = False

    def __post_init__(self):
        if self.keep not in ("first", "last"):
            raise ValueError(f"keep must be 'first' or 'last', not {self.keep!r}")
        if self.keep == "first" and self.sequence is None:
            raise ValueError("keeping the first row of a key needs a sequence column")

    def winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate a batch to one row per key."""
        valid_df = df if self.null_safe else df.dropna(subset=list(self.keys))
        if self.sequence is None or self.deduplicated:
            return valid_df
        deduplicate = first_per_key if self.keep == "first" else last_per_key
        return deduplicate(valid_df, self.keys, [self.sequence])

    def join(self, left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        """Join two DataFrames on the merge keys."""
        return join_on(left, right, self.keys, how, null_safe=self.null_safe)


def compute_upsert_changes(
    target_df: DataFrame, batch_df: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return the batch rows that an upsert would write, marked as inserts or updates.

    Only the target's key and sequence columns are read and shuffled.
    """
    match_cols = [F.lit(True).alias("_matched")]
    should_update = F.lit(True)
    if rule.sequence is not None:
        match_cols.append(F.col(rule.sequence).alias("_stored_sequence"))
        incoming = F.col(rule.sequence)
        current = F.col("_stored_sequence")
        should_update = (
            incoming < current if rule.keep == "first" else incoming > current
        )
    is_new = F.col("_matched").isNull()
    return (
        rule.join(
            rule.winners(batch_df), target_df.select(*rule.keys, *match_cols), "left"
        )
        .filter(is_new | should_update)
        .withColumn(CHANGE_TYPE, F.when(is_new, INSERT).otherwise(POSTIMAGE))
        .drop("_matched", "_stored_sequence")
    )


def preimages(
    target_df: DataFrame, updates_df: DataFrame, rule: MergeRule
) -> DataFrame:
    """Return the target rows that ``updates_df`` replaces, marked as preimages."""
    replaced_df = rule.join(target_df, updates_df.select(*rule.keys), "left_semi")
    return replaced_df.withColumn(CHANGE_TYPE, F.lit(PREIMAGE))
