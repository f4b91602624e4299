"""Grouped aggregates that can be updated incrementally from a change feed without a full scan."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import any_of
from tallyhouse.operators.upsert import (
    CHANGE_TYPE,
    COMMIT_VERSION,
    NEW_IMAGES,
    MergeRule,
)

NEEDS_RECOMPUTE = "_is_doubtful"

# A sum that falls to this fraction of the retracted amount or less may have lost precision.
MIN_REMAINDER = 0.01


@dataclass(frozen=True)
class Rollup:
    """Sums and maxima by group. Null is a valid grouping value.

    ``contributions`` filters the source rows to those being aggregated and adds the grouping
    columns and one input column per measure, named after the measure. ``reads`` lists the source
    columns it uses. ``day`` optionally names a date column that is constant within each group.
    """

    contributions: Callable[[DataFrame], DataFrame]
    reads: tuple[str, ...]
    groups: tuple[str, ...]
    sums: tuple[str, ...]
    maxima: tuple[str, ...] = ()
    day: str | None = None

    @property
    def rule(self) -> MergeRule:
        return MergeRule(self.groups, null_safe=True)

    @property
    def columns(self) -> list[str]:
        return [*self.groups, *self.sums, *self.maxima]

    def total(self, df: DataFrame) -> DataFrame:
        """Aggregate the given source rows by group."""
        sums = [F.try_sum(name).alias(name) for name in self.sums]
        return self.contributions(df).groupBy(*self.groups).agg(*sums, *self._maxima())

    def revise(self, stored_df: DataFrame | None, changes_df: DataFrame) -> DataFrame:
        """Return updated aggregates for changed groups, retracting old rows and adding new ones.

        Subtraction cannot detect that a group or sum has lost its last value, cannot retract a
        maximum, and leaves only rounding error when a sum nearly cancels out. Groups that may be
        affected are flagged for recomputation. Each group includes its ``day`` and latest commit
        version so that its source rows can be located.
        """
        sign = (
            F.when(F.col(CHANGE_TYPE).isin(*NEW_IMAGES), 1).otherwise(-1).cast("long")
        )
        contributions_df = self.contributions(changes_df).withColumn("_sign", sign)
        if stored_df is not None:
            contributions_df = contributions_df.unionByName(
                stored_df, allowMissingColumns=True
            )
        sums = {
            name: F.try_sum(F.col(name) * F.coalesce("_sign", F.lit(1)))
            for name in self.sums
        }
        return (
            contributions_df.groupBy(*self.groups)
            .agg(
                *[total.alias(name) for name, total in sums.items()],
                *self._maxima(),
                *([F.max(self.day).alias(self.day)] if self.day else []),
                self._is_doubtful(sums).alias(NEEDS_RECOMPUTE),
                F.max(COMMIT_VERSION).alias(COMMIT_VERSION),
            )
            .dropna(subset=[COMMIT_VERSION])
        )

    def _maxima(self) -> list[Column]:
        return [F.max(name).alias(name) for name in self.maxima]

    def _is_doubtful(self, sums: dict[str, Column]) -> Column:
        is_retraction = F.col("_sign") < 0
        retracted_amounts = {
            name: F.sum(F.when(is_retraction, F.abs(name).cast("double")))
            for name in sums
        }
        sum_cancelled = [
            F.nanvl(F.abs(total), F.lit(0)) <= MIN_REMAINDER * retracted_amounts[name]
            for name, total in sums.items()
        ]
        max_retracted = [
            F.max(F.when(is_retraction, F.col(name))) == F.max(name)
            for name in self.maxima
        ]
        maybe_empty = F.bool_or(is_retraction) & ~any_of(
            total.isNotNull() for total in sums.values()
        )
        return any_of([*sum_cancelled, *max_retracted, maybe_empty]).eqNullSafe(True)
