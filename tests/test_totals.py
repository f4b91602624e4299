"""Tests that incremental totals match a full recompute, even when subtraction is unreliable."""

import math

from tallyhouse.operators.rollup import NEEDS_RECOMPUTE, Rollup
from tallyhouse.operators.upsert import MergeRule
from tallyhouse.streaming.runner import Progress
from tallyhouse.streaming.totals import update_totals
from tallyhouse.warehouse import GOLD, SILVER
from tests.support import make_df, collect_sorted

ROLLUP = Rollup(
    lambda df: df, reads=(), groups=("name",), sums=("amount",), maxima=("top",)
)

# Each entry holds a row's initial values, followed by its corrected values, if any.
HISTORY = [
    [("ordinary", 10.0, 9)],
    [("ordinary", 5.0, 1), ("ordinary", 7.0, 1)],
    [("typo", 0.25, None)],
    [("typo", 1e20, None), ("typo", 1.0, None)],
    [("infinite", math.inf, None), ("infinite", 2.0, None)],
    [("undefined", math.nan, None), ("undefined", 3.0, None)],
    [("lowered", 1.0, 9), ("lowered", 1.0, 2)],
    [("nulled", 0.0, None), ("nulled", None, None)],
    [("emptied", 4.0, None), (None, 4.0, None)],
    [("blank", None, None), (None, None, None)],
    [("untouched", 1.0, 1)],
]


def test_recomputes_only_groups_that_cannot_be_updated_incrementally(
    spark, warehouse, folder
):
    source = warehouse.table(SILVER, "rows")
    totals = warehouse.table(GOLD, "totals")
    for step in (0, 1):
        rows = [
            (key, *states[step])
            for key, states in enumerate(HISTORY)
            if step < len(states)
        ]
        batch_df = make_df(spark, rows, "id long, name string, amount double, top int")
        source.merge(batch_df, MergeRule(("id",)))
        update_totals(source, totals, ROLLUP, Progress(folder / "progress"))
    assert collect_sorted(totals.read()) == collect_sorted(ROLLUP.total(source.read()))

    revised_rows = ROLLUP.revise(
        totals.read(version=0), source.last_changes()
    ).collect()
    assert {row.name for row in revised_rows if not row[NEEDS_RECOMPUTE]} == {
        "ordinary",
        None,
    }
    assert "untouched" not in {row.name for row in totals.last_changes().collect()}
