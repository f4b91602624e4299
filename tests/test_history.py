"""Tests that SCD Type 2 versions never overlap and facts join to the version valid on their date."""

from datetime import date

import pytest

from tallyhouse.layers.history import apply_export, join_version_as_of
from tests.support import make_df, collect_sorted

MAY, JUNE, JULY = (date(2025, month, 1) for month in (5, 6, 7))


def test_scd2_history_and_as_of_join_across_snapshots(spark, warehouse):
    history = warehouse.audit("history")

    def apply_snapshot(effective_date, **colours):
        snapshot_df = make_df(spark, colours.items(), "id string, colour string")
        apply_export(history, snapshot_df, ["id"], effective_date)

    apply_snapshot(None, same=None, changed="red", back="blue")
    apply_snapshot(JUNE, same=None, changed=None, added="green")
    for _ in range(2):
        apply_snapshot(JULY, same=None, changed=None, added="green", back="blue")
    with pytest.raises(ValueError, match="after the last change"):
        apply_snapshot(JULY, same="late")
    assert collect_sorted(history.read()) == [
        ("added", "green", JUNE, None),
        ("back", "blue", JULY, None),
        ("back", "blue", None, JUNE),
        ("changed", "red", None, JUNE),
        ("changed", None, JUNE, None),
        ("same", None, None, None),
    ]

    cases = [
        ("added", MAY, None),
        ("back", JUNE, None),
        ("changed", MAY, ("red", None, JUNE)),
        ("changed", JUNE, (None, JUNE, None)),
        ("same", MAY, (None, None, None)),
        ("same", None, None),
        (None, MAY, None),
    ]
    facts_df = make_df(spark, [case[:2] for case in cases], "id string, ordered date")
    assert (
        collect_sorted(join_version_as_of(facts_df, history.read(), ["id"], "ordered"))
        == cases
    )
