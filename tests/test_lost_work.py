"""Tests that results stay correct when tasks are retried, as happens after executor loss."""

from pyspark import TaskContext
from pyspark.sql import functions as F

from tallyhouse.operators.ranking import with_running_totals
from tallyhouse.operators.upsert import MergeRule
from tallyhouse.sources.table import Table
from tests.support import collect_sorted


def fail_first_attempt(df):
    """Return the same rows, but fail each task's first attempt after it has emitted output."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a failure made up for the test")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_upsert_writes_each_row_once_on_task_retry(spark, folder):
    table = Table(spark, folder / "table", preimages=True)
    rule = MergeRule(("key",), "id")
    for start in (0, 100):
        batch_df = spark.range(start, start + 100, 1, 4).withColumn(
            "key", F.col("id") % 150
        )
        table.merge(fail_first_attempt(batch_df), rule)
    assert collect_sorted(table.read()) == [(n, n % 150) for n in range(50, 200)]
    assert table.changes().count() == 150 + 2 * 50


def test_append_discards_files_from_failed_attempts(spark, folder):
    table = Table(spark, folder / "table")
    table.append(fail_first_attempt(spark.range(0, 100, 1, 4)))
    assert collect_sorted(table.read()) == [(n,) for n in range(100)]


def test_ranks_have_no_gaps_or_duplicates_on_task_retry(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = fail_first_attempt(spark.range(0, 200, 1, 4))
    ranked_df = with_running_totals(df, [], ["id"], {"rank": F.lit(1)})
    assert collect_sorted(ranked_df) == [(n, n + 1) for n in range(200)]
