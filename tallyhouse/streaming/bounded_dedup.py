"""Deduplicate an unbounded stream while keeping only a few days of state.

Spark's ``dropDuplicatesWithinWatermark`` measures from a key's first row and keeps an arbitrary
row within a batch. Here every duplicate resets the key's TTL, and the earliest row is kept. Rows
must arrive in landing date order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.dedup import first_per_key
from tallyhouse.sources.file_stream import Batch, Stream
from tallyhouse.sources.table import Table
from tallyhouse.streaming.runner import Progress, process_pending_batches

DEDUP_WINDOW_DAYS = 7


def deduplicate_within_window(
    df: DataFrame, state_df: DataFrame, keys: Sequence[str], days: int
) -> DataFrame:
    """Return rows whose key wasn't seen in ``df`` or ``state_df`` in the preceding ``days``."""

    daily = first_per_key(
        df.dropna(subset=list(keys)), [*keys, "landed_on"], ["row_id"]
    )
    events = daily.withColumn("_is_new", F.lit(True)).unionByName(
        state_df.withColumn("_is_new", F.lit(False)), allowMissingColumns=True
    )
    # The input has one row per key and day here, which bounds the size of each window partition.
    previous = F.lag("landed_on").over(
        Window.partitionBy(*keys).orderBy("landed_on", "_is_new")
    )
    gap_days = F.col("_silence")
    return (
        events.withColumn("_silence", F.datediff("landed_on", previous))
        .filter(F.col("_is_new") & (gap_days.isNull() | (gap_days > days)))
        .select(*df.columns)
    )


def deduplicate_stream(
    source: Stream,
    keys: Sequence[str],
    target: Table,
    state: Table,
    progress: Progress,
    days: int = DEDUP_WINDOW_DAYS,
) -> None:
    """Append a stream's deduplicated rows to ``target``, tracking recent keys in ``state``."""

    def write_batch(df: DataFrame, batch: Batch | None) -> None:
        events = df.select(*keys, "landed_on")
        state_df = state.read() if state.continues(batch) else events.limit(0)
        max_state_date = state_df.agg(F.max("landed_on")).scalar()
        max_batch_date, out_of_order = events.agg(
            F.max("landed_on"), F.min("landed_on") < max_state_date
        ).first()
        if out_of_order and not state.holds(batch):
            raise ValueError(
                "a delivery holds rows that landed before rows already passed on"
            )

        # Write the output first: a batch retried after a failure must see the previous state.
        target.append(deduplicate_within_window(df, state_df, keys, days), batch)
        recent = events.dropna().unionByName(state_df)
        recent = recent.filter(
            F.col("landed_on") >= F.date_sub(F.lit(max_batch_date), days)
        )
        state.replace(
            recent.groupBy(*keys).agg(F.max("landed_on").alias("landed_on")), batch
        )

    process_pending_batches(source, write_batch, [target, state], progress)
