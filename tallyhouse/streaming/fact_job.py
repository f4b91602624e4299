"""Load a fact feed through bronze, silver and gold, as three streams chained by tables."""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.bookkeeping import ARRIVAL, PROCESSED_TIME, SOURCE_VERSION
from tallyhouse.layers.facts import Fact
from tallyhouse.operators.frames import cast_columns
from tallyhouse.operators.joins import join_on
from tallyhouse.operators.upsert import (
    CHANGE_TYPE,
    COMMIT_VERSION,
    DELETE,
    NEW_IMAGES,
    MergeRule,
)
from tallyhouse.sources.file_stream import MAX_BATCH_BYTES, Batch, Stream
from tallyhouse.sources.landing import LandingFolder
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.table import Table
from tallyhouse.streaming.ingest import ingest_files, with_stored_schema
from tallyhouse.streaming.runner import Progress, process_pending_batches
from tallyhouse.warehouse import BRONZE, GOLD, SILVER, Warehouse


@dataclass(frozen=True)
class FactJob:
    """Incremental load job for one fact feed. Each layer has its own checkpoint.

    ``after_write`` is called with the layer and the batch after each batch is written.
    """

    warehouse: Warehouse
    fact: Fact
    batch_bytes: int = MAX_BATCH_BYTES
    after_write: Callable[[str, Batch], None] | None = None

    def table(self, layer: str) -> Table:
        return self.warehouse.table(layer, self.fact.name)

    @property
    def file_ledger(self) -> Table:
        """Audit table with one row per ingested landing file."""
        return self.warehouse.audit(f"{self.fact.name}_files")

    @property
    def upserted_tables(self) -> list[Table]:
        return [*self._silver_tables, self.table(GOLD)]

    def run(self, source: LandingFolder | Stream) -> None:
        """Process all new source data through the three layers."""
        self.load_bronze(source)
        self.load_silver()
        self.load_gold()

    def rebuild(self) -> None:
        """Fully refresh silver and gold from bronze, for example after a rule change."""
        self._progress(SILVER).start_over(self.table(BRONZE).commit().origin)
        self.load_silver()
        self.load_gold()

    def withdraw(self, deliveries: Collection[date | str]) -> None:
        """Permanently roll back deliveries from silver and gold. Bronze keeps their rows.

        A delivery is identified by its file, or by its landing date for archived rows. Each
        affected key reverts to the row it would have had without the delivery, or is deleted.
        """
        if new_deliveries := sorted({*map(str, deliveries)} - {*self._withdrawn()}):
            delivery_col = F.explode(F.lit(new_deliveries)).alias("delivery")
            self._withdrawals.append(
                self.warehouse.spark.range(0, 1, 1, 1).select(delivery_col)
            )
        if self.fact.repeat_columns:
            # Resend detection depends on all earlier rows, including discarded ones.
            self.rebuild()
            return
        self.load_silver()
        self.load_gold()
        if self._restore_withdrawn_keys():
            self.load_gold()

    def load_bronze(self, source: LandingFolder | Stream) -> None:
        """Append new CSV files, or new rows from an already typed stream, to bronze."""
        bronze = self.table(BRONZE)
        progress = self._progress(BRONZE)
        if isinstance(source, LandingFolder):
            feed = self.fact.feed
            if source.infer_types:
                feed = with_stored_schema(
                    feed, source, self.warehouse.audit(f"{feed.name}_schema")
                )
                progress = replace(progress, rules="inferred types")
            ingest_files(source, feed, bronze, self.file_ledger, progress)
        else:
            process_pending_batches(
                source, bronze.append, [bronze], progress, replayable=False
            )

    def load_silver(self, bronze: Stream | None = None) -> None:
        """Clean new rows from bronze, or an equivalent stream, and upsert them into silver."""

        def write_batch(df: DataFrame, batch: Batch | None) -> None:
            cleaned = self.fact.clean(df).withColumn(
                PROCESSED_TIME, F.current_timestamp()
            )
            if self.fact.repeat_columns:
                self._upsert_unless_resent(cleaned, batch)
            else:
                self.table(SILVER).merge(
                    cleaned, self.fact.silver_rule, batch, rereadable=True
                )

        source = bronze or self.table(BRONZE).change_stream(self.batch_bytes)
        filtered = source.transform(self._counting)
        process_pending_batches(
            filtered, write_batch, self._silver_tables, self._progress(SILVER)
        )

    def load_gold(self, changes: Stream | None = None) -> None:
        """Apply inserts and updates from silver, or another change feed, to gold.

        Silver deletes rows only when a delivery is withdrawn; those deletes also propagate to gold.
        """
        gold = self.table(GOLD)
        delete_types = (
            [DELETE] if changes is None and self._withdrawals.exists() else []
        )

        def to_gold_changes(df: DataFrame) -> DataFrame:
            filtered = df.filter(F.col(CHANGE_TYPE).isin(*NEW_IMAGES, *delete_types))
            version = F.col(COMMIT_VERSION).alias(SOURCE_VERSION)
            return self.fact.to_gold(filtered, version, CHANGE_TYPE)

        def write_batch(df: DataFrame, batch: Batch | None) -> None:
            if changes is None and self.table(SILVER).commit().only_inserts:
                # Silver is insert-only, so each key appears once and needs no shuffle or lookup.
                gold.append(df.drop(CHANGE_TYPE), batch, self.fact.gold_keys)
            elif delete_types:
                self._upsert_and_delete(df, batch)
            else:
                # A single silver version changes each key at most once.
                is_unique = changes is None and _is_single_version(df)
                rule = replace(self.fact.gold_rule, deduplicated=is_unique)
                gold.merge(df.drop(CHANGE_TYPE), rule, batch, rereadable=True)

        source = changes or self.table(SILVER).change_stream(self.batch_bytes)
        process_pending_batches(
            source.transform(to_gold_changes), write_batch, [gold], self._progress(GOLD)
        )

    @property
    def _seen(self) -> Table:
        return self.warehouse.audit(f"{self.fact.name}_seen")

    @property
    def _withdrawals(self) -> Table:
        return self.warehouse.audit(f"{self.fact.name}_withdrawn")

    @property
    def _silver_tables(self) -> list[Table]:
        state_tables = [self._seen] if self.fact.repeat_columns else []
        return [*state_tables, self.table(SILVER)]

    def _upsert_unless_resent(self, df: DataFrame, batch: Batch | None) -> None:
        """Upsert into silver, tracking distinct rows so a resend can't overwrite a newer row."""
        seen, keys = self._seen, self.fact.feed.keys
        seen.merge(df, self.fact.repeat_rule, batch)
        changed_keys = seen.last_changes().select(*keys).distinct()
        deduplicated = self.fact.silver_rule.winners(
            seen.read_around(changed_keys, keys)
        )
        rule = MergeRule(keys)
        self.table(SILVER).merge(
            rule.join(deduplicated, changed_keys, "left_semi"), rule, batch
        )

    def _withdrawn(self) -> list[str]:
        """Return the withdrawn deliveries. They are caller-supplied, so safe to collect."""
        table = self._withdrawals
        return (
            [row.delivery for row in table.read().collect()] if table.exists() else []
        )

    def _counting(self, bronze: DataFrame) -> DataFrame:
        """Filter out withdrawn bronze rows and cast the rest to the feed's declared schema."""
        if withdrawn := self._withdrawn():
            bronze = bronze.filter(~_is_from_deliveries(bronze, withdrawn))
        return bronze.select(*cast_columns(bronze, self.fact.feed.types), ARRIVAL)

    def _restore_withdrawn_keys(self) -> bool:
        """Replace or delete silver rows from withdrawn deliveries. Return whether any existed."""
        silver = self.table(SILVER)
        rule = MergeRule(self.fact.feed.keys)
        existing = silver.read()
        affected = materialize(
            existing.filter(_is_from_deliveries(existing, self._withdrawn()))
        )
        if affected.isEmpty():
            return False
        candidates = self._counting(self.table(BRONZE).read_around(affected, rule.keys))
        remaining = self.fact.to_silver(
            rule.join(candidates, affected.select(*rule.keys), "left_semi")
        )
        restored = remaining.withColumn(PROCESSED_TIME, F.current_timestamp())
        silver.merge(restored, rule, covers=lambda _target: affected)
        return True

    def _upsert_and_delete(self, changes: DataFrame, batch: Batch | None) -> None:
        gold, rule = self.table(GOLD), self.fact.gold_rule
        latest = materialize(rule.winners(changes))
        is_delete = F.col(CHANGE_TYPE) == DELETE
        version = F.col(SOURCE_VERSION).alias("deleted_in")
        deleted = latest.filter(is_delete).select(*rule.keys, version)

        def find_rows_to_delete(_target: DataFrame) -> DataFrame:
            is_older = F.col(SOURCE_VERSION) < F.col("deleted_in")
            candidates = gold.read_around(deleted, rule.keys)
            return join_on(
                candidates, deleted, rule.keys, "left_semi", condition=is_older
            )

        upserts = latest.filter(~is_delete).drop(CHANGE_TYPE)
        gold.merge(
            upserts, replace(rule, deduplicated=True), batch, covers=find_rows_to_delete
        )

    def _progress(self, layer: str) -> Progress:
        listener = self.after_write and partial(self.after_write, layer)
        rules = "" if layer == BRONZE else self.fact.options
        return Progress(
            self.warehouse.checkpoints / layer / self.fact.name, listener, rules
        )


def _is_single_version(changes: DataFrame) -> bool:
    min_version, max_version = changes.agg(
        F.min(SOURCE_VERSION), F.max(SOURCE_VERSION)
    ).first()
    return min_version == max_version


def _is_from_deliveries(df: DataFrame, deliveries: Collection[str]) -> Column:
    """Build a predicate for rows from ``deliveries``, identified by the first ``ARRIVAL`` field."""
    field = df.schema[ARRIVAL].dataType[0]
    return F.col(ARRIVAL)[field.name].cast("string").isin(list(deliveries))
