"""Storage layout for a warehouse's tables and job checkpoints."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.scratch import scratch_folder
from tallyhouse.sources.storage import Location
from tallyhouse.sources.table import Table

BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")
# Stored outside the medallion layers: audit findings, rejected rows and incremental job state.
AUDIT = "audit"


@dataclass(frozen=True)
class Warehouse:
    """Storage locations for each layer, audit tables and checkpoints."""

    bronze_folder: Location
    silver_folder: Location
    gold_folder: Location
    audit_folder: Location
    checkpoints: Location

    @classmethod
    def at(
        cls, spark: SparkSession, tables_path: str, checkpoints_path: str
    ) -> "Warehouse":
        """Create a warehouse with all tables under one root. Folders are created on first write."""
        root = Location(spark, tables_path)
        return cls(
            *[root / name for name in (*LAYERS, AUDIT)],
            Location(spark, checkpoints_path),
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch space."""
        root = scratch_folder(spark)
        return cls.at(spark, (root / "tables").path, (root / "checkpoints").path)

    @property
    def spark(self) -> SparkSession:
        return self.checkpoints.spark

    def folder(self, layer: str) -> Location:
        return self._folders[layer]

    def table(self, layer: str, name: str) -> Table:
        """Return a layer's table. Silver tables also record preimages for downstream consumers."""
        return Table(self.spark, self._folders[layer] / name, preimages=layer == SILVER)

    def audit(self, name: str, *, preimages: bool = False) -> Table:
        """Return an audit table of findings, rejected rows or job state."""
        return Table(self.spark, self.audit_folder / name, preimages=preimages)

    def silver(self, name: str) -> DataFrame:
        return self.table(SILVER, name).read()

    def gold(self, name: str) -> DataFrame:
        return self.table(GOLD, name).read()

    def tables(self) -> Iterator[tuple[str, str, Table]]:
        """Yield ``(layer, name, table)`` for every existing table."""
        for layer, folder in self._folders.items():
            for name in folder.names():
                if (table := self.table(layer, name)).exists():
                    yield layer, name, table

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view named ``<layer>_<name>``."""
        for layer, name, table in self.tables():
            table.read().createOrReplaceTempView(f"{layer}_{name}")

    @property
    def _folders(self) -> dict[str, Location]:
        return {
            BRONZE: self.bronze_folder,
            SILVER: self.silver_folder,
            GOLD: self.gold_folder,
            AUDIT: self.audit_folder,
        }
