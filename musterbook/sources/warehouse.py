"""Storage layout and table accessors for a warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from musterbook.config import DEFAULT_FEEDS, FeedConfig
from musterbook.session import run_concurrently
from musterbook.sources.dataset import Dataset
from musterbook.sources.external import scan_existing
from musterbook.sources.ledger import Ledger
from musterbook.sources.tables import Table
from musterbook.storage import Location, new_staging_location


def namespaces_for(prefix: str) -> dict[str, str]:
    """Map each published layer to a namespace: the prefix ``hr_`` gives ``hr_bronze``, ``hr_silver`` and ``hr_gold``."""
    return {layer: prefix + layer for layer in ("bronze", "silver", "gold")}


@dataclass(frozen=True)
class Warehouse:
    """A root folder with one subfolder per layer. All state is persisted there, so any session can reopen it.

    Attributes:
        namespaces: the session catalog namespace for each layer to publish. Every write registers the current
            version as ``namespace.table``, so consumers can query it without a path or this library.
    """

    root: Location
    feeds: FeedConfig = DEFAULT_FEEDS
    namespaces: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str,
        feeds: FeedConfig = DEFAULT_FEEDS,
        namespaces: Mapping[str, str] | None = None,
    ) -> Warehouse:
        """Open the warehouse at ``root``, which need not exist yet."""
        return cls(Location(spark, root), feeds, namespaces or {})

    @classmethod
    def empty(
        cls, dataset: Dataset, namespaces: Mapping[str, str] | None = None
    ) -> Warehouse:
        """Create an empty warehouse in the cluster's shared folder, using the dataset's feed configuration."""
        return cls(
            new_staging_location(dataset.spark, "warehouse"),
            dataset.feeds,
            namespaces or {},
        )

    @classmethod
    def copy_of(
        cls, dataset: Dataset, namespaces: Mapping[str, str] | None = None
    ) -> Warehouse:
        """Create a warehouse seeded with copies of the dataset's bronze tables and ledger."""
        return cls.empty(dataset, namespaces).take_over(dataset)

    def take_over(self, dataset: Dataset) -> Warehouse:
        """Import the bronze tables and ledger from a previous deployment, skipping unreadable badge tables."""

        def copy_table(name: str) -> DataFrame:
            self.bronze(name).materialize(df := dataset.table(name))
            return df

        copy_all = partial(
            scan_existing,
            self.spark,
            self.feeds.tables,
            copy_table,
            required=[self.feeds.contract_table],
        )
        run_concurrently(
            self.spark, copy_all, lambda: self.ledger.import_history(dataset.ledger())
        )
        return self

    @property
    def spark(self) -> SparkSession:
        return self.root.spark

    @property
    def ledger(self) -> Ledger:
        return Ledger(self.root / "ledger")

    def table(self, layer: str, name: str, key: Sequence[str] = ()) -> Table:
        """Return the named table in the given layer."""
        catalog_name = (
            f"{self.namespaces[layer]}.{name}" if layer in self.namespaces else None
        )
        return Table(self.root / layer / name, key, catalog_name=catalog_name)

    def stored_tables(self, layer: str) -> dict[str, Table]:
        """Return the existing tables in a layer, keyed by name."""
        tables = {
            name: self.table(layer, name) for name in (self.root / layer).children()
        }
        return {name: table for name, table in tables.items() if table.exists()}

    def bronze(self, name: str) -> Table:
        """Return a bronze table. Exports are full snapshots, so each load replaces all rows for its source folder."""
        return self.table("bronze", name, key=["source_folder"])

    def bronze_tables(self) -> dict[str, DataFrame]:
        """Read the existing bronze tables. Unreadable badge tables are skipped; an unreadable contract table raises."""
        required_tables = (
            [self.feeds.contract_table]
            if self.bronze(self.feeds.contract_table).exists()
            else []
        )
        return scan_existing(
            self.spark,
            self.feeds.tables,
            lambda name: self.bronze(name).read(),
            required=required_tables,
        )

    @property
    def contracts(self) -> Table:
        return self.table("silver", "contracts")

    @property
    def badges(self) -> Table:
        return self.table("silver", "badges")

    @property
    def accounts(self) -> Table:
        """The directory snapshot that the change feed is merged into."""
        return self.table("silver", "directory_accounts", key=["samaccountname"])

    @property
    def report(self) -> Table:
        return self.table("gold", "master_status", key=["emplid"])

    def publish(self) -> list[str]:
        """Register the existing tables in the session catalog and return their names. No data is scanned."""
        tables = [
            table
            for layer in self.namespaces
            for table in self.stored_tables(layer).values()
        ]
        for table in tables:
            table.publish()
        return [table.catalog_name for table in tables]

    def superseded(self, keep: int = 1) -> list[str]:
        """List older folders not referenced by each table's latest ``keep`` versions, for use by a retention job."""
        tables = (
            table
            for layer in self.root.children()
            for table in self.stored_tables(layer).values()
        )
        return [folder for table in tables for folder in table.superseded(keep)]
