"""Shared setup for the runs of a backlog. All listings, and thus the folders they can change, are known in advance."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.plans.ingest.planning import get_pending_listings
from musterbook.sources.tables import SplitTable
from musterbook.sources.warehouse import Warehouse
from musterbook.storage import scratch, stage, unsorted_partition_writes


@dataclass(frozen=True, kw_only=True)
class ReplayWarehouse(Warehouse):
    """A warehouse whose bronze tables are configured with the folders that a backlog may overwrite."""

    split_tables: Mapping[str, SplitTable]

    def bronze(self, name: str) -> SplitTable:
        return self.split_tables[name]


@contextmanager
def replay(
    warehouse: Warehouse, listings: DataFrame
) -> Iterator[tuple[ReplayWarehouse, DataFrame]]:
    """Yield a warehouse prepared for a backlog, and the pending listings. Only their files may be loaded through it.

    A nested replay of a subset of those listings reuses this setup.
    """
    if isinstance(warehouse, ReplayWarehouse):
        yield warehouse, listings
        return
    spark, feeds = warehouse.spark, warehouse.feeds
    with scratch(spark) as work_dir, unsorted_partition_writes(spark):
        pending = stage(
            get_pending_listings(listings, warehouse.ledger.read(), feeds.routes),
            work_dir / "due",
        )
        folders = {
            name: pending.filter(F.col("table_name") == name).select("source_folder")
            for name in feeds.tables
        }
        tables = {
            name: SplitTable(**vars(warehouse.bronze(name)), expected=keys)
            for name, keys in folders.items()
        }
        yield ReplayWarehouse(**vars(warehouse), split_tables=tables), pending
