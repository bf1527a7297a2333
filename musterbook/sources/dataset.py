"""A folder of input tables, each a ``<name>.parquet`` file or directory, and its as-of date."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from musterbook.config import DEFAULT_FEEDS, FeedConfig
from musterbook.operators.cleanse import empty_frame
from musterbook.sources import schemas
from musterbook.sources.archive import Archive
from musterbook.sources.external import scan_existing
from musterbook.storage import Location

RUN_TIME_SETTING = "spark.musterbook.runTime"
DEFAULT_RUN_TIME = "2024-06-15 12:00:00"

# How far the directory's change feed extends past the run time.
CHANGE_FEED_SPAN = dt.timedelta(days=14)

_DECLARED_SCHEMAS = {
    "directory_updates": schemas.DIRECTORY_UPDATES,
    "folder_listings": schemas.FOLDER_LISTINGS,
    "export_files": schemas.EXPORT_FILES,
    "ingest_ledger": schemas.INGEST_LEDGER,
    "review_decisions": schemas.REVIEW_DECISIONS,
}


@dataclass(frozen=True)
class Dataset:
    """Read-only input for the built-in queries."""

    spark: SparkSession
    folder: str
    feeds: FeedConfig = DEFAULT_FEEDS

    @property
    def run_time(self) -> dt.datetime:
        """The UTC as-of timestamp for all queries, configured by ``spark.musterbook.runTime``."""
        return dt.datetime.fromisoformat(
            self.spark.conf.get(RUN_TIME_SETTING, DEFAULT_RUN_TIME)
        )

    @property
    def report_day(self) -> dt.date:
        """The as-of date for evaluating contracts."""
        return self.run_time.date()

    def table(self, name: str) -> DataFrame:
        """Read a table. Schemas of externally produced tables are inferred, so missing columns can be detected."""
        reader = (
            self.spark.read.schema(_DECLARED_SCHEMAS[name])
            if name in _DECLARED_SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self._path(name))

    def archive(self) -> Archive:
        """Return the archive of export files."""
        return Archive(self.table("export_files"))

    def badge_tables(self) -> dict[str, DataFrame]:
        """Return the readable badge tables."""
        return scan_existing(self.spark, self.feeds.badge_tables, self.table)

    def bronze_tables(self) -> dict[str, DataFrame]:
        """Return the required contract roster and any readable badge tables."""
        return scan_existing(
            self.spark,
            self.feeds.tables,
            self.table,
            required=[self.feeds.contract_table],
        )

    def ledger(self) -> DataFrame:
        """Return the ingest ledger of past runs, or an empty DataFrame if the dataset has none."""
        if Location(self.spark, self._path("ingest_ledger")).exists():
            return self.table("ingest_ledger")
        return empty_frame(self.spark, schemas.INGEST_LEDGER)

    def stream(self, name: str, **options: str | int) -> DataFrame:
        """Stream a table with its declared schema. ``options`` such as ``maxFilesPerTrigger`` control batch size."""
        # Using a glob lets the path be either a single file or a directory that keeps receiving files.
        path = f"{self.folder}/{{{name}.parquet}}"
        return (
            self.spark.readStream.schema(_DECLARED_SCHEMAS[name])
            .options(**options)
            .parquet(path)
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
