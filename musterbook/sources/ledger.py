"""The ingest ledger: one row per attempted file, stored as one CSV log per run."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.operators.cleanse import empty_frame, union_sources
from musterbook.sources import schemas
from musterbook.sources.tables import Table
from musterbook.storage import LOSSLESS_CSV_OPTIONS, Location

SUCCESS = "success"
FAILED = "failed"
COLUMNS = schemas.names(schemas.INGEST_LEDGER)

# CSV cannot distinguish null from an empty string. These columns are never null, so nulls are read back as empty.
_NEVER_NULL_TEXT = ("run_id", "file_name", "source_folder", "status")


@dataclass(frozen=True)
class Ledger:
    """Run logs under ``logs/run_id=<run>/``, plus history imported from an earlier installation under ``history/``.

    Logs are immutable. A rerun writes a complete new log under ``repeated/``, which supersedes the original.
    """

    location: Location

    def read(self) -> DataFrame:
        """Return all ledger entries, or an empty DataFrame before the first run."""
        spark = self.location.spark
        logs_dir = self.location / "logs"
        dfs = [empty_frame(spark, schemas.INGEST_LEDGER)]
        if self._history.exists():
            dfs.append(self._history.read())
        if logs_dir.exists():
            logs_df = (
                spark.read.schema(schemas.INGEST_LEDGER)
                .options(**LOSSLESS_CSV_OPTIONS, mode="FAILFAST")
                .csv(logs_dir.uri)
            )
            dfs.append(logs_df.fillna("", subset=list(_NEVER_NULL_TEXT)))
        rerun_tables = {
            run_id: self._repeat_of(run_id)
            for run_id in (self.location / "repeated").children()
        }
        if rerun_dfs := {
            run_id: table.read()
            for run_id, table in rerun_tables.items()
            if table.exists()
        }:
            dfs = [
                union_sources(dfs).filter(~F.col("run_id").isin(*rerun_dfs)),
                *rerun_dfs.values(),
            ]
        return union_sources(dfs)

    def append(self, entries_df: DataFrame) -> None:
        """Append entries to their ``run_id`` partitions without modifying existing files."""
        rebalanced_df = entries_df.select(*COLUMNS).hint("rebalance", F.col("run_id"))
        writer = (
            rebalanced_df.write.mode("append")
            .partitionBy("run_id")
            .options(**LOSSLESS_CSV_OPTIONS)
        )
        writer.csv((self.location / "logs").uri)

    def append_run(self, run_id: str, entries_df: DataFrame) -> None:
        """Log one run. On a rerun, upsert by source folder and file name to keep each file's latest attempt."""
        if not (self.location / "logs" / f"run_id={run_id}").exists():
            self.append(entries_df)
            return
        unchanged_df = (
            self.read()
            .filter(F.col("run_id") == run_id)
            .join(entries_df, ["source_folder", "file_name"], "left_anti")
        )
        self._repeat_of(run_id).materialize(
            entries_df.select(*COLUMNS).unionByName(unchanged_df)
        )

    def import_history(self, entries_df: DataFrame) -> None:
        """Bulk import entries from past runs as Parquet, avoiding one small file per run."""
        self._history.append(entries_df.select(*COLUMNS))

    def _repeat_of(self, run_id: str) -> Table:
        return Table(self.location / "repeated" / run_id)

    @property
    def _history(self) -> Table:
        return Table(self.location / "history")
