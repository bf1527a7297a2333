"""Streaming jobs for folder listings and export files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.operators.cleanse import row_counts, union_sources
from musterbook.operators.ordered import (
    max_before,
    last_per_key,
    add_running_aggregates,
)
from musterbook.operators.skew import semi_join
from musterbook.plans.exports.layout import OK
from musterbook.plans.ingest import bronze
from musterbook.plans.ingest.planning import (
    FEED_KEY,
    FILE_KEY,
    SKIP,
    classify_change,
    route_files,
)
from musterbook.sources import schemas
from musterbook.sources.archive import Archive
from musterbook.sources.tables import Table
from musterbook.storage import Location, stage
from musterbook.streaming.job import StreamJob


class FileChanges(StreamJob):
    """Emits one change event per new or modified export from a stream of folder listings.

    The output table also serves as state, since it holds the latest modification time seen for each file. In-order
    listings only append events, while a late listing corrects the events that follow it.
    """

    name = "file_changes"
    schema = (
        "source_folder string, file_name string, listed_at timestamp_ntz, version_id bigint, table_name string, "
        "file_last_modified timestamp_ntz, previous_modified timestamp_ntz, action string"
    )
    key = (*FILE_KEY, "listed_at")
    bucket_by = tuple(FILE_KEY)

    def transform(self, source: DataFrame) -> DataFrame:
        routed_files = route_files(source, self.warehouse.feeds.routes)
        return routed_files.select(
            *FILE_KEY, "listed_at", "version_id", "table_name", "file_last_modified"
        )

    def write_batch(
        self, batch: DataFrame, batch_id: int, scratch_dir: Location
    ) -> None:
        existing_events = stage(
            semi_join(self.table.read_near(batch), batch, FILE_KEY),
            scratch_dir / "announced",
        )
        listings = batch.unionByName(existing_events.select(*batch.columns)).distinct()
        previous_modified = max_before(F.col("file_last_modified"))
        with_previous = add_running_aggregates(
            listings, FILE_KEY, ["listed_at"], previous_modified=previous_modified
        )
        events = with_previous.withColumn(
            "action", classify_change("previous_modified")
        ).filter(F.col("action") != SKIP)
        events = stage(events.select(*existing_events.columns), scratch_dir / "due")
        if existing_events.subtract(events).isEmpty():
            self.table.append(events.subtract(existing_events))
        else:
            self.table.replace_keys(existing_events, events)


class BronzeLoad(StreamJob):
    """Loads exports into the bronze tables as they arrive, in any order.

    The job's output table tracks the file currently loaded for each feed. Only a newer, valid file can replace it,
    so late-arriving older files and corrupt newer files never overwrite valid data.
    """

    name = "loaded_exports"
    schema = (
        "source_folder string, table_name string, version_id bigint, file_name string, "
        "file_last_modified timestamp_ntz"
    )
    key = tuple(FEED_KEY)

    @property
    def rejected(self) -> Table:
        """The quarantine table of files that failed to load, with the validation result and failure reason."""
        return self.warehouse.table("quarantine", "streamed_exports")

    def tables_written(self) -> list[Table]:
        return [
            self.table,
            self.rejected,
            *map(self.warehouse.bronze, self.warehouse.feeds.tables),
        ]

    def contents(self) -> DataFrame:
        """Return each feed's current file with its actual row count in the bronze table."""
        bronze_tables = self.warehouse.bronze_tables()
        if not bronze_tables:
            return self.table.read().withColumn("row_count", F.lit(0).cast("long"))
        return self.table.read().join(
            row_counts(bronze_tables, by=["source_folder"]), FEED_KEY
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return route_files(source, self.warehouse.feeds.routes)

    def write_batch(
        self, batch: DataFrame, batch_id: int, scratch_dir: Location
    ) -> None:
        # Deduplication shuffles the file contents, so only run it when the batch has duplicate version IDs.
        if not batch.groupBy("version_id").count().filter("count > 1").isEmpty():
            batch = stage(
                batch.dropDuplicates(["version_id"]), scratch_dir / "delivered_once"
            )
        archive = Archive(batch)
        columns = schemas.names(self.schema)
        decoded = bronze.decode(
            archive.index(), lambda _: archive.pieces(), scratch_dir
        )
        current_files = self.table.read_near(decoded.accepted)
        candidate_files = union_sources(
            [decoded.accepted.select(*columns), current_files]
        )
        latest_files = last_per_key(
            candidate_files, FEED_KEY, ["file_last_modified", "file_name", "version_id"]
        )
        new_files = latest_files.join(current_files, "version_id", "left_anti")
        selected_files = stage(
            decoded.accepted.join(new_files, "version_id", "left_semi"),
            scratch_dir / "winners",
        )

        selected_files = bronze.write_accepted_files(
            self.warehouse, decoded.records, selected_files
        )
        is_ok = F.col("verdict") == OK
        failed_files = decoded.files.unionByName(selected_files).filter(~is_ok)
        self.rejected.append(
            failed_files.select(*columns, "verdict", "reason"), batch_id
        )
        self.table.replace_keys(
            selected_files.filter(is_ok), selected_files.filter(is_ok).select(*columns)
        )
