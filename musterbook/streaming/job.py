"""Shared streaming job logic: query startup and micro-batch writes to the target tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from musterbook.sources.tables import Table
from musterbook.sources.warehouse import Warehouse
from musterbook.storage import Location, scratch, stage_with_count

# Initial bucket count for tables that micro-batches look up by key. The count increases as a table grows.
STATE_BUCKETS = 32

# Number of table versions retained after each batch, so in-flight reads of an older version can finish.
VERSIONS_KEPT = 5


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task; an aggregate combines them before the shuffle.
    A row is new if its min and max batch timestamps match. A replayed batch reuses its timestamp and emits the same rows.
    """
    timestamped_df = stream.withColumn("_stamp", F.current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream.columns).agg(
        (F.min("_stamp") == F.max("_stamp")).alias("_is_new")
    )
    return flagged_df.filter("_is_new").drop("_is_new")


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for a streaming job that maintains ``table``.

    Subclasses set the table's ``name``, ``schema`` and ``key``, and implement ``write_batch``. If
    ``bucket_by`` is set, each batch reads and rewrites only the buckets that contain its keys.
    """

    warehouse: Warehouse

    name: ClassVar[str]
    schema: ClassVar[str]
    key: ClassVar[tuple[str, ...]] = ()
    bucket_by: ClassVar[tuple[str, ...]] = ()

    @property
    def table(self) -> Table:
        """The job's output table."""
        return self._keyed("live", self.name, self.key, self.bucket_by)

    def tables_written(self) -> list[Table]:
        """Return the tables this job writes to. Their old versions are expired after each batch."""
        return [self.table]

    def start(
        self, source: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query from its checkpoint. With a ``trigger_interval``, e.g. ``'1 minute'``, it keeps running."""
        self.set_up()
        return (
            self.transform(source)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation", (self.warehouse.root / "progress" / self.name).uri
            )
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(self._handle)
            .start()
        )

    def drain(self, source: DataFrame) -> DataFrame:
        """Process all available data, stop the query and return the output table."""
        self.start(source).awaitTermination()
        return self.table.read()

    def set_up(self) -> None:
        """Create the resources needed before the first batch. Called on every start."""
        self.table.create(self.schema)

    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return source

    @abstractmethod
    def write_batch(
        self, batch_df: DataFrame, batch_id: int, staging_dir: Location
    ) -> None:
        """Write one non-empty micro-batch. The same batch may be replayed after a restart.

        Args:
            staging_dir: directory for intermediate tables, deleted after the batch.
        """

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Stage the batch before writing it, so stateful operators run once and the writes use adaptive execution."""
        with scratch(self.warehouse.spark) as staging_dir:
            staged_df, row_count = stage_with_count(batch_df, staging_dir / "batch")
            if row_count:
                self.write_batch(staged_df, batch_id, staging_dir)
        for table in self.tables_written():
            table.expire(VERSIONS_KEPT)

    def _keyed(
        self, layer: str, name: str, key: Sequence[str], bucket_by: Sequence[str]
    ) -> Table:
        table = self.warehouse.table(layer, name, key)
        return (
            replace(table, bucket_by=bucket_by, min_buckets=STATE_BUCKETS)
            if bucket_by
            else table
        )
