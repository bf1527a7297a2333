"""Streaming queries over a dataset. Each processes all available input into a new warehouse and returns the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from musterbook.plans.report.inputs import load_badges, load_contracts
from musterbook.sources.dataset import Dataset
from musterbook.sources.warehouse import Warehouse
from musterbook.streaming.accounts import (
    AccessAlerts,
    AccountActivity,
    PersonStatus,
    ReenabledAccounts,
)
from musterbook.streaming.files import BronzeLoad, FileChanges

_BATCH_BYTES_PER_CORE = 512 << 20


def stream_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new or modified export files as folder listings arrive.

    Changes are reported without waiting for the daily run.
    """
    dataset = Dataset(spark, data_dir)
    return FileChanges(Warehouse.empty(dataset)).drain(
        _read_batched_stream(dataset, "folder_listings")
    )


def stream_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest exports into empty bronze tables as they arrive, and return each feed's file and stored rows.

    Each feed ends up with its latest loadable file, regardless of arrival order.
    """
    dataset = Dataset(spark, data_dir)
    job = BronzeLoad(Warehouse.empty(dataset))
    job.drain(_read_batched_stream(dataset, "export_files"))
    return job.contents()


def stream_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics for the directory's change feed.

    The metrics help identify outages, spikes and ingestion lag.
    """
    dataset = Dataset(spark, data_dir)
    return AccountActivity(Warehouse.empty(dataset)).drain(
        _read_batched_stream(dataset, "directory_updates")
    )


def stream_access_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts for enabled accounts used or modified after their owner's contract or badge has ended.

    Each update produces at most one alert.
    """
    dataset = Dataset(spark, data_dir)
    job = AccessAlerts(
        Warehouse.empty(dataset), load_contracts(dataset), load_badges(dataset)
    )
    return job.drain(_read_batched_stream(dataset, "directory_updates"))


def stream_reenabled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accounts that were re-enabled after being disabled.

    A late-arriving update may add or retract a result.
    """
    dataset = Dataset(spark, data_dir)
    return ReenabledAccounts(Warehouse.empty(dataset)).drain(
        _read_batched_stream(dataset, "directory_updates")
    )


def stream_person_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contractor's status after applying all directory updates, for a fixed report date.

    The table is up to date after every micro-batch.
    """
    dataset = Dataset(spark, data_dir)
    job = PersonStatus(
        Warehouse.empty(dataset),
        load_contracts(dataset),
        load_badges(dataset),
        dataset.table("directory_accounts"),
    )
    return job.drain(_read_batched_stream(dataset, "directory_updates"))


def _read_batched_stream(dataset: Dataset, table_name: str) -> DataFrame:
    """Stream a table in micro-batches sized for the cluster, so progress through a backlog is checkpointed after each."""
    return dataset.stream(
        table_name,
        maxBytesPerTrigger=dataset.spark.sparkContext.defaultParallelism
        * _BATCH_BYTES_PER_CORE,
    )
