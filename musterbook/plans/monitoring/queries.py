"""Predefined feed health queries over the ledger and listings of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from musterbook.plans.monitoring import listings, loads, offices
from musterbook.plans.report.inputs import load_sources
from musterbook.sources.dataset import Dataset
from musterbook.sources.warehouse import Warehouse


def ledger_last_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger as one CSV log per run, and recover every file's state from those logs.

    The logs alone must be sufficient to determine which files have been loaded.
    """
    data = Dataset(spark, data_dir)
    ledger = Warehouse.empty(data).ledger
    ledger.append(data.ledger())
    return loads.file_states(ledger.read())


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age of the loaded data per folder and feed.

    The report's ingest date only records when the job ran.
    """
    data = Dataset(spark, data_dir)
    return loads.feed_freshness(data.ledger(), data.feeds.tables, data.report_day)


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's streaks of consecutive failures, and whether it recovered.

    A failed file does not fail the run, so it can go unnoticed for weeks.
    """
    return loads.failure_streaks(Dataset(spark, data_dir).ledger())


def wasted_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loads that reloaded the same version or overwrote a newer version with an older one.

    The former wastes time, and the latter loses data.
    """
    return loads.wasted_loads(Dataset(spark, data_dir).ledger())


def row_count_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loads with less than half or more than twice the feed's recent median row count.

    These indicate a truncated or duplicated export.
    """
    return loads.row_count_swings(Dataset(spark, data_dir).ledger())


def bronze_ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each folder's bronze row count with its last successful load in the ledger.

    A mismatch means that rows were changed outside the load process.
    """
    data = Dataset(spark, data_dir)
    return loads.bronze_ledger_audit(
        data.bronze_tables(), data.ledger(), data.feeds.tables
    )


def vanished_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exports that were deleted or renamed between consecutive listings.

    Their rows remain in the tables and become stale.
    """
    data = Dataset(spark, data_dir)
    return listings.vanished_files(data.table("folder_listings"), data.feeds.routes)


def office_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each office's headcount by status, rejected row count and feed health metrics.

    Each row summarizes what one office needs to correct.
    """
    data = Dataset(spark, data_dir)
    return offices.office_scorecard(
        data.bronze_tables(), load_sources(data), data.ledger(), data.feeds
    )
