"""Predefined ingestion queries over a dataset folder. Queries that write use a new warehouse in the shared folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.functions.text import column
from musterbook.plans import daily
from musterbook.plans.ingest import bronze, planning, silver, summaries
from musterbook.plans.report import history
from musterbook.plans.report.master import publish_report
from musterbook.sources import schemas
from musterbook.sources.archive import Fetch
from musterbook.sources.dataset import Dataset
from musterbook.sources.warehouse import Warehouse, namespaces_for
from musterbook.storage import Location, scratch, stage


def route_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files in every listing that match a feed, with their target table and reader settings.

    Useful for debugging why a file is or is not ingested.
    """
    data = Dataset(spark, data_dir)
    return planning.route_files(
        data.table("folder_listings"), data.feeds.routes
    ).select(
        "listed_at",
        *planning.FILE_KEY,
        "version_id",
        "file_last_modified",
        "table_name",
        "file_format",
        "header_row",
    )


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the load plan by comparing the latest listing with the full ledger.

    The plan shows which files the next run will load, skip or ignore.
    """
    data = Dataset(spark, data_dir)
    return planning.detect_changes(
        _get_latest_listing(data), data.ledger(), data.feeds.routes
    )


def latest_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the load plan from only the latest run's log, and flag the redundant reloads this would cause.

    Measures the work saved by reading the full ledger.
    """
    data = Dataset(spark, data_dir)
    return planning.latest_run_changes(
        _get_latest_listing(data), data.ledger(), data.feeds.routes
    )


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest listing's new and modified exports, and return one ledger row per attempt.

    A bad file is logged without failing the run.
    """
    data = Dataset(spark, data_dir)
    return _load(Warehouse.copy_of(data), data)


def catch_up_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one load per listing, oldest first, and return the ledger rows of all runs.

    After an outage, this leaves the ledger in the same state as if no day had been missed.
    """
    data = Dataset(spark, data_dir)
    with scratch(spark) as work_dir:
        return bronze.load_backlog(
            Warehouse.copy_of(data),
            data.table("folder_listings"),
            _build_backlog_fetcher(data, work_dir),
        )


def backfill_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every listed day, and return each person's stored status history as date ranges.

    The daily report is overwritten on each run, so use this to find out how long a person has needed review.
    """
    data = Dataset(spark, data_dir)
    listings = data.table("folder_listings")
    directory = data.table("directory_accounts")
    with scratch(spark) as work_dir:
        return history.backfill(
            Warehouse.copy_of(data),
            listings,
            _build_backlog_fetcher(data, work_dir),
            directory,
        )


def resume_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash before the ledger write, rerun the load, and return the stored roster.

    The result must match that of an uninterrupted run.
    """
    data = Dataset(spark, data_dir)
    interrupted = Warehouse.copy_of(data)
    bronze.write_changed_exports(
        interrupted, _get_latest_listing(data), data.archive().fetch
    )

    restarted = Warehouse.at(spark, interrupted.root.uri, data.feeds)
    _load(restarted, data)
    roster_table = data.feeds.contract_table
    return (
        restarted.bronze(roster_table)
        .read()
        .select([column(name) for name in data.table(roster_table).columns])
    )


def overwrite_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a load, then describe the columns of the stored bronze tables and flag the newly added ones.

    Shows how schema drift in the exports affects the tables.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.copy_of(data)
    known_columns = {
        name: table.columns for name, table in warehouse.bronze_tables().items()
    }
    _load(warehouse, data)
    return summaries.describe_columns(warehouse.bronze_tables(), known_columns)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the found, matched, already known, loaded and failed files per folder for today's load.

    Serves as the daily load summary for each office.
    """
    data = Dataset(spark, data_dir)
    with scratch(spark) as work_dir:
        run_log = bronze.to_ledger_rows(
            bronze.dry_run(_get_files_to_load(data, work_dir), data.archive().fetch),
            data.run_time,
        )
        return stage(
            summaries.run_summary(
                _get_latest_listing(data), data.ledger(), run_log, data.feeds.routes
            )
        )


def contract_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract lines that today's roster exports add or remove.

    Loading overwrites the roster, so this is the only record of the change.
    """
    data = Dataset(spark, data_dir)
    roster_table = data.feeds.contract_table
    with scratch(spark) as work_dir:
        roster_files = _get_files_to_load(data, work_dir).filter(
            F.col("table_name") == roster_table
        )
        incoming = bronze.decode(roster_files, data.archive().fetch, work_dir)
        return stage(
            summaries.contract_snapshot_diff(
                data.table(roster_table), incoming, data.report_day, data.feeds
            )
        )


def promote_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw roster into the silver contracts table, and return that table.

    Selects the columns the report needs, trims them and drops blank rows.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.empty(data)
    roster_table = data.feeds.contract_table
    silver.write_contracts(
        warehouse, {roster_table: data.table(roster_table)}, data.run_time
    )
    return warehouse.contracts.read()


def consolidate_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the mission areas' raw badge tables into the silver badges table, and return that table.

    The source schemas differ, and the report needs a single table.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.empty(data)
    warehouse.badges.create(schemas.SILVER_BADGES)
    silver.write_badges(warehouse, data.badge_tables(), data.run_time)
    return warehouse.badges.read()


def ingest_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job's first task, and return the resulting size of every bronze and silver table.

    This task can be scheduled independently of the report.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.copy_of(data)
    run_log = daily.ingest_to_silver(
        warehouse, _get_latest_listing(data), data.archive().fetch, data.run_time
    )
    return summaries.table_sizes(warehouse, run_log)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job on top of the dataset's tables and ledger, and return the stored report.

    A folder without a loadable new export keeps its existing rows.
    """
    data = Dataset(spark, data_dir)
    return _refresh(Warehouse.copy_of(data), data)


def first_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily job in an empty warehouse using only the listed files, and return the stored report.

    This is the initial load for a new installation.
    """
    data = Dataset(spark, data_dir)
    return _refresh(Warehouse.empty(data), data)


def publish_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish yesterday's tables and then today's under the same catalog names, and summarize both versions.

    A dashboard that reads ``muster_gold.master_status`` always gets the current report.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.copy_of(data, namespaces_for("muster_"))
    yesterday = data.run_time - dt.timedelta(days=1)
    daily.rebuild_silver_tables(warehouse, yesterday)
    publish_report(warehouse, data.table("directory_accounts"), yesterday.date())
    first_summary = stage(
        summaries.published_tables(warehouse).select(F.lit(1).alias("edition"), "*")
    )
    _refresh(warehouse, data)
    return first_summary.union(
        summaries.published_tables(warehouse).select(F.lit(2), "*")
    )


def _get_latest_listing(data: Dataset) -> DataFrame:
    return planning.get_latest_listing(data.table("folder_listings"))


def _get_files_to_load(data: Dataset, work_dir: Location) -> DataFrame:
    changed_files = planning.get_files_to_load(
        _get_latest_listing(data), data.ledger(), data.feeds.routes
    )
    return bronze.assign_file_ids(changed_files, work_dir)[0]


def _build_backlog_fetcher(data: Dataset, work_dir: Location) -> Fetch:
    """Build a fetcher for the backlog's files, scanning the archive once for all runs of a replay."""
    pending = planning.backlog(
        data.table("folder_listings"), data.ledger(), data.feeds.routes
    )
    return (
        data.archive()
        .extract(
            stage(pending.select("version_id"), work_dir / "pending"),
            work_dir / "backlog",
        )
        .fetch
    )


def _load(warehouse: Warehouse, data: Dataset) -> DataFrame:
    return bronze.load_bronze(
        warehouse, _get_latest_listing(data), data.archive().fetch, data.run_time
    )


def _refresh(warehouse: Warehouse, data: Dataset) -> DataFrame:
    directory = data.table("directory_accounts")
    return daily.refresh_all(
        warehouse,
        _get_latest_listing(data),
        data.archive().fetch,
        directory,
        data.run_time,
    )
