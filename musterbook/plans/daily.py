"""Daily pipeline: ingest listed files into bronze, rebuild silver, and publish the report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from musterbook.plans.ingest.bronze import load_bronze
from musterbook.plans.ingest.silver import write_silver
from musterbook.plans.report.master import publish_report
from musterbook.sources import schemas
from musterbook.sources.archive import Fetch
from musterbook.sources.warehouse import Warehouse


def ingest_to_silver(
    warehouse: Warehouse, listing: DataFrame, fetch: Fetch, run_time: dt.datetime
) -> DataFrame:
    """Run the ingestion task: load changed exports, then rebuild both silver tables, even if no file changed.

    Returns the run's ledger rows.
    """
    ledger_rows = load_bronze(warehouse, listing, fetch, run_time)
    rebuild_silver_tables(warehouse, run_time)
    return ledger_rows


def rebuild_silver_tables(warehouse: Warehouse, run_time: dt.datetime) -> None:
    """Rebuild both silver tables from the stored bronze tables."""
    warehouse.contracts.create(schemas.SILVER_CONTRACTS)
    warehouse.badges.create(schemas.SILVER_BADGES)
    write_silver(warehouse, warehouse.bronze_tables(), run_time)


def refresh_all(
    warehouse: Warehouse,
    listing: DataFrame,
    fetch: Fetch,
    directory: DataFrame,
    run_time: dt.datetime,
    report_day: dt.date | None = None,
) -> DataFrame:
    """Run ingestion, then publish and return the report. The warehouse may be empty.

    If a step fails, the existing report is left unchanged and the job is safe to rerun.

    Args:
        warehouse: the table locations and their ingestion routes.
        listing: the current file listing of the landing folders.
        fetch: downloads listed files.
        directory: the directory accounts.
        run_time: the run timestamp, treated as UTC unless timezone-aware.
        report_day: the as-of date for evaluating contracts; defaults to the date of ``run_time``.
    """
    ingest_to_silver(warehouse, listing, fetch, run_time)
    return publish_report(warehouse, directory, report_day or run_time.date())
