"""Predefined queries that apply the directory change feed of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from musterbook.plans.directory import changes, refresh
from musterbook.plans.ingest.silver import write_silver
from musterbook.plans.report import people
from musterbook.plans.report.inputs import load_sources
from musterbook.plans.report.master import publish_report
from musterbook.plans.report.standardize import (
    with_contract_status,
    standardize_directory,
)
from musterbook.session import run_concurrently
from musterbook.sources.dataset import CHANGE_FEED_SPAN, Dataset
from musterbook.sources.warehouse import Warehouse


def directory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into a materialized copy of the account table and return the merged table.

    This keeps the table current without a new extract.
    """
    dataset = Dataset(spark, data_dir)
    accounts = Warehouse.empty(dataset).accounts
    accounts.materialize(dataset.table("directory_accounts"))
    changes.directory_upsert(accounts, dataset.table("directory_updates"))
    return accounts.read()


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each account's owner, disabled flag and description.

    Use it to audit past access.
    """
    dataset = Dataset(spark, data_dir)
    history = Warehouse.empty(dataset).table("silver", "account_history")
    history.materialize(changes.account_history(dataset.table("directory_updates")))
    return history.read()


def incremental_master_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report, incrementally refresh it to the end of the change feed, and return the stored report.

    Only the rows of affected people are rewritten.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.empty(dataset)
    run_concurrently(
        spark,
        lambda: write_silver(warehouse, dataset.bronze_tables(), dataset.run_time),
        lambda: warehouse.accounts.materialize(dataset.table("directory_accounts")),
    )
    publish_report(warehouse, warehouse.accounts.read(), dataset.report_day)
    refresh.refresh_report(
        warehouse,
        dataset.table("directory_updates"),
        dataset.report_day + CHANGE_FEED_SPAN,
    )
    return warehouse.report.read()


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people whose status at the end of the change feed differs from their status on the report date.

    Only these people need to be reviewed again.
    """
    dataset = Dataset(spark, data_dir)
    baseline = load_sources(dataset)
    is_later_col = people.IS_LATER
    as_of = F.when(
        F.col(is_later_col), dataset.report_day + CHANGE_FEED_SPAN
    ).otherwise(dataset.report_day)
    contracts = with_contract_status(
        people.expand_to_both_states(baseline.contracts), as_of
    )
    merged = changes.merge_directory_updates(
        dataset.table("directory_accounts"), dataset.table("directory_updates")
    )
    updated_accounts = standardize_directory(merged).withColumn(
        is_later_col, F.lit(True)
    )
    accounts = baseline.accounts.withColumn(is_later_col, F.lit(False)).unionByName(
        updated_accounts
    )
    return people.status_transitions(
        contracts, people.expand_to_both_states(baseline.badges), accounts
    )
