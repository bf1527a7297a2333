"""Load a dataset's standardized sources, cleaned on the fly, for queries that need no stored silver table.

Most queries are per person, so rows with a null emplid are dropped unless ``all_rows`` is set. A row with an emplid
cannot be blank, so the blank-row filter is skipped and the wide text columns it reads can be pruned from the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from musterbook.plans.ingest import silver
from musterbook.plans.report.standardize import (
    Sources,
    standardize_badges,
    standardize_contracts,
    standardize_directory,
)
from musterbook.session import run_concurrently
from musterbook.sources.dataset import Dataset


def load_contracts(dataset: Dataset, all_rows: bool = False) -> DataFrame:
    """Load standardized contracts with their status as of the dataset's report day."""
    roster = dataset.table(dataset.feeds.contract_table)
    feeds = dataset.feeds
    cleaned_df = (
        silver.promote_contracts(roster, dataset.run_time, feeds)
        if all_rows
        else silver.clean_values(roster, feeds)
    )
    contracts = standardize_contracts(
        cleaned_df, dataset.report_day, feeds.date_formats
    )
    return contracts if all_rows else contracts.filter("emplid IS NOT NULL")


def load_badges(dataset: Dataset, all_rows: bool = False) -> DataFrame:
    """Load standardized badge records for all mission areas."""
    if all_rows:
        return standardize_badges(
            silver.consolidate_badges(
                dataset.badge_tables(), dataset.run_time, dataset.feeds
            )
        )
    return standardize_badges(
        silver.union_badges(dataset.badge_tables(), dataset.feeds)
    ).filter("emplid IS NOT NULL")


def load_accounts(dataset: Dataset) -> DataFrame:
    """Load standardized directory accounts."""
    return standardize_directory(dataset.table("directory_accounts"))


def load_sources(dataset: Dataset, all_rows: bool = False) -> Sources:
    """Load all three sources concurrently. ``all_rows`` affects only contracts, as badges with no emplid never join."""
    contracts, badges, accounts = run_concurrently(
        dataset.spark,
        lambda: load_contracts(dataset, all_rows),
        lambda: load_badges(dataset),
        lambda: load_accounts(dataset),
    )
    return Sources(contracts, badges, accounts, dataset.report_day)
