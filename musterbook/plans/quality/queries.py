"""Predefined data quality queries over the roster, badge and directory tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from musterbook.operators.inference import infer_types
from musterbook.plans.ingest.adoption import normalize_table
from musterbook.plans.quality import estimates, profiles, rejects, trimming
from musterbook.plans.report.inputs import load_accounts, load_badges, load_sources
from musterbook.sources.dataset import Dataset
from musterbook.sources.warehouse import Warehouse

# Identifier columns, which stay strings even when all their values look numeric.
_ROSTER_CODE_COLUMNS = ("id", "account_no", "dept_code")


def source_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with invalid ids or dates, and count them by table, folder and problem.

    Gives each office a list of issues to correct.
    """
    data = Dataset(spark, data_dir)
    quarantine = Warehouse.empty(data).table("quarantine", "source_rows")
    quarantine.materialize(
        rejects.find_invalid_rows(
            data.bronze_tables(), data.table("directory_accounts"), data.feeds
        )
    )
    return rejects.count_problems(quarantine.read())


def status_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw status code in use and the state it maps to with and without trimming.

    Useful for finding misclassified codes.
    """
    data = Dataset(spark, data_dir)
    roster = data.table(data.feeds.contract_table)
    directory = data.table("directory_accounts")
    return profiles.status_code_audit(roster, data.badge_tables().values(), directory)


def trim_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people whose status depends on whether padded codes and dates are trimmed.

    Review the result before changing the ``trim`` setting.
    """
    data = Dataset(spark, data_dir)
    roster = data.table(data.feeds.contract_table)
    directory = data.table("directory_accounts")
    return trimming.trim_impact(
        roster, data.badge_tables(), directory, data.report_day, data.feeds
    )


def typed_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the raw roster as one table for analysis, and cast each column to a type that fits all its values.

    Codes with leading zeros remain strings.
    """
    data = Dataset(spark, data_dir)
    return infer_types(
        normalize_table(data.table(data.feeds.contract_table)),
        keep_text=_ROSTER_CODE_COLUMNS,
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the bronze tables and the directory.

    Use this as a first step when troubleshooting a source.
    """
    data = Dataset(spark, data_dir)
    return profiles.column_profile(
        data.bronze_tables() | {"directory_accounts": data.table("directory_accounts")}
    )


def approx_badge_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct badge holders per mission area and state, with totals.

    The query is cheap enough for a live dashboard.
    """
    return estimates.estimate_badge_holders(load_badges(Dataset(spark, data_dir)))


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of people that each pair of source systems has in common.

    A sudden drop means that ids no longer match.
    """
    return estimates.estimate_source_overlap(load_sources(Dataset(spark, data_dir)))


def approx_logon_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of days since the last logon for enabled and disabled accounts.

    Useful for choosing a dormancy threshold.
    """
    data = Dataset(spark, data_dir)
    return estimates.estimate_logon_age(load_accounts(data), data.report_day)


def approx_frequent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employee ids that account for at least 0.1% of a source's rows.

    These are placeholder ids that inflate the report.
    """
    return estimates.estimate_frequent_ids(load_sources(Dataset(spark, data_dir)))
