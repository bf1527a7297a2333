"""Predefined access checks over the roster, badge and directory tables of a dataset folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from musterbook.plans.access import audit, contradictions, leavers, logons
from musterbook.plans.contracts.periods import service_periods
from musterbook.plans.directory.changes import merge_directory_updates
from musterbook.plans.report.inputs import (
    load_accounts,
    load_badges,
    load_contracts,
    load_sources,
)
from musterbook.plans.report.standardize import standardize_directory
from musterbook.sources.dataset import CHANGE_FEED_SPAN, Dataset


def orphan_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people with an active badge or account but no contract record.

    The report is built from contracts, so it omits them.
    """
    return leavers.orphan_access(load_sources(Dataset(spark, data_dir)))


def expired_with_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people whose contracts have all expired but who still have an active badge or account.

    The review note rule intended for this case never matches.
    """
    return leavers.expired_with_access(load_sources(Dataset(spark, data_dir)))


def expiring_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people whose last active contract ends within 30 days.

    Use this to plan renewals or offboarding ahead of expiry.
    """
    return leavers.expiring_contracts(load_sources(Dataset(spark, data_dir)))


def offboarding_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time taken to disable leavers' accounts, by contract end month.

    Shows whether offboarding is getting faster.
    """
    dataset = Dataset(spark, data_dir)
    return leavers.offboarding_lag(
        load_contracts(dataset), load_accounts(dataset), dataset.report_day
    )


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contractors' enabled accounts that have been idle for more than 90 days.

    They can be disabled with little risk.
    """
    dataset = Dataset(spark, data_dir)
    return logons.find_dormant_accounts(
        load_contracts(dataset), load_accounts(dataset), dataset.report_day
    )


def logons_outside_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logons from the extract or change feed on days not covered by any of the person's contracts.

    These show that the access was actually used.
    """
    dataset = Dataset(spark, data_dir)
    account_feeds = [
        load_accounts(dataset),
        standardize_directory(dataset.table("directory_updates")),
    ]
    return logons.logons_outside_contract(
        service_periods(load_contracts(dataset)), account_feeds
    )


def unfinished_revocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people whose access was revoked in review but who have an enabled account after applying the change feed.

    Verifies that review decisions were carried out.
    """
    dataset = Dataset(spark, data_dir)
    directory = merge_directory_updates(
        dataset.table("directory_accounts"), dataset.table("directory_updates")
    )
    return leavers.unfinished_revocations(
        dataset.table("review_decisions"), standardize_directory(directory)
    )


def badge_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people with conflicting badge records or with active badges in multiple mission areas.

    A single active record is enough to grant physical access.
    """
    return contradictions.find_badge_conflicts(load_badges(Dataset(spark, data_dir)))


def missed_leave_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """People reported as Inactive Account only because of how their leave note was typed.

    Their accounts should not be removed.
    """
    return contradictions.find_missed_leave_notes(
        load_sources(Dataset(spark, data_dir))
    )


def access_as_of(
    spark: SparkSession, data_dir: str, day: dt.date | None = None
) -> DataFrame:
    """Return who held an enabled account on a given day, and for how long; defaults to a week after the report day.

    Use this after an incident to identify whose accounts could have been used.
    """
    dataset = Dataset(spark, data_dir)
    day = day or dataset.report_day + CHANGE_FEED_SPAN / 2
    return audit.access_as_of(
        dataset.table("directory_accounts"), dataset.table("directory_updates"), day
    )
