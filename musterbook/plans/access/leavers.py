"""Offboarding checks for orphaned, expired, expiring and revoked access. The jobs work on one row per person."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.functions.parsing import flag
from musterbook.functions.states import ACTIVE
from musterbook.functions.text import concat_sorted
from musterbook.operators.ordered import last_per_key
from musterbook.plans.report.people import (
    aggregate_by_person,
    everyone,
    has_live_access,
)
from musterbook.plans.report.standardize import Sources, standardize_reviews


def orphan_access(sources: Sources) -> DataFrame:
    """Return people with an active badge or account but no contract record. The contract-based report omits them."""
    active_areas = F.collect_set(
        F.when(F.col("piv_status") == ACTIVE, F.col("mission_area"))
    )
    return (
        everyone(sources, extra=[concat_sorted(active_areas).alias("mission_areas")])
        .filter((F.col("contracts") == 0) & has_live_access())
        .withColumn("last_logon", F.col("last_active_logon"))
        .select(
            "emplid", "active_badges", "active_accounts", "mission_areas", "last_logon"
        )
    )


def expired_with_access(sources: Sources) -> DataFrame:
    """Return people with an active badge or account whose last contract has expired, flagging logons after expiry."""
    expired_on = F.col("last_expire_date")
    return (
        everyone(sources)
        .filter((expired_on < sources.as_of) & has_live_access())
        .select(
            "emplid",
            expired_on,
            F.datediff(F.lit(sources.as_of), expired_on).alias("days_overdue"),
            "active_badges",
            "active_accounts",
            "last_logon",
            flag(F.col("last_logon").cast("date") > expired_on).alias(
                "used_after_expiry"
            ),
        )
    )


def expiring_contracts(sources: Sources, within_days: int = 30) -> DataFrame:
    """Return people whose last active contract ends within ``within_days``, with active badge and account counts."""
    ends_on = F.col("last_active_expire_date")
    days_left = F.datediff(ends_on, F.lit(sources.as_of))
    return (
        everyone(sources)
        .filter(days_left <= within_days)
        .select(
            "emplid",
            ends_on.alias("ends_on"),
            days_left.alias("days_left"),
            "active_badges",
            "active_accounts",
        )
    )


def unfinished_revocations(decisions: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return people whose latest closed review revoked their access but who still have an enabled account."""
    latest_decisions = last_per_key(
        standardize_reviews(decisions), ["emplid"], ["decided_at", "review_id"]
    )
    still_enabled = aggregate_by_person(accounts=accounts).filter(
        F.col("active_accounts") > 0
    )
    return (
        latest_decisions.filter("is_revoked")
        .join(still_enabled, "emplid")
        .select(
            "emplid",
            "review_id",
            F.col("decided_at").alias("revoked_at"),
            "active_accounts",
            F.col("last_active_logon").alias("last_logon"),
            flag(F.col("last_active_logon") > F.col("decided_at")).alias("used_since"),
        )
    )


def offboarding_lag(
    contracts: DataFrame, accounts: DataFrame, as_of: dt.date
) -> DataFrame:
    """Summarize leavers by contract end month: the total, the number still enabled, and days to disable the rest.

    An account's last modified date is a proxy for when it was disabled. The median is exact; Spark keeps one
    counter per distinct number of days, not one entry per leaver.
    """
    still_enabled = F.col("active_accounts") > 0
    days_to_disable = F.datediff(
        F.col("last_modified").cast("date"), "last_expire_date"
    )
    lag_days = F.when(
        ~still_enabled, F.when(days_to_disable < 0, 0).otherwise(days_to_disable)
    )
    return (
        aggregate_by_person(contracts=contracts, accounts=accounts)
        .filter((F.col("last_expire_date") < as_of) & (F.col("accounts") > 0))
        .groupBy(F.trunc("last_expire_date", "month").alias("end_month"))
        .agg(
            F.count("*").alias("leavers"),
            F.count_if(still_enabled).alias("still_enabled"),
            F.median(lag_days).alias("median_lag_days"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )
