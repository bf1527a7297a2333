"""Checks for dormant accounts and logons outside contract periods."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.functions.parsing import flag
from musterbook.functions.states import ACTIVE
from musterbook.operators.cleanse import union_sources
from musterbook.operators.ordered import max_before, add_running_aggregates
from musterbook.operators.skew import lookup_join
from musterbook.plans.report.people import aggregate_by_person


def find_dormant_accounts(
    contracts: DataFrame, accounts: DataFrame, as_of: dt.date, max_idle_days: int = 90
) -> DataFrame:
    """Return contractors' enabled accounts with no logon in the last ``max_idle_days`` days, or none at all."""
    idle_days = F.col("idle_days")
    idle_accounts = (
        accounts.filter(
            (F.col("ad_account_status") == ACTIVE) & F.col("emplid").isNotNull()
        )
        .groupBy("emplid", "samaccountname")
        .agg(F.max("ad_last_logon").alias("last_logon"))
        .withColumn(
            "idle_days", F.datediff(F.lit(as_of), F.col("last_logon").cast("date"))
        )
        .filter(idle_days.isNull() | (idle_days > max_idle_days))
    )
    contractors = aggregate_by_person(contracts).select(
        "emplid", flag(F.col("active_contracts") > 0).alias("has_active_contract")
    )
    return lookup_join(idle_accounts, contractors, ["emplid"]).filter(
        F.col("has_active_contract").isNotNull()
    )


def logons_outside_contract(
    periods: DataFrame, account_feeds: Iterable[DataFrame]
) -> DataFrame:
    """Return logons outside all of a person's ``service_periods``, with the previous period end and next period start.

    This is a sort-based as-of join: period boundaries and logons are unioned into one timeline per person, and
    each logon is matched to the most recent boundary. This avoids a range join between logons and periods.
    """
    logons = union_sources(
        accounts.select("emplid", "samaccountname", F.col("ad_last_logon").alias("at"))
        for accounts in account_feeds
    )
    logons = (
        logons.dropna(subset=["emplid", "at"])
        .distinct()
        .withColumn("is_logon", F.lit(True))
    )
    timeline = add_running_aggregates(
        union_sources(
            [logons, _coverage_boundaries(periods).withColumn("is_logon", F.lit(False))]
        ),
        keys=["emplid"],
        order=["at", "is_logon", "samaccountname"],
        since=max_before(F.col("boundary")),
    )
    return timeline.filter(F.col("is_logon") & F.col("since.opens_gap")).select(
        "emplid",
        "samaccountname",
        F.col("at").alias("logon_at"),
        "since.previous_end",
        "since.next_start",
    )


def _coverage_boundaries(periods: DataFrame) -> DataFrame:
    """Return the midnight timestamps where coverage starts or ends. The first gap starts at null, which sorts first."""
    window = Window.partitionBy("emplid").orderBy("period_start")
    start = F.col("period_start")
    end = F.col("period_end")
    null_date = F.lit(None).cast("date")

    def build_boundary(
        day: Column, opens_gap: bool, previous_end: Column, next_start: Column
    ) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(opens_gap).alias("opens_gap"),
            previous_end.alias("previous_end"),
            next_start.alias("next_start"),
        )

    boundaries = F.array(
        F.when(
            F.col("gap_days").isNull(),
            build_boundary(null_date, True, null_date, start),
        ),
        build_boundary(start, False, null_date, null_date),
        build_boundary(F.date_add(end, 1), True, end, F.col("next_start")),
    )
    return (
        periods.withColumn("next_start", F.lead(start).over(window))
        .select("emplid", F.explode(boundaries).alias("boundary"))
        .filter(F.col("boundary").isNotNull())
        .withColumn("at", F.col("boundary.day").cast("timestamp_ntz"))
    )
