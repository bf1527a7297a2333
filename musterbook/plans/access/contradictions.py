"""Checks for conflicting records and records misclassified by the report's exact-match rules."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.rules import INACTIVE_ACCOUNT, LEAVE_KEYWORDS, account_closed
from musterbook.functions.states import ACTIVE
from musterbook.functions.text import concat_sorted
from musterbook.operators.skew import lookup_join
from musterbook.plans.report.condensed import build_condensed_report
from musterbook.plans.report.standardize import Sources

_WHITESPACE_PATTERN = "[ \t\r\n\N{NO-BREAK SPACE}]+"


def find_badge_conflicts(badges: DataFrame) -> DataFrame:
    """Return people with conflicting badge statuses or with active badges in multiple mission areas."""
    return (
        badges.filter(F.col("emplid").isNotNull())
        .groupBy("emplid")
        .agg(
            F.count("*").alias("badges"),
            F.collect_set("piv_status").alias("states"),
            concat_sorted(F.collect_set("mission_area")).alias("mission_areas"),
            F.size(
                F.collect_set(
                    F.when(F.col("piv_status") == ACTIVE, F.col("mission_area"))
                )
            ).alias("active_areas"),
        )
        .filter((F.size("states") > 1) | (F.col("active_areas") > 1))
        .withColumn("states", concat_sorted(F.col("states")))
    )


def match_normalized_leave_keyword(description: Column) -> Column:
    """Return the first matching leave keyword in lowercase, or null, after normalizing case and whitespace."""
    normalized = F.regexp_replace(F.lower(description), _WHITESPACE_PATTERN, " ")
    return F.coalesce(
        *(
            F.when(normalized.contains(keyword.lower()), keyword.lower())
            for keyword in LEAVE_KEYWORDS
        )
    )


def find_missed_leave_notes(sources: Sources) -> DataFrame:
    """Accounts reported as Inactive Account although they carry a leave note in another case or spacing."""
    keyword = match_normalized_leave_keyword(F.col("ad_description"))
    candidate_accounts = sources.accounts.filter(account_closed() & keyword.isNotNull())
    note_counts = candidate_accounts.groupBy(
        "emplid", "samaccountname", "ad_description"
    ).agg(F.count("*").alias("copies"))
    reported_inactive = (
        build_condensed_report(replace(sources, accounts=candidate_accounts))
        .filter(
            F.col("account_rows").isNotNull()
            & (F.col("overall_status") == INACTIVE_ACCOUNT)
        )
        .groupBy("emplid")
        .agg(F.sum("rows_per_account").alias("rows_per_account"))
    )
    return (
        lookup_join(note_counts, reported_inactive, ["emplid"])
        .filter(F.col("rows_per_account").isNotNull())
        .select(
            "emplid",
            "samaccountname",
            "ad_description",
            keyword.alias("keyword"),
            (F.col("copies") * F.col("rows_per_account")).alias("report_rows"),
        )
    )
