"""A pre-aggregated report that collapses equivalent rows into one weighted row.

The rules depend on only a few attributes of each source. Grouping by those attributes *before* the join leaves a
few rows per person, regardless of how many contracts, badges or accounts they have. Row counts are computed by
multiplying the weights, which avoids the fan-out of the full many-to-many join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.functions.rules import extract_leave_keywords, build_row_predicates
from musterbook.plans.report.master import classify
from musterbook.plans.report.standardize import Sources


def build_condensed_report(
    sources: Sources,
    contract_traits: Sequence[Column] = (),
    badge_traits: Sequence[str] = (),
) -> DataFrame:
    """Return one classified row per emplid and attribute combination, representing ``report_rows`` report rows.

    ``ad_description`` is reduced to its leave keywords, and ``ad_last_logon`` is the latest logon in the group.
    ``rows_per_account`` is the number of rows that each account contributes to ``report_rows``.

    Args:
        contract_traits, badge_traits: additional grouping columns for contracts and badges.
    """
    contracts = (
        sources.contracts.groupBy("emplid", "empowhr_status", *contract_traits)
        .agg(
            F.count("*").alias("contract_rows"),
            F.min("expire_date").alias("expire_date"),
        )
        .withColumn(
            "empowhr_duplicate_count",
            F.sum("contract_rows").over(Window.partitionBy("emplid")),
        )
    )
    badges = sources.badges.groupBy("emplid", "piv_status", *badge_traits).agg(
        F.count("*").alias("badge_rows")
    )
    accounts = sources.accounts.groupBy(
        "emplid",
        "ad_account_status",
        extract_leave_keywords(F.col("ad_description")).alias("ad_description"),
    ).agg(
        F.count("*").alias("account_rows"),
        F.max("ad_last_logon").alias("ad_last_logon"),
    )

    rows_per_account = F.col("contract_rows") * F.coalesce("badge_rows", F.lit(1))
    weighted_df = (
        contracts.join(badges, "emplid", "left")
        .join(accounts, "emplid", "left")
        .withColumn("rows_per_account", rows_per_account)
        .withColumn(
            "report_rows", rows_per_account * F.coalesce("account_rows", F.lit(1))
        )
    )
    return classify(weighted_df, build_row_predicates(F.lit(sources.as_of)))
