"""A scorecard of issues to correct, with one row per office."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.config import FeedConfig
from musterbook.operators.cleanse import union_sources
from musterbook.operators.skew import lookup_join
from musterbook.plans.ingest.silver import clean_values
from musterbook.plans.monitoring import loads
from musterbook.plans.quality.rejects import checked_rows
from musterbook.plans.report.people import person_status
from musterbook.plans.report.standardize import Sources, standardize_contracts
from musterbook.sources.ledger import SUCCESS

# Maps each output column to the person status that it counts.
_PEOPLE_BY_STATUS = {
    "active_people": "Active",
    "likely_inactive_people": "Likely Inactive",
    "inactive_account_people": "Inactive Account",
    "inactive_people": "Inactive",
    "needs_review_people": "Needs Review",
}


def office_scorecard(
    bronze: Mapping[str, DataFrame],
    sources: Sources,
    ledger: DataFrame,
    feeds: FeedConfig,
) -> DataFrame:
    """Return headcount by status, checked and rejected row counts, and feed health metrics per folder.

    A person's status is derived from all offices' rows, and they are counted in each office where they have a contract.
    """
    roster = clean_values(
        bronze[feeds.contract_table], feeds, verbatim=["source_folder"]
    )
    contracts = standardize_contracts(roster, sources.as_of, keep=["source_folder"])
    staff = (
        contracts.select("source_folder", "emplid")
        .filter(F.col("emplid").isNotNull())
        .distinct()
    )
    metric_inputs = [
        lookup_join(staff, person_status(sources), ["emplid"]).select(
            "source_folder", "overall_status"
        ),
        checked_rows(bronze, feeds).select(
            "source_folder", F.size("problems").alias("problems")
        ),
        loads.feed_freshness(ledger, feeds.tables, sources.as_of).select(
            "source_folder", "freshness"
        ),
        loads.bronze_ledger_audit(bronze, ledger, feeds.tables).select(
            "source_folder", "verdict"
        ),
        loads.file_states(ledger).select("source_folder", "last_status"),
    ]
    count_conditions = {
        "people": F.col("overall_status").isNotNull(),
        **{
            name: F.col("overall_status") == status
            for name, status in _PEOPLE_BY_STATUS.items()
        },
        "checked_rows": F.col("problems") >= 0,
        "rejected_rows": F.col("problems") > 0,
        "fresh_feeds": F.col("freshness") == "fresh",
        "stale_feeds": F.col("freshness") == "stale",
        "unreconciled_feeds": F.col("verdict") != "match",
        "open_failures": F.col("last_status") != SUCCESS,
    }
    return (
        union_sources(metric_inputs)
        .groupBy("source_folder")
        .agg(*(F.count_if(c).alias(n) for n, c in count_conditions.items()))
    )
