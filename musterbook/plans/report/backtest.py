"""Backtest the report's status and note rules against the outcomes of later access reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.operators.ordered import last_per_key
from musterbook.plans.report.people import aggregate_contractors
from musterbook.plans.report.standardize import Sources, standardize_reviews
from musterbook.plans.report.summaries import review_findings
from musterbook.storage import stage


def rule_backtest(sources: Sources, decisions: DataFrame) -> DataFrame:
    """Count total, reviewed and revoked people for each status and note, and compute precision and recall.

    ``revoked_share`` is a label's precision among reviewed people, and ``caught_share`` is its recall. A person's
    outcome comes from their latest closed review.
    """
    statuses = (
        aggregate_contractors(sources)
        .select("emplid", F.lit("status"), "overall_status")
        .toDF("emplid", "kind", "label")
    )
    notes = review_findings(sources).select(
        "emplid", F.lit("note"), F.col("rule_no").cast("string")
    )
    latest_reviews = last_per_key(
        standardize_reviews(decisions), ["emplid"], ["decided_at", "review_id"]
    )
    label_counts = stage(
        statuses.union(notes.filter(F.col("emplid").isNotNull()))
        .join(latest_reviews, "emplid", "left")
        .groupBy("kind", "label")
        .agg(
            F.count("*").alias("people"),
            F.count("is_revoked").alias("reviewed"),
            F.count_if("is_revoked").alias("revoked"),
        )
    )
    # Each person has exactly one status, so summing over statuses gives the total number of revoked people.
    total_revoked = (
        label_counts.filter(F.col("kind") == "status").select(F.sum("revoked")).scalar()
    )
    return label_counts.withColumns(
        {
            "revoked_share": F.try_divide("revoked", "reviewed"),
            "caught_share": F.try_divide("revoked", total_revoked),
        }
    )
