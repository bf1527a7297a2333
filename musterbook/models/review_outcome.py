"""Predict access revocation from past review decisions."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.parsing import flag, utc_timestamp_lit
from musterbook.functions.rules import STATUS_RULES, extract_leave_keywords
from musterbook.models.scoring import Scorer, compute_ranking_metrics, report_metrics
from musterbook.plans.report.people import aggregate_contractors
from musterbook.plans.report.standardize import Sources, standardize_reviews
from musterbook.storage import Location, stage


def build_person_features(sources: Sources) -> DataFrame:
    """Return each contractor's ``emplid`` and binary features for their contracts, badges and accounts."""
    leave_note_count = F.count_if(
        extract_leave_keywords(F.col("ad_description")) != ""
    ).alias("leave_notes")
    features = (
        flag(condition).alias(name)
        for name, condition in _binary_features(sources.as_of).items()
    )
    return aggregate_contractors(sources, [leave_note_count]).select(
        "emplid", *features
    )


def label_reviews(decisions: DataFrame) -> DataFrame:
    """Count closed reviews as ``weight`` per ``emplid`` and ``label`` (1 = revoked), including repeats and reversals."""
    reviews = standardize_reviews(decisions)
    return reviews.groupBy("emplid", flag(F.col("is_revoked")).alias("label")).agg(
        F.count("*").alias("weight")
    )


def score_contractors(
    sources: Sources, decisions: DataFrame, cutoff: dt.datetime, output_dir: Location
) -> DataFrame:
    """Compute a ``revoke_score`` per contractor, training only on reviews decided before ``cutoff``.

    The model is saved to ``output_dir/model``, and its metrics on the held-out reviews to ``output_dir/quality``.
    """
    features = stage(build_person_features(sources))
    is_training = F.col("decided_at") < utc_timestamp_lit(cutoff)
    train_df = label_reviews(decisions.filter(is_training))
    holdout_df = label_reviews(decisions.filter(~is_training))

    assembler = VectorAssembler(
        inputCols=features.drop("emplid").columns, outputCol="features"
    )
    scorer = Scorer.train(
        train_df.join(features, "emplid"), [assembler], penalty=0.002, home=output_dir
    )
    scores = scorer.score(features, "revoke_score").select("emplid", "revoke_score")
    report_metrics(
        compute_ranking_metrics(holdout_df.join(scores, "emplid"), "revoke_score"),
        output_dir,
    )
    review_counts = train_df.groupBy("emplid").agg(
        F.sum("weight").alias("training_reviews")
    )
    return (
        scores.join(review_counts, "emplid", "left")
        .fillna(0)
        .select("emplid", "training_reviews", "revoke_score")
    )


def _binary_features(as_of: dt.date) -> dict[str, Column]:
    count_cols = (
        "active_contracts",
        "badges",
        "active_badges",
        "suspended_badges",
        "terminated_badges",
        "accounts",
        "active_accounts",
        "closed_accounts",
        "leave_notes",
    )
    idle_days = F.datediff(F.lit(as_of), F.col("last_logon").cast("date"))
    overdue_days = F.datediff(F.lit(as_of), "last_expire_date")
    return {
        **{f"has_{name}": F.col(name) > 0 for name in count_cols},
        **{
            f"status_{i}": F.col("overall_status") == rule.label
            for i, rule in enumerate(STATUS_RULES)
        },
        **{f"idle_over_{days}": idle_days > days for days in (14, 45, 90, 365)},
        **{f"overdue_over_{days}": overdue_days > days for days in (0, 90, 365)},
        "never_logged_on": idle_days.isNull(),
        "was_renewed": F.col("contracts") > 1,
    }
