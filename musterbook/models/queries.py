"""Entry points for running models on a dataset directory. Models and metrics are saved to a new staging location."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from musterbook.models import (
    account_link,
    anomalies,
    departure_text,
    review_outcome,
    themes,
)
from musterbook.plans.report.inputs import load_badges, load_sources
from musterbook.sources.dataset import Dataset
from musterbook.storage import new_staging_location

# Examples at or after these timestamps are held out of training.
REVIEW_HOLDOUT_CUTOFF = dt.datetime(2024, 6, 25)
ACCOUNT_HOLDOUT_CUTOFF = dt.datetime(2024, 4, 1)


def review_outcome_model(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = REVIEW_HOLDOUT_CUTOFF
) -> DataFrame:
    """Predict each contractor's probability of access revocation from past review decisions.

    The scores are used to prioritize the review queue.
    """
    dataset = Dataset(spark, data_dir)
    decisions = dataset.table("review_decisions")
    return review_outcome.score_contractors(
        load_sources(dataset),
        decisions,
        cutoff,
        new_staging_location(spark, "review-outcome"),
    )


def description_disable_model(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = ACCOUNT_HOLDOUT_CUTOFF
) -> DataFrame:
    """Predict the probability that each description belongs to a disabled account.

    This detects departures that the two leave keywords miss.
    """
    directory = Dataset(spark, data_dir).table("directory_accounts")
    return departure_text.score_descriptions(
        directory, cutoff, new_staging_location(spark, "departure-text")
    )


def account_link_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict an owner for each account without an employee ID, matching on name only.

    The score is the confidence in each match.
    """
    dataset = Dataset(spark, data_dir)
    directory = dataset.table("directory_accounts")
    return account_link.predict_owners(
        load_badges(dataset), directory, new_staging_location(spark, "account-link")
    )


def description_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize account description themes with their disabled rate and leave keyword match rate.

    The results help identify candidate phrases for new rules.
    """
    directory = Dataset(spark, data_dir).table("directory_accounts")
    return themes.summarize_themes(
        themes.assign_themes(themes.count_normalized_descriptions(directory))
    )


def access_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all people by how anomalous their combination of contracts, badges, accounts and logons is.

    This surfaces cases that no rule covers.
    """
    dataset = Dataset(spark, data_dir)
    return anomalies.score_access_anomalies(
        load_sources(dataset), dataset.table("directory_updates")
    )
