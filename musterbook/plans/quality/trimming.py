"""Impact analysis for disabling whitespace trimming of codes and dates."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.config import FeedConfig
from musterbook.functions.text import column
from musterbook.operators.cleanse import text_columns
from musterbook.plans.ingest.silver import clean_values, union_badges
from musterbook.plans.report.people import (
    IS_LATER,
    expand_to_both_states,
    status_transitions,
)
from musterbook.plans.report.standardize import (
    standardize_badges,
    standardize_contracts,
    standardize_directory,
)


def trim_impact(
    roster: DataFrame,
    badge_tables: Mapping[str, DataFrame],
    directory: DataFrame,
    as_of: dt.date,
    feeds: FeedConfig,
) -> DataFrame:
    """Return people whose ``untrimmed_status`` differs from their ``trimmed_status``. Each source is scanned once."""
    untrimmed_feeds = replace(feeds, trim=False)
    transitions = status_transitions(
        standardize_contracts(
            _expand_raw_and_trimmed(clean_values(roster, untrimmed_feeds)),
            as_of,
            feeds.date_formats,
            [IS_LATER],
        ),
        standardize_badges(
            _expand_raw_and_trimmed(union_badges(badge_tables, untrimmed_feeds)),
            keep=[IS_LATER],
        ),
        expand_to_both_states(standardize_directory(directory)),
    )
    return transitions.select("emplid", "old_status", "new_status").toDF(
        "emplid", "untrimmed_status", "trimmed_status"
    )


def _expand_raw_and_trimmed(df: DataFrame) -> DataFrame:
    string_cols = {name: column(name) for name in text_columns(df)}
    trim_exprs = {
        name: F.when(F.col(IS_LATER), F.trim(col)).otherwise(col)
        for name, col in string_cols.items()
    }
    return expand_to_both_states(df).withColumns(trim_exprs)
