"""Group free-text account descriptions into themes, each named after its most informative term.

All terms are scored in a table, and each normalized description is assigned to its highest-scoring term. The number
of themes is therefore not fixed, and a rare description with a distinctive term gets its own theme.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musterbook.functions.rules import extract_leave_keywords
from musterbook.functions.states import DISABLED, account_state
from musterbook.models.wording import terms, wording
from musterbook.operators.skew import lookup_join
from musterbook.storage import scratch, stage

# Theme assigned to descriptions with no words, such as blank ones.
NO_THEME = ""

_BASE_WEIGHT = 0.1
_PRIOR_ACCOUNTS = 5
_FULL_WORD_LENGTH = 5
_TERMS_SHOWN = 5


def count_normalized_descriptions(directory: DataFrame) -> DataFrame:
    """Count accounts, disabled accounts and leave keyword matches per normalized description, with an example."""
    description = F.col("description")
    description_counts = (
        directory.filter(description.isNotNull())
        .groupBy("description")
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(account_state(F.col("accountdisabled")) == DISABLED).alias(
                "disabled_accounts"
            ),
        )
    )
    return description_counts.groupBy(wording(description).alias("wording")).agg(
        F.count("*").alias("descriptions"),
        F.sum("accounts").alias("accounts"),
        F.sum("disabled_accounts").alias("disabled_accounts"),
        F.sum(
            F.when(
                extract_leave_keywords(description) != "", F.col("accounts")
            ).otherwise(0)
        ).alias("leave_word_accounts"),
        F.min(description).alias("example"),
    )


def assign_themes(description_counts: DataFrame) -> DataFrame:
    """Add ``terms`` and ``theme`` to the output of ``count_normalized_descriptions``. Ties go to the longest term."""
    with scratch(description_counts.sparkSession) as scratch_dir:
        description_counts = stage(
            description_counts.withColumn("terms", terms(F.col("wording"))),
            scratch_dir / "wordings",
        )
        occurrences = description_counts.select(
            "wording", "accounts", "disabled_accounts", F.explode("terms").alias("term")
        )
        scored_terms = lookup_join(
            occurrences,
            stage(
                _score_terms(occurrences, description_counts), scratch_dir / "strengths"
            ),
            ["term"],
        )
        top_term = F.max_by(
            "term", F.struct("strength", F.length("term"), "term")
        ).alias("theme")
        assignments = description_counts.join(
            scored_terms.groupBy("wording").agg(top_term), "wording", "left"
        )
        return stage(assignments.fillna(NO_THEME, subset=["theme"]))


def summarize_themes(assignments: DataFrame) -> DataFrame:
    """Return each theme's most frequent words and description, counts, disabled rate and leave keyword match rate.

    A high ``disabled_share`` with a low ``leave_word_share`` indicates a phrase that no rule covers yet.
    """
    unigrams = assignments.withColumn("term", F.explode("terms")).filter(
        ~F.col("term").contains(" ")
    )
    term_rank = F.row_number().over(
        Window.partitionBy("theme").orderBy(F.desc("uses"), "term")
    )
    top_terms = (
        unigrams.groupBy("theme", "term")
        .agg(F.sum("accounts").alias("uses"))
        .withColumn("place", term_rank)
        .filter(F.col("place") <= _TERMS_SHOWN)
        .groupBy("theme")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("place", "term")))["term"], ", "
            ).alias("top_terms")
        )
    )
    theme_stats = assignments.groupBy("theme").agg(
        F.max_by("example", F.struct("accounts", "wording")).alias("example"),
        F.sum("descriptions").alias("descriptions"),
        F.sum("accounts").alias("accounts"),
        (F.sum("disabled_accounts") / F.sum("accounts")).alias("disabled_share"),
        (F.sum("leave_word_accounts") / F.sum("accounts")).alias("leave_word_share"),
    )
    summary = theme_stats.join(top_terms, "theme", "left").fillna(
        "", subset=["top_terms"]
    )
    return summary.select("theme", "top_terms", *theme_stats.columns[1:])


def _score_terms(occurrences: DataFrame, description_counts: DataFrame) -> DataFrame:
    """Score each term by its account count and by how far its disabled rate deviates from the base rate.

    This groups "Offboarded, help desk ended" with other offboarding notes rather than with help desk staff.
    Short words such as "on" are down-weighted.
    """
    account_count = F.sum("accounts")
    disabled_count = F.sum("disabled_accounts")
    base_rate = description_counts.agg(disabled_count / account_count).first()[0] or 0.0
    rate_deviation = F.abs(disabled_count - base_rate * account_count) / (
        account_count + _PRIOR_ACCOUNTS
    )
    length_weight = F.least(F.length("term") / _FULL_WORD_LENGTH, F.lit(1.0))
    return occurrences.groupBy("term").agg(
        (
            F.log1p(account_count) * (_BASE_WEIGHT + rate_deviation) * length_weight
        ).alias("strength")
    )
