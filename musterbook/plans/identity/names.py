"""Link accounts to badge holders using fuzzy name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.functions.text import folded
from musterbook.operators.skew import salted_left_join, lookup_join
from musterbook.operators.spelling import closest_matches
from musterbook.storage import scratch, stage


def fuzzy_name_matches(badges: DataFrame, unlinked_accounts: DataFrame) -> DataFrame:
    """Match each display name in ``unlinked_accounts`` to the badge holders with the closest ``last, first`` name.

    Returns the edit ``distance`` (at most 2), the number of ``candidates`` at that distance, and their minimum
    emplid. Holders are counted once per distinct *set* of closest names, which avoids joining every misspelling
    of a common name to all of its holders.
    """
    badge_name = F.lower(F.concat("last_name", F.lit(", "), "first_name"))
    with scratch(badges.sparkSession) as scratch_dir:
        holders = stage(
            badges.select(badge_name.alias("target"), "emplid").distinct(),
            scratch_dir / "holders",
        ).dropna()
        account_names = unlinked_accounts.select(folded("displayname"))
        matches = closest_matches(
            account_names, holders.select("target"), target=scratch_dir / "matches"
        )
        match_sets = matches.groupBy("probe", "distance").agg(
            F.sort_array(F.collect_list("target")).alias("names")
        )
        match_sets = stage(match_sets, scratch_dir / "nearest")

        candidate_names = (
            match_sets.select("names")
            .distinct()
            .withColumn("target", F.explode("names"))
        )
        candidate_stats = (
            salted_left_join(candidate_names, [holders], "target")
            .groupBy("names")
            .agg(
                F.count_distinct("emplid").alias("candidates"),
                F.min("emplid").alias("emplid"),
            )
        )
        result = lookup_join(match_sets, candidate_stats, ["names"])
        return stage(
            result.select(
                F.col("probe").alias("account_name"), "distance", "candidates", "emplid"
            )
        )
