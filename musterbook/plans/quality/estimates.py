"""Approximate metrics from mergeable sketches. Each scans its sources once and shuffles only fixed-size summaries."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.operators.cleanse import union_sources
from musterbook.plans.report.standardize import Sources

ALL = "ALL"

# 2**14 registers or entries give distinct counts a standard error of about 0.8%.
_SKETCH_BITS = 14

# A frequent-items sketch of this size keeps each item's count error below 0.02% of the total row count.
_MAX_TRACKED_IDS = 20_000


def estimate_badge_holders(badges: DataFrame) -> DataFrame:
    """Count badges and estimate distinct holders per mission area and state, with area subtotals and a grand total."""
    sketches = (
        badges.filter(F.col("emplid").isNotNull())
        .groupBy("mission_area", "piv_status")
        .agg(
            F.count("*").alias("badges"),
            F.hll_sketch_agg("emplid", _SKETCH_BITS).alias("holders"),
        )
    )
    distinct_holders = F.hll_sketch_estimate(F.hll_union_agg("holders"))
    totals = sketches.rollup("mission_area", "piv_status").agg(
        F.sum("badges").alias("badges"), distinct_holders.alias("people_estimate")
    )
    return totals.fillna(ALL, subset=["mission_area", "piv_status"])


def estimate_source_overlap(sources: Sources) -> DataFrame:
    """Estimate the number of distinct emplids in the union and intersection of each pair of source systems."""
    names = sorted(_by_name(sources))
    sketches = (
        F.theta_sketch_agg(
            F.when(F.col("source") == name, F.col("emplid")), _SKETCH_BITS
        ).alias(name)
        for name in names
    )

    def estimate_overlap(source_a: str, source_b: str) -> Column:
        union_size = F.theta_sketch_estimate(
            F.theta_union(source_a, source_b, _SKETCH_BITS)
        )
        intersection_size = F.theta_sketch_estimate(
            F.theta_intersection(source_a, source_b)
        )
        return F.struct(
            F.lit(source_a).alias("source_a"),
            F.lit(source_b).alias("source_b"),
            union_size.alias("union_estimate"),
            F.least(intersection_size, union_size).alias("shared_estimate"),
        )

    pairs = F.array(
        *itertools.starmap(estimate_overlap, itertools.combinations(names, 2))
    )
    return _union_emplids(sources).agg(*sketches).select(F.inline(pairs))


def estimate_logon_age(
    accounts: DataFrame, as_of: date, percentiles: Sequence[int] = (50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of days since the last logon per account state, with a rank error of at most 0.01%."""
    age = F.datediff(F.lit(as_of), F.col("ad_last_logon").cast("date"))
    return (
        accounts.filter(F.col("ad_last_logon").isNotNull())
        .groupBy("ad_account_status")
        .agg(
            F.lit(list(percentiles)).alias("percentile"),
            F.count("*").alias("accounts"),
            F.percentile_approx(
                age, [percent / 100 for percent in percentiles], 10_000
            ).alias("age_days"),
        )
        .select(
            "ad_account_status",
            "accounts",
            F.inline(F.arrays_zip("percentile", "age_days")),
        )
        .select("ad_account_status", "percentile", "accounts", "age_days")
    )


def estimate_frequent_ids(sources: Sources, min_fraction: float = 0.001) -> DataFrame:
    """Find emplids that account for at least ``min_fraction`` of a source's rows. These are usually placeholders.

    The threshold is 75% of ``min_fraction``, so that sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_fraction
    most_frequent = F.call_function(
        "approx_top_k",
        F.col("emplid"),
        F.lit(int(2 / threshold)),
        F.lit(_MAX_TRACKED_IDS),
    )
    return (
        _union_emplids(sources)
        .groupBy("source")
        .agg(F.count("*").alias("source_rows"), most_frequent.alias("top"))
        .select(
            "source", "source_rows", F.inline("top").alias("emplid", "rows_estimate")
        )
        .filter(F.col("rows_estimate") >= threshold * F.col("source_rows"))
        .select("source", "emplid", "source_rows", "rows_estimate")
    )


def _by_name(sources: Sources) -> dict[str, DataFrame]:
    return {
        "contracts": sources.contracts,
        "badges": sources.badges,
        "directory": sources.accounts,
    }


def _union_emplids(sources: Sources) -> DataFrame:
    tagged = (
        df.select(F.lit(name).alias("source"), "emplid")
        for name, df in _by_name(sources).items()
    )
    return union_sources(tagged).filter(F.col("emplid").isNotNull())
