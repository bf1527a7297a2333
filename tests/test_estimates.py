"""Compare sketch estimates with exact results, using inputs large enough to force approximation."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from musterbook.plans.quality import estimates
from musterbook.plans.report.inputs import load_sources
from musterbook.plans.report.standardize import Sources
from musterbook.sources.dataset import Dataset
from tests.support import collect_rows

AS_OF_DATE = dt.date(2024, 6, 15)


@pytest.fixture(scope="module", params=["awkward", "large"])
def sources(request, spark, awkward_dir) -> Sources:
    if request.param == "awkward":
        return load_sources(Dataset(spark, awkward_dir))

    def generate_employees(start: int, end: int):
        """Generate skewed data: ID -1 has just over 0.1% of the rows and ID -2 just under 0.05%."""
        n = F.col("id")
        emplid = (
            F.when(n % 990 == 0, -1)
            .when(n % 2020 == 1, -2)
            .when(n % 50 != 2, n)
            .cast("int")
        )
        return spark.range(start, end, numPartitions=7).select(
            emplid.alias("emplid"),
            (n % 3).cast("string").alias("mission_area"),
            *(
                (n % 2).cast("string").alias(name)
                for name in ("piv_status", "ad_account_status")
            ),
            F.date_sub(F.lit(AS_OF_DATE), (n * n % 997 - 9).cast("int"))
            .cast("timestamp_ntz")
            .alias("ad_last_logon"),
        )

    return Sources(
        generate_employees(0, 200_000),
        generate_employees(150_000, 300_000),
        generate_employees(290_000, 400_000),
        AS_OF_DATE,
    )


@pytest.fixture(scope="module")
def ids(sources) -> dict[str, Counter]:
    dfs = {
        "contracts": sources.contracts,
        "badges": sources.badges,
        "directory": sources.accounts,
    }
    return {
        name: Counter(df.select("emplid").dropna().toArrow()["emplid"].to_pylist())
        for name, df in dfs.items()
    }


def test_badge_holder_estimates_are_within_tolerance(sources):
    rollup = sources.badges.dropna(subset="emplid").rollup("mission_area", "piv_status")
    exact = {
        row[:2]: row[2:]
        for row in collect_rows(
            rollup.agg(F.count("*"), F.count_distinct("emplid")).fillna("ALL")
        )
    }
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.estimate_badge_holders(sources.badges))
    }
    assert estimated == {
        group: (row_count, pytest.approx(holder_count, rel=0.05, abs=2))
        for group, (row_count, holder_count) in exact.items()
    }


def test_source_overlap_estimates_are_within_tolerance(sources, ids):
    rows = collect_rows(estimates.estimate_source_overlap(sources))
    assert [row[:2] for row in rows] == [
        ("badges", "contracts"),
        ("badges", "directory"),
        ("contracts", "directory"),
    ]
    for left, right, union_size, intersection_size in rows:
        exact = len(ids[left] | ids[right]), len(ids[left] & ids[right])
        assert 0 <= intersection_size <= union_size
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(2, 0.05 * exact[0])
        )


def test_logon_age_percentiles_are_within_tolerance(sources):
    logons = collect_rows(
        sources.accounts.select("ad_account_status", "ad_last_logon").dropna()
    )
    rows = collect_rows(estimates.estimate_logon_age(sources.accounts, AS_OF_DATE))
    assert len(rows) == 10
    for status, percentile, account_count, estimated_age in rows:
        ages = [
            (AS_OF_DATE - logon.date()).days
            for account_status, logon in logons
            if account_status == status
        ]
        assert account_count == len(ages) and estimated_age in ages
        assert (
            100 * sum(age < estimated_age for age in ages)
            <= (percentile + 1) * account_count
        )
        assert (
            100 * sum(age <= estimated_age for age in ages)
            >= (percentile - 1) * account_count
        )


def test_frequent_id_estimates_are_within_tolerance(sources, ids):
    rows = collect_rows(estimates.estimate_frequent_ids(sources))
    totals = {source: counts.total() for source, counts in ids.items()}
    heavy_hitters = {
        (source, emplid)
        for source in ids
        for emplid, n in ids[source].items()
        if n >= 0.001 * totals[source]
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in rows}
    for source, emplid, source_rows, estimate in rows:
        assert source_rows == totals[source]
        assert (
            ids[source][emplid]
            >= 0.0005 * source_rows
            >= abs(estimate - ids[source][emplid])
        )
