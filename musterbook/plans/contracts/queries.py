"""Ready-made queries over the contract roster of a dataset folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from musterbook.plans.contracts import periods
from musterbook.plans.report.inputs import load_contracts
from musterbook.sources.dataset import Dataset


def service_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each person's contracts into continuous service periods, with the gaps between them.

    This prevents a renewal from being counted as a new start.
    """
    return periods.service_periods(load_contracts(Dataset(spark, data_dir)))


def overlapping_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contract terms that overlap, as opposed to consecutive renewals.

    The report flags both as duplicates.
    """
    return periods.overlapping_contracts(load_contracts(Dataset(spark, data_dir)))


def daily_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contractor headcount, joiners and leavers for each day of the report year.

    A person with multiple contracts is counted once.
    """
    dataset = Dataset(spark, data_dir)
    year = dataset.report_day.year
    merged_periods = periods.service_periods(load_contracts(dataset))
    return periods.daily_headcount(
        merged_periods, dt.date(year, 1, 1), dt.date(year, 12, 31)
    )
