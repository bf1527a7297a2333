"""Interval operations on standardized contracts. Start and end dates are both inclusive.

Contracts are pre-aggregated by date before any window function runs, so skew from a placeholder ID is bounded by
the number of distinct date ranges. No self-joins are needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from musterbook.functions.parsing import flag
from musterbook.operators.ordered import (
    before,
    add_running_aggregates,
    cumulative_frame,
    sum_before,
)


def dated_contracts(contracts: DataFrame) -> DataFrame:
    """Return contracts of any status that have a non-null ``emplid`` and a valid date range."""
    return contracts.filter(
        F.col("emplid").isNotNull() & (F.col("begin_date") <= F.col("expire_date"))
    )


def service_periods(contracts: DataFrame) -> DataFrame:
    """Merge each person's contracts into continuous service periods, with the gap in days since the previous period."""
    daily_starts = dated_contracts(contracts).groupBy("emplid", "begin_date")
    daily_starts = daily_starts.agg(
        F.max("expire_date").alias("expire_date"), F.count("*").alias("contracts")
    )
    window = Window.partitionBy("emplid").orderBy("begin_date")
    gap_days = F.datediff("begin_date", F.max("expire_date").over(before(window))) - 1
    return (
        daily_starts.withColumn("gap_days", F.when(gap_days > 0, gap_days))
        .withColumn("period", F.count("gap_days").over(cumulative_frame(window)))
        .groupBy("emplid", "period")
        .agg(
            F.min("begin_date").alias("period_start"),
            F.max("expire_date").alias("period_end"),
            F.sum("contracts").alias("contracts"),
            F.max("gap_days").alias("gap_days"),
        )
        .drop("period")
    )


def overlapping_contracts(contracts: DataFrame) -> DataFrame:
    """Return each person's contract terms that are duplicated or overlap another term.

    A term's overlap count is the number of contracts started by its end date minus those ended before its start
    date. Both are running counts over the person's timeline, where starts sort before ends on the same day.
    """
    terms = (
        dated_contracts(contracts)
        .groupBy("emplid", "begin_date", "expire_date")
        .agg(F.count("*").alias("copies"))
    )
    copies, is_end = F.col("copies"), F.col("is_end")
    events = terms.withColumn("is_end", F.explode(F.array(F.lit(False), F.lit(True))))
    timeline = add_running_aggregates(
        events.withColumn(
            "day", F.when(is_end, F.col("expire_date")).otherwise(F.col("begin_date"))
        ),
        keys=["emplid"],
        order=["day", "is_end"],
        begun=sum_before(copies * flag(~is_end)),
        ended=sum_before(copies * flag(is_end)),
    )
    overlap_count = F.sum(F.when(is_end, F.col("begun")).otherwise(-F.col("ended")))
    return (
        timeline.groupBy(*terms.columns)
        .agg((overlap_count - copies).alias("other_overlaps"))
        .filter((copies > 1) | (F.col("other_overlaps") > 0))
    )


def daily_headcount(
    periods: DataFrame, start_date: dt.date, end_date: dt.date
) -> DataFrame:
    """Compute daily headcount, joiners and leavers from ``service_periods`` over an inclusive date range."""
    start = F.col("period_start")
    end = F.col("period_end")
    range_start = F.lit(start_date)
    range_end = F.lit(end_date)
    zero, one = F.lit(0), F.lit(1)
    # A period that began before the range adds to the first day's headcount but does not count as a joiner.
    start_event = _event(
        F.greatest(start, range_start),
        arrivals=one,
        joiners=flag(start >= range_start),
        leavers=zero,
    )
    end_event = _event(end, arrivals=zero, joiners=zero, leavers=one)
    events = periods.filter((start <= range_end) & (end >= range_start)).select(
        F.inline(F.array(start_event, end_event))
    )
    date_spine = periods.sparkSession.range(
        0, (end_date - start_date).days + 1, numPartitions=1
    ).select(F.date_add(range_start, F.col("id").cast("int")), zero, zero, zero)
    daily_totals = (
        events.filter(F.col("day") <= range_end)
        .union(date_spine)
        .groupBy(F.col("day").alias("calendar_day"))
        .agg(*(F.sum(name).alias(name) for name in ("arrivals", "joiners", "leavers")))
    )
    # The data is already aggregated to one row per day, so a single window partition is enough.
    closing_headcount = F.sum(F.col("arrivals") - F.col("leavers")).over(
        cumulative_frame(Window.orderBy("calendar_day"))
    )
    return daily_totals.select(
        "calendar_day",
        (closing_headcount + F.col("leavers")).alias("people"),
        "joiners",
        "leavers",
    )


def _event(day: Column, **counts: Column) -> Column:
    return F.struct(
        day.alias("day"), *(count.alias(name) for name, count in counts.items())
    )
