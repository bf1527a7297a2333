"""Point-in-time audit of who held an enabled account on a given day.

An account's state at any time is determined by its latest change. If that is an update, the state is that single row.
If it is an extract row, which takes precedence on ties, the state is all of the account's extract rows up to then.
Durations are running sums over each account's timeline for the day, avoiding a self-join on high-churn accounts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.parsing import utc_timestamp_lit
from musterbook.functions.states import ACTIVE, account_state
from musterbook.operators.ordered import (
    max_before,
    last_per_key,
    add_running_aggregates,
    previous_row,
    sum_before,
)
from musterbook.plans.directory.changes import ACCOUNT_KEY
from musterbook.plans.report.standardize import get_account_owner
from musterbook.storage import scratch, stage

_MICROSECONDS_PER_SECOND = 1_000_000
_DAY = 86_400 * _MICROSECONDS_PER_SECOND


def access_as_of(directory: DataFrame, updates: DataFrame, day: dt.date) -> DataFrame:
    """Return the start, end and total duration of enabled access on ``day`` per account name and owner."""
    midnight = utc_timestamp_lit(dt.datetime.combine(day, dt.time()))
    extract = _changes_through_day(
        directory.withColumns({"update_id": F.lit(0), "is_deleted": F.lit(False)}),
        midnight,
        True,
    )
    changes = extract.unionByName(
        _changes_through_day(updates.dropna(subset=ACCOUNT_KEY), midnight, False)
    )

    with scratch(directory.sparkSession) as work:
        latest_changes = last_per_key(
            changes,
            [*ACCOUNT_KEY, "since"],
            ["accountlastmodified", "in_extract", "update_id"],
        )
        timeline = add_running_aggregates(
            stage(latest_changes, work / "changes"),
            ACCOUNT_KEY,
            ["time_left"],
            following=previous_row("since"),
        )
        intervals = stage(
            timeline.withColumn("until", F.coalesce("following.since", F.lit(_DAY))),
            work / "stretches",
        )

        update_intervals, duration = intervals.filter(
            ~F.col("in_extract") & F.col("enabled")
        ), F.col("until") - F.col("since")
        update_intervals = update_intervals.select(
            *ACCOUNT_KEY, "emplid", "since", "until", duration.alias("length")
        )
        enabled_intervals = update_intervals.union(
            _extract_ownership_intervals(extract, intervals.filter("in_extract"))
        )

        def offset_to_timestamp(microseconds: Column) -> Column:
            return midnight + microseconds * F.expr("INTERVAL 1 MICROSECOND")

        return stage(
            enabled_intervals.groupBy(*ACCOUNT_KEY, "emplid").agg(
                offset_to_timestamp(F.min("since")).alias("enabled_from"),
                offset_to_timestamp(F.max("until")).alias("enabled_until"),
                F.floor(F.sum("length") / _MICROSECONDS_PER_SECOND).alias(
                    "enabled_seconds"
                ),
            )
        )


def _changes_through_day(
    changes: DataFrame, midnight: Column, in_extract: bool
) -> DataFrame:
    """Return changes up to the end of the day, with ``since`` as the effective time in microseconds from midnight."""
    offset_seconds = (F.col("accountlastmodified") - midnight).cast("decimal(20, 6)")
    offset_micros = F.greatest(
        (offset_seconds * _MICROSECONDS_PER_SECOND).cast("long"), F.lit(0)
    )
    return changes.filter(offset_micros < _DAY).select(
        *ACCOUNT_KEY,
        "accountlastmodified",
        "update_id",
        get_account_owner(F.col("employeeid")).alias("emplid"),
        (
            ~F.col("is_deleted") & (account_state(F.col("accountdisabled")) == ACTIVE)
        ).alias("enabled"),
        F.lit(in_extract).alias("in_extract"),
        offset_micros.alias("since"),
        (_DAY - offset_micros).alias("time_left"),
    )


def _extract_ownership_intervals(extract: DataFrame, intervals: DataFrame) -> DataFrame:
    """Aggregate the intervals in which the extract is in effect, starting at each owner's first enabled extract row."""
    first_enabled = (
        extract.filter("enabled")
        .groupBy(*ACCOUNT_KEY, "emplid")
        .agg(F.max("time_left").alias("time_left"))
    )
    events = intervals.select(*ACCOUNT_KEY, "time_left", "until").unionByName(
        first_enabled, allowMissingColumns=True
    )
    is_owner = F.col("until").isNull()
    time_left = F.col("time_left")
    reverse_timeline = add_running_aggregates(
        events.withColumn("is_owner", is_owner),
        ACCOUNT_KEY,
        ["time_left", "is_owner"],
        most_left=max_before(F.when(~is_owner, time_left)),
        last_end=max_before(F.col("until")),
        length=sum_before(F.coalesce(F.col("until") + time_left - _DAY, F.lit(0))),
    )
    owners = reverse_timeline.filter(F.col("is_owner") & (F.col("length") > 0))
    return owners.select(
        *ACCOUNT_KEY, "emplid", _DAY - F.col("most_left"), "last_end", "length"
    )
