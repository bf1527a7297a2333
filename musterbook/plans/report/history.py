"""Status history per person (SCD Type 2), with one interval per run of consecutive report days in the same status."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.functions.states import ACTIVE
from musterbook.operators.cleanse import empty_frame, union_sources
from musterbook.plans.ingest import silver
from musterbook.plans.ingest.bronze import load_backlog
from musterbook.plans.ingest.replay import ReplayWarehouse, replay
from musterbook.plans.report.master import build_report_sources
from musterbook.plans.report.people import (
    STATUS_COUNTS,
    aggregate_by_person,
    person_status,
)
from musterbook.plans.report.standardize import Sources
from musterbook.sources import schemas
from musterbook.sources.archive import Fetch
from musterbook.sources.tables import Table
from musterbook.sources.warehouse import Warehouse
from musterbook.storage import FileLayout, Location, scratch

STATUS_HISTORY_SCHEMA = (
    "emplid int, valid_from date, valid_to date, overall_status string, report_days int"
)

# Counts take only a few bytes per person. Without a cap, a task would read far more people than from a bronze table.
_COUNTS_FILE_LAYOUT = FileLayout(options={"maxRecordsPerFile": "100000"})


def status_history(warehouse: Warehouse) -> Table:
    """Return the history table, keyed by ``valid_to`` so that adding a day reads and rewrites the open intervals."""
    return warehouse.table("gold", "status_history", key=["valid_to"]).create(
        STATUS_HISTORY_SCHEMA
    )


def extend_history(history: Table, statuses: DataFrame, day: dt.date) -> None:
    """Merge one report day's ``person_status`` rows into the history. No-op for days up to its as-of date."""
    if _is_day_processed(history, day):
        return
    null_date = F.lit(None).cast("date")
    open_key = statuses.sparkSession.range(1).select(null_date.alias("valid_to"))
    open_intervals = history.read_near(open_key).filter(F.col("valid_to").isNull())
    joined_df = open_intervals.join(
        statuses.select("emplid", F.col("overall_status").alias("today")),
        "emplid",
        "full",
    )

    is_unchanged = F.col("overall_status").eqNullSafe(F.col("today"))
    report_days = F.col("report_days")
    existing_interval = F.struct(
        "emplid",
        "valid_from",
        F.when(~is_unchanged, day),
        "overall_status",
        report_days + is_unchanged.cast("int"),
    )
    new_interval = F.struct(
        "emplid", F.lit(day), null_date, F.when(~is_unchanged, F.col("today")), F.lit(1)
    )
    intervals = joined_df.select(
        F.inline(
            F.array(
                *(
                    interval.cast(f"struct<{STATUS_HISTORY_SCHEMA}>")
                    for interval in (existing_interval, new_interval)
                )
            )
        )
    )
    history.replace_keys(
        open_key, intervals.filter(F.col("overall_status").isNotNull()), as_of=day
    )


def backfill(
    warehouse: Warehouse, listings: DataFrame, fetch: Fetch, directory: DataFrame
) -> DataFrame:
    """For each unprocessed day in ``listings``, run its loads, compute all statuses and extend the history."""
    history = status_history(warehouse)
    listing_date = F.col("listed_at").cast("date")
    days = [
        day
        for (day,) in sorted(listings.select(listing_date).distinct().collect())
        if not _is_day_processed(history, day)
    ]
    if not days:
        return history.read()
    with replay(warehouse, listings.filter(listing_date >= days[0])) as (
        replay_warehouse,
        pending_listings,
    ), scratch(warehouse.spark) as scratch_dir:
        resolve_statuses = _build_status_resolver(
            replay_warehouse, directory, days, scratch_dir
        )
        for day in days:
            load_backlog(
                replay_warehouse, pending_listings.filter(listing_date == day), fetch
            )
            extend_history(history, resolve_statuses(day), day)
            history.expire(keep=2)
    return history.read()


def _is_day_processed(history: Table, day: dt.date) -> bool:
    return day <= (history.as_of() or dt.date.min)


def _build_status_resolver(
    warehouse: ReplayWarehouse,
    directory: DataFrame,
    days: Sequence[dt.date],
    scratch_dir: Location,
) -> Callable[[dt.date], DataFrame]:
    """Return a function that computes each person's status for one of ``days`` from the bronze tables at call time.

    The directory and the static bronze rows are the same on all days, so their counts are computed once and cached
    under ``scratch_dir``. They are recomputed only if a table appears or becomes unreadable.
    """

    @cache
    def get_static_counts(*table_names: str) -> DataFrame:
        cache_dir = scratch_dir / uuid.uuid4().hex
        static_dfs = {
            name: warehouse.bronze(name).read_settled(cache_dir / "keys" / name)
            for name in table_names
        }
        counts = _aggregate_counts_until(
            _build_sources_from_bronze(warehouse, static_dfs, directory, days[0]),
            days[-1],
        )
        _COUNTS_FILE_LAYOUT.write(counts, cache_dir / "counts")
        return _COUNTS_FILE_LAYOUT.read(cache_dir / "counts", counts.schema)

    def resolve_statuses(day: dt.date) -> DataFrame:
        bronze_tables = warehouse.bronze_tables()
        if len(days) == 1:
            return person_status(
                _build_sources_from_bronze(warehouse, bronze_tables, directory, day)
            )
        changing_dfs = {
            name: warehouse.bronze(name).read_expected(scratch_dir / str(day) / name)
            for name in bronze_tables
        }
        static_counts = _get_counts_as_of(get_static_counts(*bronze_tables), day)
        return person_status(
            _build_sources_from_bronze(
                warehouse, changing_dfs, directory.limit(0), day
            ),
            static_counts,
        )

    return resolve_statuses


def _aggregate_counts_until(sources: Sources, end_date: dt.date) -> DataFrame:
    """Compute ``STATUS_COUNTS`` per person, grouping active contracts that expire before ``end_date`` by ``last_day``."""
    expires_before_end = (F.col("empowhr_status") == ACTIVE) & (
        F.col("expire_date") < end_date
    )
    contracts = sources.contracts.withColumn(
        "last_day", F.when(expires_before_end, F.col("expire_date"))
    )
    people = aggregate_by_person(
        contracts, sources.badges, sources.accounts, by=["last_day"]
    )
    return people.select("emplid", "last_day", *STATUS_COUNTS)


def _get_counts_as_of(counts: DataFrame, day: dt.date) -> DataFrame:
    active_contracts = F.when(F.col("last_day") < day, 0).otherwise(
        F.col("active_contracts")
    )
    return counts.withColumn("active_contracts", active_contracts)


def _build_sources_from_bronze(
    warehouse: Warehouse,
    bronze_tables: Mapping[str, DataFrame],
    directory: DataFrame,
    day: dt.date,
) -> Sources:
    """Build the sources directly from bronze to avoid writing silver tables for each day."""
    feeds = warehouse.feeds
    contract_dfs, badge_dfs = (
        [empty_frame(warehouse.spark, s)]
        for s in (schemas.SILVER_CONTRACTS, schemas.SILVER_BADGES)
    )
    if feeds.contract_table in bronze_tables:
        contract_dfs.append(
            silver.clean_values(bronze_tables[feeds.contract_table], feeds)
        )
    badge_dfs += [
        silver.clean_values(bronze_tables[name], feeds)
        for name in feeds.badge_tables
        if name in bronze_tables
    ]
    return build_report_sources(
        union_sources(contract_dfs),
        union_sources(badge_dfs),
        directory,
        day,
        feeds.date_formats,
    )
