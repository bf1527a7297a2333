"""Clean the bronze tables into the silver contracts and badges tables. Neither step requires a shuffle."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from musterbook.config import DEFAULT_FEEDS, FeedConfig
from musterbook.operators import cleanse
from musterbook.session import run_concurrently
from musterbook.sources.external import SPARK_ERRORS, filter_readable_tables
from musterbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_LINEAGE_COLUMNS = ("source_folder", "mission_area")


@dataclass(frozen=True)
class WriteResult:
    """The result of overwriting a silver table.

    Attributes:
        rows: the number of rows written; ``None`` if the table was left unchanged.
        member_rows: the number of raw rows read from each source table.
        skipped: the source tables that were missing or unreadable.
    """

    rows: int | None
    member_rows: Mapping[str, int] = field(default_factory=dict)
    skipped: tuple[str, ...] = ()


def clean_values(
    df: DataFrame, feeds: FeedConfig = DEFAULT_FEEDS, verbatim: Sequence[str] = ()
) -> DataFrame:
    """Cast every column to string and, if ``feeds.trim`` is set, trim those not listed in ``verbatim``."""
    string_df = cleanse.cast_all_to_string(df)
    return cleanse.trim_strings(string_df, verbatim) if feeds.trim else string_df


def clean_rows(
    df: DataFrame, feeds: FeedConfig = DEFAULT_FEEDS, verbatim: Sequence[str] = ()
) -> DataFrame:
    """Apply ``clean_values`` and drop rows that are blank except for their lineage columns."""
    return cleanse.drop_blank_rows(
        clean_values(df, feeds, verbatim), ignore=_LINEAGE_COLUMNS
    )


def union_badges(
    source_tables: Mapping[str, DataFrame], feeds: FeedConfig = DEFAULT_FEEDS
) -> DataFrame:
    """Clean each raw badge table's values, tag it with its mission area, and union all rows by column name."""
    if not source_tables:
        raise cleanse.SchemaError("there is no badge table to consolidate")
    return cleanse.union_sources(
        cleanse.tag_source(
            clean_values(df, feeds), "mission_area", feeds.mission_area(name)
        )
        for name, df in source_tables.items()
    )


def promote_contracts(
    roster: DataFrame, run_time: dt.datetime, feeds: FeedConfig = DEFAULT_FEEDS
) -> DataFrame:
    """Select and clean the configured roster columns, and add the ingest date. Missing columns are skipped."""
    return cleanse.add_ingest_date(
        clean_rows(cleanse.select_available(roster, feeds.contract_columns), feeds),
        run_time,
    )


def consolidate_badges(
    source_tables: Mapping[str, DataFrame],
    run_time: dt.datetime,
    feeds: FeedConfig = DEFAULT_FEEDS,
) -> DataFrame:
    """Clean and union the raw badge tables, drop blank rows, and add the ingest date."""
    return cleanse.add_ingest_date(
        cleanse.drop_blank_rows(
            union_badges(source_tables, feeds), ignore=_LINEAGE_COLUMNS
        ),
        run_time,
    )


def write_contracts(
    warehouse: Warehouse, bronze: Mapping[str, DataFrame], run_time: dt.datetime
) -> WriteResult:
    """Overwrite the silver contracts table from the roster in ``bronze``, preserving the table's existing columns."""
    feeds = warehouse.feeds
    source_tables, observations = _observe_row_counts(bronze, [feeds.contract_table])
    row_count = None
    if source_tables:
        row_count = warehouse.contracts.overwrite_evolving(
            promote_contracts(source_tables[feeds.contract_table], run_time, feeds)
        )
    return _build_write_result(
        "contracts", row_count, observations, [feeds.contract_table]
    )


def write_badges(
    warehouse: Warehouse, bronze: Mapping[str, DataFrame], run_time: dt.datetime
) -> WriteResult:
    """Overwrite the silver badges table from the badge tables in ``bronze``, or leave it unchanged if there are none.

    If the write fails, each source table is read separately, and the write is retried without the unreadable ones.
    """
    feeds = warehouse.feeds

    def write(tables: Mapping[str, DataFrame]) -> WriteResult:
        source_tables, observations = _observe_row_counts(tables, feeds.badge_tables)
        row_count = (
            warehouse.badges.overwrite_evolving(
                consolidate_badges(source_tables, run_time, feeds)
            )
            if source_tables
            else None
        )
        return _build_write_result(
            "badges", row_count, observations, feeds.badge_tables
        )

    available_tables = {
        name: bronze[name] for name in feeds.badge_tables if name in bronze
    }
    try:
        return write(available_tables)
    except SPARK_ERRORS:
        if len(
            readable_tables := filter_readable_tables(warehouse.spark, available_tables)
        ) == len(available_tables):
            raise
    return write(readable_tables)


def write_silver(
    warehouse: Warehouse, bronze: Mapping[str, DataFrame], run_time: dt.datetime
) -> list[WriteResult]:
    """Overwrite both silver tables concurrently."""
    return run_concurrently(
        warehouse.spark,
        lambda: write_contracts(warehouse, bronze, run_time),
        lambda: write_badges(warehouse, bronze, run_time),
    )


def _observe_row_counts(
    bronze: Mapping[str, DataFrame], names: Sequence[str]
) -> tuple[dict[str, DataFrame], dict[str, Observation]]:
    """Attach a row count observation to each named table that is present, so counting needs no extra scan."""
    observations = {name: Observation() for name in names if name in bronze}
    return {
        name: bronze[name].observe(obs, F.count("*").alias("rows"))
        for name, obs in observations.items()
    }, observations


def _build_write_result(
    table: str,
    row_count: int | None,
    observations: Mapping[str, Observation],
    source_names: Sequence[str],
) -> WriteResult:
    source_counts = {name: obs.get["rows"] for name, obs in observations.items()}
    result = WriteResult(
        row_count,
        source_counts,
        tuple(name for name in source_names if name not in observations),
    )
    log.log(
        logging.WARNING if result.skipped else logging.INFO,
        "silver %s: %s",
        table,
        result,
    )
    return result
