"""Summaries of a load or dry run by folder, table, column and contract line."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.config import CONTRACT_COLUMNS, FeedConfig
from musterbook.functions.parsing import flag
from musterbook.operators.cleanse import (
    has_value,
    row_counts,
    select_available,
    union_sources,
)
from musterbook.operators.skew import semi_join
from musterbook.plans.exports.layout import promote_header
from musterbook.plans.ingest.bronze import Batch
from musterbook.plans.ingest.planning import Routes, get_last_success, match_files
from musterbook.plans.ingest.silver import clean_rows
from musterbook.plans.report.standardize import standardize_contracts
from musterbook.sources.external import scan_table
from musterbook.sources.ledger import FAILED, SUCCESS
from musterbook.sources.warehouse import Warehouse


def run_summary(
    listing: DataFrame, ledger: DataFrame, run_log: DataFrame, routes: Routes
) -> DataFrame:
    """Count the files found, matched, known to ``ledger``, and loaded or failed in ``run_log``, per listed folder."""
    counts = union_sources(
        [
            listing.select("source_folder", F.lit(1).alias("files_found")),
            match_files(listing, list(dict(routes))).select(
                "source_folder", F.lit(1).alias("files_matched")
            ),
            get_last_success(ledger).select(
                "source_folder", F.lit(1).alias("files_known")
            ),
            run_log.select(
                "source_folder",
                flag(F.col("outcome") == SUCCESS).alias("files_loaded"),
                flag(F.col("outcome") == FAILED).alias("files_failed"),
                F.col("row_count").alias("rows_loaded"),
            ),
        ]
    )
    return _sum_by_keys(counts, "source_folder").filter(F.col("files_found") > 0)


def table_sizes(warehouse: Warehouse, run_log: DataFrame) -> DataFrame:
    """Return each bronze and silver table's row count and the number of files in ``run_log`` loaded into it."""
    feeds = warehouse.feeds
    sources_by_table = {("bronze", name): [name] for name in feeds.tables} | {
        ("silver", "contracts"): [feeds.contract_table],
        ("silver", "badges"): list(feeds.badge_tables),
    }
    load_stats = (
        F.struct(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.lit(0).cast("long").alias("row_count"),
            F.count_if(F.col("table_name").isin(sources)).alias("files_loaded"),
        )
        for (layer, name), sources in sources_by_table.items()
    )
    count_dfs = [
        run_log.agg(F.array(*load_stats).alias("loads")).select(F.inline("loads"))
    ]
    for layer, name in sources_by_table:
        if (
            table := (
                warehouse.bronze(name)
                if layer == "bronze"
                else warehouse.table(layer, name)
            )
        ).exists():
            count_dfs.append(
                row_counts({name: table.read()}).withColumn("layer", F.lit(layer))
            )
    return _sum_by_keys(union_sources(count_dfs), "layer", "table_name")


def published_tables(warehouse: Warehouse) -> DataFrame:
    """Read each table by its catalog name, and return its row count and, for silver and gold, its latest ingest date."""
    ingest_date_by_layer = {
        "silver": F.col("ingest_date"),
        "gold": F.col("empowhr_ingest_date"),
    }
    return union_sources(
        scan_table(warehouse.spark, table.catalog_name).agg(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.lit(table.catalog_name).alias("catalog_name"),
            F.count("*").alias("row_count"),
            F.max(
                ingest_date_by_layer.get(layer, F.lit(None).cast("timestamp_ntz"))
            ).alias("stamped_at"),
        )
        for layer in warehouse.namespaces
        for name, table in warehouse.stored_tables(layer).items()
    )


def describe_columns(
    tables: Mapping[str, DataFrame], known_columns: Mapping[str, Collection[str]]
) -> DataFrame:
    """Count the populated rows in each column of each table, and flag columns not in the table's ``known_columns``."""

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        column_stats = (
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(int(field.name not in known_columns.get(name, ()))).alias(
                    "is_added"
                ),
                F.count("*").alias("row_count"),
                F.count_if(has_value(field)).alias("filled_rows"),
            )
            for field in df.schema
        )
        return df.agg(F.array(*column_stats).alias("columns")).select(
            F.inline("columns")
        )

    return union_sources(describe_table(name, df) for name, df in tables.items())


def contract_snapshot_diff(
    roster: DataFrame, incoming: Batch, as_of: dt.date, feeds: FeedConfig
) -> DataFrame:
    """Return the contract lines whose row count changes when the ``incoming`` rosters replace their folders' rows.

    Both sides are cleaned and typed first, so differences in padding or in id and date formatting are ignored.
    """
    stored = select_available(roster, (*CONTRACT_COLUMNS, "source_folder"))
    snapshots = {
        "rows_before": semi_join(stored, incoming.accepted, ["source_folder"]),
        "rows_after": promote_header(
            incoming.records,
            incoming.accepted,
            {name: name for name in CONTRACT_COLUMNS},
        ),
    }
    contract_lines = union_sources(
        clean_rows(df, feeds, verbatim=["source_folder"]).withColumn(
            "side", F.lit(side)
        )
        for side, df in snapshots.items()
    )
    return (
        standardize_contracts(
            contract_lines, as_of, feeds.date_formats, keep=("source_folder", "side")
        )
        .groupBy(
            "source_folder",
            "emplid",
            "account_no",
            "contract_status",
            "begin_date",
            "expire_date",
        )
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in snapshots))
        .filter(F.col("rows_before") != F.col("rows_after"))
    )


def _sum_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all remaining columns, replacing null sums with 0."""
    metric_columns = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_columns)
    )
