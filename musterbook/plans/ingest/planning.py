"""Determine which listed files to load. Files are keyed by exact ``source_folder`` and ``file_name``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from musterbook.functions.parsing import flag
from musterbook.functions.routing import file_format, header_row, route_to_table
from musterbook.operators.cleanse import select_available
from musterbook.operators.ordered import last_per_key
from musterbook.operators.skew import join_null_safe
from musterbook.sources.ledger import SUCCESS

Routes = Sequence[tuple[str, str]]

FILE_KEY = ["source_folder", "file_name"]
FEED_KEY = ["source_folder", "table_name"]
NEW = "NEW"
MODIFIED = "MODIFIED"
SKIP = "SKIP"
SUPERSEDED = "SUPERSEDED"


def match_files(listing: DataFrame, substrings: Sequence[str]) -> DataFrame:
    """Return files whose name contains any of ``substrings``, ignoring case, or all files if none are given."""
    routes = [(substring, substring) for substring in substrings]
    return (
        listing.filter(route_to_table(F.col("file_name"), routes).isNotNull())
        if routes
        else listing
    )


def route_files(listing: DataFrame, routes: Routes) -> DataFrame:
    """Return the files that match a route, adding ``table_name``, ``file_format`` and ``header_row``."""
    name = F.col("file_name")
    routing_columns = {
        "table_name": route_to_table(name, routes),
        "file_format": file_format(name),
        "header_row": header_row(name),
    }
    return listing.withColumns(routing_columns).filter(F.col("table_name").isNotNull())


def get_latest_listing(listings: DataFrame) -> DataFrame:
    """Return the rows of the most recent listing."""
    return listings.filter(
        F.col("listed_at") == listings.select(F.max("listed_at")).scalar()
    )


def get_latest_run(ledger: DataFrame) -> DataFrame:
    """Return the ledger rows of the most recent run."""
    return ledger.filter(F.col("run_id") == ledger.select(F.max("run_id")).scalar())


def get_last_success(ledger: DataFrame) -> DataFrame:
    """Return each file's latest loaded modification time as ``loaded_modified``, omitting files that never loaded."""
    loaded = ledger.filter(F.col("status") == SUCCESS)
    return loaded.groupBy(*FILE_KEY).agg(
        F.max("file_last_modified").alias("loaded_modified")
    )


def classify_change(watermark_col: str) -> Column:
    """Classify a file as ``NEW``, ``MODIFIED`` or ``SKIP`` by comparing its modification time to ``watermark_col``."""
    return (
        F.when(F.col(watermark_col).isNull(), NEW)
        .when(F.col("file_last_modified") > F.col(watermark_col), MODIFIED)
        .otherwise(SKIP)
    )


def get_latest_file_per_feed(routed: DataFrame) -> DataFrame:
    """Return each feed's latest file. Each export overwrites the previous one, so older files need not be loaded."""
    return last_per_key(routed, FEED_KEY, ["file_last_modified", "file_name"])


def get_files_to_load(
    listing: DataFrame, ledger: DataFrame, routes: Routes
) -> DataFrame:
    """Return each feed's latest listed file, unless the ledger shows that version or a later one as loaded."""
    latest_files = get_latest_file_per_feed(route_files(listing, routes)).join(
        get_last_success(ledger), FILE_KEY, "left"
    )
    return latest_files.filter(classify_change("loaded_modified") != SKIP).drop(
        "loaded_modified"
    )


def backlog(listings: DataFrame, ledger: DataFrame, routes: Routes) -> DataFrame:
    """Return the routed files across all listings that are new or modified according to the ledger."""
    with_watermark = route_files(listings, routes).join(
        get_last_success(ledger), FILE_KEY, "left"
    )
    return with_watermark.filter(classify_change("loaded_modified") != SKIP).drop(
        "loaded_modified"
    )


def get_pending_listings(
    listings: DataFrame, ledger: DataFrame, routes: Routes
) -> DataFrame:
    """Filter each listing to the routed files of feeds with a ``backlog`` in it. No other files would be loaded.

    A feed's already loaded files are retained, since the latest of them may supersede the rest.
    """
    join_keys = [*FEED_KEY, "listed_at"]
    pending = backlog(listings, ledger, routes).select(*join_keys)
    return join_null_safe(
        route_files(listings, routes), pending, join_keys, "left_semi"
    )


def detect_changes(listing: DataFrame, ledger: DataFrame, routes: Routes) -> DataFrame:
    """Build the full load plan: every routed file with its ``action``, including skipped and superseded files."""
    routed = select_available(
        route_files(listing, routes),
        [*FILE_KEY, "version_id", "table_name", "file_last_modified"],
    )
    latest_files = get_latest_file_per_feed(routed).select(
        *FILE_KEY, F.lit(True).alias("is_newest")
    )
    return (
        routed.join(latest_files, FILE_KEY, "left")
        .join(get_last_success(ledger), FILE_KEY, "left")
        .withColumn(
            "action",
            F.when(F.col("is_newest"), classify_change("loaded_modified")).otherwise(
                SUPERSEDED
            ),
        )
        .drop("is_newest")
    )


def latest_run_changes(
    listing: DataFrame, ledger: DataFrame, routes: Routes
) -> DataFrame:
    """Build a load plan from only the latest run's log, setting ``is_needless`` on loads the full ledger would skip.

    A run's log lists only the files it attempted, so every skipped file would appear new to the next run.
    """
    latest_run_loads = get_last_success(get_latest_run(ledger)).withColumnRenamed(
        "loaded_modified", "recently_loaded"
    )
    action = classify_change("recently_loaded")
    return (
        route_files(listing, routes)
        .join(latest_run_loads, FILE_KEY, "left")
        .join(get_last_success(ledger), FILE_KEY, "left")
        .select(
            *FILE_KEY,
            "table_name",
            action.alias("action"),
            flag((action != SKIP) & (classify_change("loaded_modified") == SKIP)).alias(
                "is_needless"
            ),
        )
    )
