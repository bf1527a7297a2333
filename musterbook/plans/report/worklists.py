"""Build and publish the review queue for each mission area."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musterbook.functions.rules import NEEDS_REVIEW
from musterbook.operators.ordered import number_rows
from musterbook.plans.report.condensed import build_condensed_report
from musterbook.plans.report.standardize import Sources
from musterbook.sources.tables import Table
from musterbook.storage import LOSSLESS_CSV_OPTIONS, FileLayout, Location

log = logging.getLogger(__name__)

UNASSIGNED = "UNASSIGNED"


def build_review_queue(sources: Sources) -> DataFrame:
    """Return employees whose only status is Needs Review, numbered within each area by most recent logon.

    The result has one row per employee, badge mission area and review note.
    """
    only_needs_review = F.bool_and(F.col("overall_status") == NEEDS_REVIEW).over(
        Window.partitionBy("emplid")
    )
    entries_df = (
        build_condensed_report(sources, badge_traits=["mission_area"])
        .filter(F.col("emplid").isNotNull())
        .withColumn("is_listed", only_needs_review)
        .filter("is_listed")
        .groupBy(
            F.coalesce("mission_area", F.lit(UNASSIGNED)).alias("area"),
            "emplid",
            "review_notes",
        )
        .agg(
            F.sum("report_rows").alias("report_rows"),
            F.max("ad_last_logon").alias("last_logon"),
        )
    )
    sort_order = [
        F.desc_nulls_last("last_logon"),
        F.asc("emplid"),
        F.asc("review_notes"),
    ]
    numbered_df = number_rows(entries_df, ["area"], sort_order, "queue_no")
    return numbered_df.select(
        "area", "emplid", "review_notes", "queue_no", "report_rows", "last_logon"
    )


def publish_worklists(queue_df: DataFrame, location: Location) -> Location:
    """Overwrite the worklists under ``location`` with CSV files partitioned by area.

    Reading a partition's files in name order gives the queue order. The new version becomes current only once it
    is fully written, and older versions are then expired. Returns the directory that contains the new
    ``area=<name>`` partitions.
    """
    table = Table(
        location, layout=FileLayout("csv", LOSSLESS_CSV_OPTIONS, partition_by=("area",))
    )
    row_count = table.materialize(queue_df.orderBy("area", "queue_no"))
    table.expire()
    log.info("the worklists, %d row(s) in all, are in %s", row_count, table.path())
    return Location(location.spark, table.path())
