"""Detect removed exports by comparing consecutive folder listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from musterbook.operators.skew import lookup_join
from musterbook.plans.ingest.planning import FEED_KEY, FILE_KEY, Routes, route_files
from musterbook.storage import stage


def vanished_files(listings: DataFrame, routes: Routes) -> DataFrame:
    """Return exports that are missing from the next listing, with their feed's remaining file count in that listing.

    Loads do not detect removed files, so their rows remain in the tables.
    """
    # One row per listing run, regardless of how many files were listed.
    listing_times = listings.select("listed_at").distinct()
    listing_times = stage(
        listing_times.withColumn(
            "missing_at", F.lead("listed_at").over(Window.orderBy("listed_at"))
        )
    )

    routed = route_files(listings, routes).select(*FILE_KEY, "table_name", "listed_at")
    next_listing = routed.withColumnRenamed("listed_at", "missing_at")
    missing_files = routed.join(listing_times.dropna(), "listed_at").join(
        next_listing, [*FILE_KEY, "missing_at"], "left_anti"
    )
    remaining_counts = next_listing.groupBy(*FEED_KEY, "missing_at").count()
    return lookup_join(
        missing_files, remaining_counts, [*FEED_KEY, "missing_at"]
    ).select(
        *FILE_KEY,
        F.col("listed_at").alias("last_listed_at"),
        "missing_at",
        "table_name",
        F.coalesce("count", F.lit(0)).alias("files_left"),
    )
