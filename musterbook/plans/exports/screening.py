"""Data quality checks over an entire export archive, run before or alongside ingestion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from musterbook.functions.routing import route_to_table
from musterbook.operators.ordered import add_running_aggregates, previous_row
from musterbook.plans.exports.layout import OK, validate_files
from musterbook.sources.archive import Archive
from musterbook.sources.exports import read_records
from musterbook.sources.tables import Table
from musterbook.storage import stage


def profile_exports(archive: Archive) -> DataFrame:
    """Return each archived file with its validation result and columns, staged so that files are decoded once."""
    return stage(
        archive.index().join(validate_files(read_records(archive.pieces())), "file_id")
    )


def validate_exports(profiles: DataFrame, quarantine: Table) -> DataFrame:
    """Write rejected files to ``quarantine`` and return the validation result for every file."""
    rejected = profiles.filter(F.col("verdict") != OK)
    quarantine.materialize(rejected.drop("row_count", "column_count", "columns"))
    return profiles.select(
        "version_id",
        "source_folder",
        "file_name",
        "verdict",
        "row_count",
        "column_count",
    )


def schema_drift(profiles: DataFrame, routes: Sequence[tuple[str, str]]) -> DataFrame:
    """Return the columns each valid export ``added`` or ``removed`` relative to its feed's previous valid export."""
    exports = (
        profiles.filter(F.col("verdict") == OK)
        .select(
            "version_id",
            "source_folder",
            route_to_table(F.col("file_name"), routes).alias("table_name"),
            "file_last_modified",
            F.map_keys("columns").alias("names"),
        )
        .filter(F.col("table_name").isNotNull())
    )
    with_previous = add_running_aggregates(
        exports,
        keys=["source_folder", "table_name"],
        order=["file_last_modified", "version_id"],
        earlier=previous_row("version_id", "names"),
    )
    changed_columns = F.concat(
        F.array_except("names", "earlier.names"),
        F.array_except("earlier.names", "names"),
    )
    return with_previous.withColumn("column_name", F.explode(changed_columns)).select(
        "version_id",
        "column_name",
        F.when(F.array_contains("names", F.col("column_name")), "added")
        .otherwise("removed")
        .alias("change"),
        F.col("earlier.version_id").alias("previous_version_id"),
        "source_folder",
        "table_name",
    )
