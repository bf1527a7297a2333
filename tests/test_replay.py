"""Tests for loading and replaying a small backlog, covering stored rows, file reads and shuffles."""

from __future__ import annotations

import datetime as dt
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from musterbook.plans.ingest.bronze import load_backlog, load_bronze
from musterbook.plans.ingest.planning import get_pending_listings
from musterbook.plans.report.history import backfill
from musterbook.sources import schemas
from musterbook.sources.archive import Archive
from musterbook.sources.tables import SplitTable
from musterbook.sources.warehouse import Warehouse
from musterbook.storage import FileLayout, stage
from tests.support import assert_same_rows

ROSTER = "Contract Roster.csv"
OLD_ROSTER = "Contract Roster old.csv"
ROSTER_COLUMNS = (
    "id string, contract_status string, expire_date string, source_folder string"
)


def noon_timestamp(day: int) -> dt.datetime:
    return dt.datetime(2024, 6, day, 12)


def backlog(spark, exports: dict[int, str]):
    """Return the listings and fetch function for one synthetic roster per day, all in the ``busy`` folder."""
    listings = [
        (day, "busy", ROSTER, "", noon_timestamp(day), noon_timestamp(day))
        for day in exports
    ]
    header = "ID,Contract Status,Expire Date\n"
    files = [
        (day, "busy", ROSTER, noon_timestamp(day), (header + lines).encode())
        for day, lines in exports.items()
    ]
    archive = Archive(
        stage(spark.createDataFrame(files, schemas.EXPORT_FILES).coalesce(1))
    )
    return (
        stage(spark.createDataFrame(listings, schemas.FOLDER_LISTINGS).coalesce(1)),
        archive.fetch,
    )


@pytest.fixture
def folders_read(monkeypatch) -> list[set[str | None]]:
    """Record, for each write, the source folders present in its bronze input files."""
    folders_per_write = []
    original_write = FileLayout.write

    def spy_write(layout, df, target) -> None:
        tables = [
            pq.ParquetFile(urlparse(uri).path).read()
            for uri in df.inputFiles()
            if "/bronze/" in uri
        ]
        folders_per_write.append(
            {
                folder
                for table in tables
                for folder in table["source_folder"].to_pylist()
            }
        )
        original_write(layout, df, target)

    monkeypatch.setattr(FileLayout, "write", spy_write)
    return folders_per_write


def test_small_load_replaces_folders_without_shuffling_folder_keys(
    spark, warehouse, shuffles
):
    unchanged_rows = [("1", "A", "1/1/2025", "quiet")] * 2 + [
        (None, None, None, ""),
        ("2", "A", "", None),
    ]
    roster = warehouse.bronze("contract_roster")
    roster.materialize(
        spark.createDataFrame(
            [*unchanged_rows, ("3", "A", "1/1/2025", "busy")], ROSTER_COLUMNS
        )
    )

    load_bronze(warehouse, *backlog(spark, {1: "4,A,\n4,A,"}), noon_timestamp(1))

    assert_same_rows(roster.read(), unchanged_rows + [("4", "A", None, "busy")] * 2)
    assert {"source_folder"} not in shuffles


def test_folders_outside_the_backlog_are_copied_once(spark, tmp_path, folders_read):
    warehouse = Warehouse.at(
        spark, str(tmp_path / "warehouse"), namespaces={"bronze": "replayed_bronze"}
    )
    unchanged_rows = [("1", "A", "1/1/2025", "quiet")] * 2 + [
        (None, None, None, "quiet"),
        ("2", "A", "", None),
    ]
    roster = warehouse.bronze("contract_roster")
    roster.materialize(
        spark.createDataFrame(
            [*unchanged_rows, ("3", "A", "1/1/2025", "busy")], ROSTER_COLUMNS
        )
    )

    runs = load_backlog(
        warehouse, *backlog(spark, {1: "4,A,1/1/2025", 2: "", 3: "5,A,1/1/2025"})
    )

    assert_same_rows(
        runs.selectExpr("day(ingested_at)", "outcome"),
        [(1, "success"), (2, "failed"), (3, "success")],
    )
    for df in (roster.read(), spark.table(roster.catalog_name)):
        assert_same_rows(df, [*unchanged_rows, ("5", "A", "1/1/2025", "busy")])
    assert sum("quiet" in folders for folders in folders_read) == 1
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_rows_outside_the_backlog_are_aggregated_once_per_backfill(
    spark, warehouse, folders_read
):
    active = [(emplid, "A", "1/1/2025", "quiet") for emplid in ("1", "1", "TBD", None)]
    expiring = [
        ("2", "A", "6/1/2024", "quiet"),
        ("2", "A", "6/2/2024", None),
        ("3", "A", "6/1/2024", "quiet"),
    ]
    edge_cases = [
        ("4", None, None, "quiet"),
        ("5", "A", "6/3/2024", "quiet"),
        (None, None, None, None),
    ]
    warehouse.bronze("contract_roster").materialize(
        spark.createDataFrame(active + expiring + edge_cases, ROSTER_COLUMNS)
    )
    badge_exprs = (
        "string(id) AS employee_id",
        "if(id = 6, 'TERMINATED', 'ACTIVE') AS current_issuance_status",
    )
    warehouse.bronze("badges_east").materialize(
        spark.range(1, 7).selectExpr(*badge_exprs, "'still' AS source_folder")
    )
    directory = spark.range(1, 8).selectExpr(
        "string(id) AS employeeid", "'' AS accountdisabled", "'' AS description"
    )

    exports = {1: "6,A,1/1/2025\n1,I,", 2: "", 3: "3,A,1/1/2025"}
    intervals = backfill(warehouse, *backlog(spark, exports), directory)

    assert_same_rows(
        intervals.selectExpr(
            "emplid",
            "day(valid_from)",
            "day(valid_to)",
            "overall_status",
            "report_days",
        ),
        [
            (1, 1, None, "Active", 3),
            (2, 1, 3, "Active", 2),
            (2, 3, None, "Needs Review", 1),
            (3, 1, 2, "Active", 1),
            (3, 2, 3, "Needs Review", 1),
            (3, 3, None, "Active", 1),
            (4, 1, None, "Needs Review", 3),
            (5, 1, None, "Active", 3),
            (6, 1, 3, "Likely Inactive", 2),
        ],
    )
    # The first load copies the roster; after that, each table is read only once, for the aggregation.
    assert [
        sum(name in folders for folders in folders_read) for name in ("quiet", "still")
    ] == [2, 1]


def test_pending_feed_includes_loaded_file_that_supersedes_its_backlog(
    spark, warehouse
):
    pending = [
        (1, "a", ROSTER, noon_timestamp(2)),
        (2, "a", OLD_ROSTER, noon_timestamp(1)),
        *[(3, None, ROSTER, noon_timestamp(1))] * 2,
    ]
    excluded = [
        (4, "b", ROSTER, noon_timestamp(2)),
        (5, "a", "notes.txt", noon_timestamp(2)),
        (6, "a", None, noon_timestamp(2)),
    ]
    listing_rows = [
        (version, folder, name, "", modified, noon_timestamp(3))
        for version, folder, name, modified in pending + excluded
    ]
    ledger_rows = [
        (
            "run",
            ROSTER,
            "contract_roster",
            1,
            noon_timestamp(2),
            folder,
            noon_timestamp(2),
            "success",
        )
        for folder in "ab"
    ]
    listings = spark.createDataFrame(listing_rows, schemas.FOLDER_LISTINGS)

    result = get_pending_listings(
        listings,
        spark.createDataFrame(ledger_rows, schemas.INGEST_LEDGER),
        warehouse.feeds.routes,
    )
    assert_same_rows(
        result.select("version_id", "source_folder", "file_name", "file_last_modified"),
        pending,
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "1"])
def test_split_table_supports_schema_evolution_and_resplitting(
    spark, warehouse, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    table = warehouse.table("bronze", "feed", key=["folder"])
    table.materialize(
        spark.sql("FROM VALUES ('a', 1), ('b', 2), ('b', 2), (NULL, 3) AS t(folder, n)")
    )

    def apply_changes(keys: str, *changes: str) -> None:
        split_table = SplitTable(
            **vars(table), expected=spark.sql(f"FROM VALUES {keys} AS t(folder)")
        )
        for change in changes:
            split_table.replace_keys(df := spark.sql(f"SELECT {change}"), df)

    apply_changes(
        "('a'), ('a'), (NULL)",
        "'a' AS folder, 4 AS n",
        "string(NULL) AS folder, 'five' AS n",
    )
    assert_same_rows(table.read(), [("a", "4"), ("b", "2"), ("b", "2"), (None, "five")])
    apply_changes(
        "('b')", "'b' AS folder, '6' AS n", "'b' AS folder, '7' AS n, 'new' AS note"
    )
    assert_same_rows(
        table.read(), [("a", "4", None), ("b", "7", "new"), (None, "five", None)]
    )
