"""End-to-end ingestion tests, checked against the brute-force reference implementation."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter

import pytest

from musterbook.config import CONTRACT_COLUMNS
from musterbook.plans.ingest import queries
from musterbook.plans.report import history
from musterbook.plans.report.queries import person_status
from musterbook.sources.dataset import RUN_TIME_SETTING, Dataset
from musterbook.sources.tables import BUCKET_BYTES_SETTING
from tests import brute_force
from tests.brute_force import BADGE_TABLES, InMemoryWarehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    collect_rows,
    query_sql_result,
)


def assert_ledger_rows(actual, expected: list[dict]) -> None:
    rows = collect_rows(actual)
    assert_same_rows(
        [row[:-1] for row in rows], [tuple(row.values()) for row in expected]
    )
    for *_, outcome, status in rows:
        assert (
            status == "success"
            if outcome == "success"
            else status.startswith("failed: ") and len(status) <= 208
        )


def test_load_logs_every_attempt(spark, data_dir):
    expected = InMemoryWarehouse(data_dir).load()
    assert {row["status"] for row in expected} == {"success", "failed"}
    assert_ledger_rows(queries.load_bronze(spark, data_dir), expected)


def test_backlog_is_replayed_run_by_run(spark, data_dir):
    reference = InMemoryWarehouse(data_dir)
    expected = [row for time in reference.listing_times for row in reference.load(time)]
    assert_ledger_rows(queries.catch_up_ingest(spark, data_dir), expected)


def test_resumed_ingest_matches_uninterrupted_run(spark, data_dir):
    reference = InMemoryWarehouse(data_dir)
    reference.load()
    roster = queries.resume_ingest(spark, data_dir)
    assert_same_rows(
        roster,
        [
            tuple(map(row.get, roster.columns))
            for row in reference.tables["contract_roster"]
        ],
    )


def test_schema_evolution_adds_columns_without_dropping_any(spark, data_dir):
    reference = InMemoryWarehouse(data_dir)
    reference.load()
    expected = []
    for table, rows in reference.tables.items():
        initial_columns = set(brute_force.read(data_dir, table)[0])
        for name in initial_columns.union(*rows):
            expected.append(
                (
                    table,
                    name,
                    int(name not in initial_columns),
                    len(rows),
                    sum(r.get(name) is not None for r in rows),
                )
            )
    assert any(is_added for _, _, is_added, _, _ in expected)
    assert_same_rows(queries.overwrite_evolving(spark, data_dir), expected)


def test_run_summary(spark, data_dir):
    reference = InMemoryWarehouse(data_dir)
    loaded_files = {
        (row["source_folder"], row["file_name"])
        for row in reference.ledger
        if row["status"] == "success"
    }
    ledger_rows, expected = reference.load(), []
    for folder in {row["source_folder"] for row in reference.listing()}:
        file_names = [
            row["file_name"]
            for row in reference.listing()
            if row["source_folder"] == folder
        ]
        attempts = [row for row in ledger_rows if row["source_folder"] == folder]
        outcomes = Counter(row["status"] for row in attempts)
        expected.append(
            (
                folder,
                len(file_names),
                sum(
                    brute_force.get_table_name(name) is not None for name in file_names
                ),
                sum(source_folder == folder for source_folder, _ in loaded_files),
                outcomes["success"],
                outcomes["failed"],
                sum(row["row_count"] for row in attempts),
            )
        )
    assert_same_rows(queries.run_summary(spark, data_dir), expected)


def test_ingest_to_silver_reports_table_counts(spark, data_dir):
    reference = InMemoryWarehouse(data_dir)
    load_counts = Counter(row["table_name"] for row in reference.load())
    contract_count = sum(
        any(row.get(name) is not None for name in CONTRACT_COLUMNS)
        for row in reference.tables["contract_roster"]
    )
    badge_count = sum(
        any(
            value is not None
            for name, value in row.items()
            if name not in ("source_folder", "mission_area")
        )
        for table in BADGE_TABLES
        for row in reference.tables[table]
    )
    expected = [
        ("bronze", table, len(rows), load_counts[table])
        for table, rows in reference.tables.items()
    ] + [
        ("silver", "contracts", contract_count, load_counts["contract_roster"]),
        (
            "silver",
            "badges",
            badge_count,
            sum(load_counts[table] for table in BADGE_TABLES),
        ),
    ]
    assert_same_rows(queries.ingest_to_silver(spark, data_dir), expected)


@pytest.mark.parametrize(
    "refresh, from_nothing",
    [(queries.daily_refresh, False), (queries.first_refresh, True)],
)
def test_refresh_builds_report_from_source_files(
    spark, data_dir, tmp_path, refresh, from_nothing
):
    reference = InMemoryWarehouse(data_dir, empty=from_nothing)
    reference.load()
    assert_matches_sql(
        refresh(spark, data_dir), "master_status", reference.save(tmp_path)
    )


def test_snapshot_diff(spark, data_dir, tmp_path):
    before = InMemoryWarehouse(data_dir)
    after = InMemoryWarehouse(data_dir)
    folders = {
        row["source_folder"]
        for row in after.load()
        if row["table_name"] == "contract_roster"
    }

    def count_contract_rows(reference: InMemoryWarehouse, name: str) -> Counter:
        """Count each distinct contract row, passing its folder through the SQL in the otherwise unused description."""
        reference.tables["contract_roster"] = [
            row | {"description": f"<{row['source_folder']}>"}
            for row in reference.tables["contract_roster"]
            if row["source_folder"] in folders
            and any(row.get(column) is not None for column in CONTRACT_COLUMNS)
        ]
        columns = "empowhr_description[2:-2], emplid, account_no, contract_status, begin_date, expire_date"
        return Counter(
            query_sql_result(
                "standardize_contracts",
                reference.save(tmp_path / name),
                f"SELECT {columns} FROM result",
            )
        )

    old = count_contract_rows(before, "before")
    new = count_contract_rows(after, "after")
    expected = [(*row, old[row], new[row]) for row in old | new if old[row] != new[row]]
    assert expected
    assert_same_rows(queries.contract_snapshot_diff(spark, data_dir), expected)


def test_both_versions_are_published_under_the_same_catalog_names(
    spark, awkward_dir, tmp_path
):
    reference = InMemoryWarehouse(awkward_dir)
    expected = [(1, table, len(rows)) for table, rows in reference.tables.items()]
    reference.load()
    expected += [(2, table, len(rows)) for table, rows in reference.tables.items()]

    actual = queries.publish_catalog(spark, awkward_dir).collect()
    assert_same_rows(
        [
            (row.edition, row.table_name, row.row_count)
            for row in actual
            if row.layer == "bronze"
        ],
        expected,
    )
    assert sorted(Counter(row.catalog_name for row in actual).values()) == [2] * 8
    timestamps = {
        (row.edition, row.stamped_at) for row in actual if row.layer != "bronze"
    }
    assert timestamps == {
        (1, dt.datetime(2024, 6, 14, 12)),
        (2, dt.datetime(2024, 6, 15, 12)),
    }
    assert_matches_sql(
        spark.sql("SELECT * FROM muster_gold.master_status"),
        "master_status",
        reference.save(tmp_path),
    )
    assert set(spark.table("muster_bronze.contract_roster").columns) == set().union(
        *reference.tables["contract_roster"]
    )


def test_incremental_backfill_matches_daily_statuses(
    spark, awkward_dir, warehouse, settings, tmp_path
):
    reference = InMemoryWarehouse(awkward_dir)
    statuses = {}
    for day, times in itertools.groupby(reference.listing_times, key=dt.datetime.date):
        for time in times:
            reference.load(time)
        settings({RUN_TIME_SETTING: str(day)})
        statuses[day] = {
            row.emplid: row[1]
            for row in person_status(
                spark, reference.save(tmp_path / str(day))
            ).collect()
        }
    expected, next_day = [], dict(itertools.pairwise(statuses))
    for emplid in set().union(*statuses.values()):
        for status, days in itertools.groupby(
            statuses, key=lambda day: statuses[day].get(emplid)
        ):
            days = list(days)
            expected += [
                (emplid, days[0], next_day.get(days[-1]), status, len(days))
            ] * bool(status)
    assert any(interval[2] for interval in expected)

    data = Dataset(spark, awkward_dir)
    listings = data.table("folder_listings")
    args = (data.archive().fetch, data.table("directory_accounts"))
    history.backfill(
        warehouse.take_over(data),
        listings.filter(f"date(listed_at) < '{max(statuses)}'"),
        *args,
    )
    assert_same_rows(history.backfill(warehouse, listings, *args), expected)
    mtimes_before = get_file_mtimes(warehouse.root.uri)
    history.backfill(warehouse, listings, *args)
    assert get_file_mtimes(warehouse.root.uri) == mtimes_before


def test_large_history_of_mostly_open_intervals_is_shuffled_once_per_day(
    spark, warehouse, settings, shuffles
):
    settings({BUCKET_BYTES_SETTING: "1000"})
    history_table = history.status_history(warehouse)
    days = [dt.date(2024, 6, day) for day in (1, 2, 3)]
    for expired_count, day in enumerate(days):
        shuffles.clear()
        status = f"if(id < {expired_count}, 'Needs Review', 'Active') AS overall_status"
        history.extend_history(
            history_table,
            spark.range(3000).selectExpr("int(id) AS emplid", status),
            day,
        )
        assert sum("valid_from" in columns for columns in shuffles) == (day != days[0])

    expected = [(emplid, days[0], None, "Active", 3) for emplid in range(2, 3000)]
    expected += [
        (0, days[0], days[1], "Active", 1),
        (0, days[1], None, "Needs Review", 2),
    ]
    expected += [
        (1, days[0], days[2], "Active", 2),
        (1, days[2], None, "Needs Review", 1),
    ]
    assert_same_rows(history_table.read(), expected)
