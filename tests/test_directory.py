"""Tests for directory upserts, incremental report refreshes and matching accounts to employees."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from musterbook.plans.directory.changes import directory_upsert
from musterbook.plans.directory.refresh import refresh_report
from musterbook.plans.identity.queries import fuzzy_name_matches
from musterbook.plans.ingest.silver import write_silver
from musterbook.plans.report.master import publish_report
from musterbook.sources.dataset import Dataset
from musterbook.storage import Location
from tests import awkward
from tests.brute_force import edit_distance
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_file_mtimes,
    query_sql_result,
)

LATER_DATE = dt.date(2024, 6, 29)


@pytest.fixture
def data(spark, awkward_dir, warehouse) -> Dataset:
    data = Dataset(spark, awkward_dir)
    warehouse.accounts.materialize(data.table("directory_accounts"))
    return data


@pytest.fixture
def accounts_commit_stops_once(monkeypatch):
    create_text = Location.create_text
    pending_errors = [InterruptedError]

    def failing_create_text(location: Location, text: str) -> None:
        if "directory_accounts" in location.uri and pending_errors:
            raise pending_errors.pop()
        create_text(location, text)

    monkeypatch.setattr(Location, "create_text", failing_create_text)


def test_upsert_is_retryable_and_idempotent(
    data, warehouse, accounts_commit_stops_once
):
    updates_df = data.table("directory_updates")
    with pytest.raises(InterruptedError):
        directory_upsert(warehouse.accounts, updates_df)
    assert_same_rows(warehouse.accounts.read(), data.table("directory_accounts"))

    assert directory_upsert(warehouse.accounts, updates_df) > 0
    mtimes_before = get_file_mtimes(warehouse.root.uri)
    assert directory_upsert(warehouse.accounts, updates_df) == 0
    assert get_file_mtimes(warehouse.root.uri) == mtimes_before
    assert_matches_sql(warehouse.accounts.read(), "directory_upsert", data.folder)


def test_refresh_is_retryable_and_rewrites_only_affected_employees(
    data, warehouse, accounts_commit_stops_once
):
    write_silver(warehouse, data.bronze_tables(), data.run_time)
    report_df = publish_report(warehouse, warehouse.accounts.read(), data.report_day)
    employee_count = report_df.agg(F.count_distinct("emplid")).first()[0]
    updates_df = data.table("directory_updates")
    with pytest.raises(InterruptedError):
        refresh_report(warehouse, updates_df, LATER_DATE)

    assert 0 < refresh_report(warehouse, updates_df, LATER_DATE) < employee_count
    mtimes_before = get_file_mtimes(warehouse.root.uri)
    assert refresh_report(warehouse, updates_df, LATER_DATE) == 0
    assert get_file_mtimes(warehouse.root.uri) == mtimes_before
    assert_matches_sql(
        warehouse.report.read(), "incremental_master_status", data.folder
    )


def test_large_refresh_does_not_shuffle_existing_report(
    spark, warehouse, settings, shuffles, tmp_path
):
    modified_at = dt.datetime(2024, 6, 20)
    roster = [
        {"id": str(n), "contract_status": "A", "expire_date": f"2024-{6 + n % 2}-20"}
        for n in range(8000)
    ]
    accounts = [{"samaccountname": f"a{n}", "employeeid": str(n)} for n in range(8000)]
    changed_fields = {
        "accountdisabled": "Disabled",
        "accountlastmodified": modified_at,
        "ingest_date": modified_at,
    }
    updates = [
        accounts[n] | changed_fields | {"update_id": n, "is_deleted": n % 5 == 0}
        for n in range(0, 8000, 3)
    ]
    tables = {
        "contract_roster": roster,
        "directory_accounts": accounts,
        "directory_updates": updates,
    }
    data = Dataset(spark, awkward.write_tables(tmp_path, tables))
    write_silver(warehouse, data.bronze_tables(), data.run_time)
    warehouse.accounts.materialize(data.table("directory_accounts"))
    publish_report(warehouse, warehouse.accounts.read(), data.report_day)

    settings({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    assert (
        refresh_report(warehouse, data.table("directory_updates"), LATER_DATE) == 5333
    )
    assert shuffles and not any("review_notes" in columns for columns in shuffles)
    assert_matches_sql(
        warehouse.report.read(), "incremental_master_status", data.folder
    )


def test_fuzzy_name_matches_equal_brute_force(spark, data_dir):
    holders = query_sql_result(
        "standardize_badges",
        data_dir,
        "SELECT DISTINCT last_name || ', ' || first_name, emplid FROM result",
    )
    holders = [
        (name.lower(), set(name.lower()), emplid)
        for name, emplid in holders
        if None not in (name, emplid)
    ]
    unlinked_names = {
        name.strip(" ").lower()
        for (name,) in query_sql_result(
            "unlinked_accounts", data_dir, "SELECT displayname FROM result"
        )
        if name
    }
    expected = []
    for name in unlinked_names - {""}:
        # Each edit adds at most one character and removes at most one, so two edits change the set by at most four.
        candidates = (
            holder
            for holder in holders
            if len(holder[1].symmetric_difference(name)) <= 4
        )
        distances = {
            (edit_distance(name, holder_name), emplid)
            for holder_name, _, emplid in candidates
        }
        min_distance, best_emplid = min(distances, default=(3, None))
        if min_distance <= 2:
            expected.append(
                (
                    name,
                    min_distance,
                    sum(distance == min_distance for distance, _ in distances),
                    best_emplid,
                )
            )
    assert {row[1] for row in expected} == {0, 1, 2}
    assert_same_rows(fuzzy_name_matches(spark, data_dir), expected)
