"""Small query tests with manually computed expected rows, covering date boundaries and tie-breaking."""

from __future__ import annotations

import datetime as dt

import pytest

from musterbook.catalog import discover_queries
from tests import awkward
from tests.support import assert_same_rows, get_plan_input_columns


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, awkward.write_tables(tmp_path, tables)
    )


def june_timestamp(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 6, day, hour)


def on(month: int, day: int) -> dt.date:
    return dt.date(2024, month, day)


def contract(emplid: int, begin_date: dt.date | None, expire_date: dt.date) -> dict:
    return {
        "id": str(emplid),
        "contract_status": "A",
        "begin_date": str(begin_date),
        "expire_date": str(expire_date),
    }


def account(
    name: str,
    emplid: int,
    modified_at: dt.datetime | None = None,
    flag: str = "Enabled",
    **overrides,
) -> dict:
    row = {
        "samaccountname": name,
        "employeeid": f"{emplid}.0",
        "accountlastmodified": modified_at,
        "accountdisabled": flag,
    }
    return row | overrides


def update(update_id: int, *args, **kwargs) -> dict:
    return {
        "update_id": update_id,
        "is_deleted": False,
        "ingest_date": june_timestamp(29),
    } | account(*args, **kwargs)


def review(
    review_id: int, emplid: int, decided_at: dt.datetime, decision: str | None
) -> dict:
    return {
        "review_id": review_id,
        "employee_id": str(emplid),
        "decided_at": decided_at,
        "decision": decision,
    }


def test_unfinished_revocations_use_latest_closed_review_and_merged_directory(run):
    decisions = [review(n, n, june_timestamp(20), "revoke") for n in (1, 2, 3, 4)]
    decisions += [
        review(5, 2, june_timestamp(25), None),
        review(6, 3, june_timestamp(20), "keep"),
    ]
    accounts = [
        account(f"a{n}", n, june_timestamp(1), lastlogon=june_timestamp(20))
        for n in (1, 2, 3, 4)
    ]
    updates = [
        update(1, "a2", 2, june_timestamp(21), lastlogon=june_timestamp(21)),
        update(2, "a4", 4, june_timestamp(21), "Disabled"),
    ]
    result_df = run(
        "unfinished_revocations",
        review_decisions=decisions,
        directory_accounts=accounts,
        directory_updates=updates,
    )
    assert_same_rows(
        result_df,
        [
            (1, 1, june_timestamp(20), 1, june_timestamp(20), 0),
            (2, 2, june_timestamp(20), 1, june_timestamp(21), 1),
        ],
    )


def test_forecast_treats_contract_as_active_through_expiry_date(run):
    roster = [
        contract(1, None, on(6, 22)),
        contract(1, None, on(9, 7)),
        contract(2, None, on(6, 21)),
    ]
    expected = [
        (on(6, 15), "Inactive", 3, 2),
        (on(6, 22), "Inactive", 2, 1),
        (on(6, 22), "Needs Review", 1, 1),
    ]
    for day in (on(6, 29) + dt.timedelta(weeks=week) for week in range(11)):
        expected += [(day, "Inactive", 1, 1), (day, "Needs Review", 2, 2)]
    assert_same_rows(run("status_forecast", contract_roster=roster), expected)


def test_forecast_counts_distinct_employees_without_materializing_employee_week_rows(
    run,
):
    roster = [
        contract(1, None, on(6, 22)),
        contract(1, None, on(7, 6)),
        contract(2, None, on(6, 15)),
    ]
    roster += [
        contract(2, None, on(6, 14)),
        contract(3, None, on(6, 14)) | {"id": "TBD"},
    ]
    accounts = [
        account(f"a{n}", n, flag="Disabled", description=text)
        for n, text in ((1, "LWOP"), (2, "left"))
    ]
    forecast_df = run(
        "status_forecast", contract_roster=roster, directory_accounts=accounts
    )
    emplid_inputs = [
        columns
        for columns in get_plan_input_columns(
            forecast_df, r"\w*Aggregate|Sort|Exchange"
        )
        if "emplid" in columns
    ]
    assert emplid_inputs and not any(
        columns & {"week", "report_day"} for columns in emplid_inputs
    )

    future_rows = [
        (on(6, 15) + dt.timedelta(weeks=week), "Needs Review", 5, 2)
        for week in range(1, 13)
    ]
    assert_same_rows(
        forecast_df,
        [
            (on(6, 15), "Inactive Account", 1, 1),
            (on(6, 15), "Needs Review", 4, 2),
            *future_rows,
        ],
    )


def test_offboarding_lag_is_clamped_to_zero_and_excludes_report_day(run):
    roster = [contract(n, None, on(5, 31)) for n in (1, 2, 3, 4)]
    roster += [
        contract(5, None, on(6, 14)),
        contract(6, None, on(6, 15)),
        contract(7, None, on(4, 1)),
    ]
    accounts = [
        account("a", 1, june_timestamp(3, 23), "Disabled"),
        account("b", 2, dt.datetime(2024, 5, 1), "Disabled"),
    ]
    accounts += [
        account("c", 3, None, "Disabled"),
        account("d", 4),
        account("e", 5),
        account("f", 6),
    ]
    result_df = run(
        "offboarding_lag", contract_roster=roster, directory_accounts=accounts
    )
    assert_same_rows(
        result_df, [(on(5, 1), 4, 1, 1.5, 3), (on(6, 1), 1, 1, None, None)]
    )


def test_logons_outside_contract_treats_period_bounds_as_inclusive(run):
    roster = [contract(1, on(6, 2), on(6, 10)), contract(1, on(6, 20), on(6, 25))]
    logons = [
        june_timestamp(1, 23),
        june_timestamp(2),
        june_timestamp(10, 23),
        june_timestamp(11),
        june_timestamp(11),
        june_timestamp(20),
        june_timestamp(26),
    ]
    updates = [
        update(n, "a", 1, june_timestamp(28), lastlogon=logon)
        for n, logon in enumerate(logons)
    ]
    updates.append(update(9, "b", 2, june_timestamp(28), lastlogon=june_timestamp(11)))
    expected = [
        (june_timestamp(1, 23), None, on(6, 2)),
        (june_timestamp(11), on(6, 10), on(6, 20)),
        (june_timestamp(26), on(6, 25), None),
    ]
    result_df = run(
        "logons_outside_contract", contract_roster=roster, directory_updates=updates
    )
    assert_same_rows(result_df, [(1, "a", *row) for row in expected])


def test_contracts_overlap_on_shared_day_but_not_when_adjacent(run):
    terms = [
        (1, on(1, 1), on(1, 31)),
        (1, on(1, 31), on(2, 28)),
        (1, on(2, 29), on(3, 31)),
    ]
    terms += [(2, on(1, 1), on(1, 31))] * 2
    result_df = run(
        "overlapping_contracts", contract_roster=[contract(*term) for term in terms]
    )
    assert_same_rows(
        result_df, [(*terms[0], 1, 1), (*terms[1], 1, 1), (*terms[3], 2, 0)]
    )


def test_flags_row_counts_strictly_below_half_or_above_twice_the_median(run):
    counts_by_folder = {
        "/a": [100, 1, 100, 200, 50, 49, 101],
        "/b": [10, 10, 15, 15, 26],
    }
    base_entry = {
        "file_name": "f",
        "table_name": "t",
        "status": "success",
        "ingested_at": june_timestamp(1),
    }
    ledger = [
        base_entry
        | {"run_id": str(run_no), "source_folder": folder, "row_count": row_count}
        for folder, counts in counts_by_folder.items()
        for run_no, row_count in enumerate(counts)
    ]
    result_df = run("row_count_swings", ingest_ledger=ledger).drop(
        "file_name", "table_name"
    )
    expected = [
        ("5", "/a", 49, 100.0, "drop"),
        ("6", "/a", 101, 50.0, "jump"),
        ("4", "/b", 26, 12.5, "jump"),
    ]
    assert_same_rows(result_df, expected)


def test_missing_file_detection_is_case_sensitive_and_reports_each_removal(run):
    title_case = "Contract Roster.csv"
    upper_case = "CONTRACT ROSTER.csv"
    entries = [
        (1, title_case),
        (1, "notes.txt"),
        (2, upper_case),
        (3, title_case),
        (3, upper_case),
        (4, "other.txt"),
    ]
    listings = [
        {"source_folder": "/", "file_name": name, "listed_at": june_timestamp(day)}
        for day, name in entries
    ]
    result_df = run("vanished_files", folder_listings=listings).drop(
        "source_folder", "table_name"
    )
    assert_same_rows(
        result_df,
        [
            (title_case, june_timestamp(1), june_timestamp(2), 1),
            (title_case, june_timestamp(3), june_timestamp(4), 0),
            (upper_case, june_timestamp(3), june_timestamp(4), 0),
        ],
    )


def test_account_history_does_not_version_logons_and_breaks_ties_by_update_id(run):
    updates = [
        update(9, "a", 1, june_timestamp(16)),
        update(3, "a", 1, june_timestamp(17), lastlogon=june_timestamp(17)),
    ] * 2
    updates += [
        update(5, "a", 1, june_timestamp(18)),
        update(4, "a", 1, june_timestamp(18), "Disabled"),
    ]
    expected = [
        (1, "Enabled", june_timestamp(16), june_timestamp(18), 2),
        (2, "Disabled", june_timestamp(18), june_timestamp(18), 1),
    ]
    expected += [(3, "Enabled", june_timestamp(18), None, 1)]
    result_df = run("account_history", directory_updates=updates)
    assert_same_rows(
        result_df.select(
            "version_no", "accountdisabled", "valid_from", "valid_to", "updates"
        ),
        expected,
    )


def test_access_as_of_applies_updates_and_later_snapshot_rows(run):
    accounts = [
        account("idle", 1),
        account("off", 2, june_timestamp(1)),
        account("mixed", 3),
        account("mixed", 4, june_timestamp(22, 12)),
    ]
    updates = [
        update(1, "off", 2, june_timestamp(22), "Disabled"),
        update(2, "off", 2, june_timestamp(23)),
    ]
    updates += [
        update(3, "blink", 5, june_timestamp(22, 3)),
        update(4, "blink", 5, june_timestamp(22, 3), is_deleted=True),
    ]
    updates += [
        update(5, "mixed", 6, june_timestamp(22, 6)),
        update(6, "mixed", 7, june_timestamp(22, 12)),
    ]
    assert_same_rows(
        run("access_as_of", directory_accounts=accounts, directory_updates=updates),
        [
            ("idle", 1, june_timestamp(22), june_timestamp(23), 24 * 3600),
            ("mixed", 3, june_timestamp(22), june_timestamp(23), 18 * 3600),
            ("mixed", 6, june_timestamp(22, 6), june_timestamp(22, 12), 6 * 3600),
            ("mixed", 4, june_timestamp(22, 12), june_timestamp(23), 12 * 3600),
        ],
    )
