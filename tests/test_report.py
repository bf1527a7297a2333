"""Tests for the status report's business rules and physical query plans."""

from __future__ import annotations

import csv
import datetime as dt
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from musterbook.catalog import discover_queries
from musterbook.functions.rules import NOTE_RULES
from musterbook.operators.cleanse import SchemaError
from musterbook.plans.quality.queries import trim_impact
from musterbook.plans.report import queries, worklists
from musterbook.plans.report.inputs import load_sources
from musterbook.plans.report.master import REPORT_COLUMNS, master_status
from musterbook.plans.report.standardize import standardize_directory
from musterbook.sources.dataset import Dataset
from tests import awkward
from tests.support import assert_same_rows, collect_rows

REPORT_DATE = dt.date(2024, 6, 15)
ACTIVE_CONTRACT = ("A", "2025-01-01")
ENABLED_ACCOUNT = ("Enabled", "staff")
DISABLED_ACCOUNT = ("Disabled", "left")

# Each case is (contracts, badge codes, accounts, expected status, expected note). Expectations were derived by hand.
CASES = [
    ([ACTIVE_CONTRACT], ["ACTIVE"], [ENABLED_ACCOUNT], "Active", ""),
    ([("A", "2024-06-15")], ["CARD DELIVERED"], [("Enabled", None)], "Active", ""),
    (
        [("A", "2024-06-14")],
        ["ACTIVE"],
        [ENABLED_ACCOUNT],
        "Needs Review",
        "PoP expired - contract inactive",
    ),
    (
        [("I", "2025-01-01")],
        ["TERMINATED"],
        [DISABLED_ACCOUNT],
        "Needs Review",
        "PoP expired - contract inactive",
    ),
    ([("A", None)], [], [], "Needs Review", "No USAccess or AD record found"),
    ([ACTIVE_CONTRACT], ["TERMINATED"], [DISABLED_ACCOUNT], "Likely Inactive", ""),
    (
        [ACTIVE_CONTRACT],
        ["SUSPENDED"],
        [ENABLED_ACCOUNT],
        "Needs Review",
        "PIV suspended, AD active",
    ),
    (
        [ACTIVE_CONTRACT],
        [],
        [ENABLED_ACCOUNT],
        "Needs Review",
        "Active in AD, no PIV record",
    ),
    ([ACTIVE_CONTRACT], [], [], "Inactive", "No USAccess or AD record found"),
    ([ACTIVE_CONTRACT], ["ACTIVE"], [DISABLED_ACCOUNT], "Inactive Account", ""),
    ([ACTIVE_CONTRACT], ["ACTIVE"], [("Disabled", None)], "Needs Review", ""),
    (
        [ACTIVE_CONTRACT],
        ["ACTIVE"],
        [("Disabled", "LWOP, coming back")],
        "Needs Review",
        "LWOP noted in AD description",
    ),
    (
        [ACTIVE_CONTRACT],
        ["ACTIVE"],
        [("Disabled", "coming back in May")],
        "Needs Review",
        "Coming back noted in AD description",
    ),
    ([ACTIVE_CONTRACT], ["ACTIVE"], [("Disabled", "lwop")], "Inactive Account", ""),
    (
        [ACTIVE_CONTRACT],
        [None],
        [(None, None)],
        "Active",
        "Unusual PIV issuance status",
    ),
    ([ACTIVE_CONTRACT], ["ACTIVE"], [], "Needs Review", ""),
    (
        [ACTIVE_CONTRACT, ACTIVE_CONTRACT],
        ["ACTIVE", "ACTIVE"],
        [ENABLED_ACCOUNT],
        "Active",
        "Duplicate emplid in EmpowHR (2 records)",
    ),
    (
        [("I", "2025-01-01")],
        [],
        [ENABLED_ACCOUNT],
        "Needs Review",
        "Active in AD, no PIV record",
    ),
    ([], ["ACTIVE"], [ENABLED_ACCOUNT], None, None),
]


def report(spark, contracts, badges, accounts, as_of: dt.date = REPORT_DATE):
    return master_status(
        spark.createDataFrame(
            contracts, "id string, contract_status string, expire_date string"
        ),
        spark.createDataFrame(
            badges, "employee_id string, current_issuance_status string"
        ),
        spark.createDataFrame(
            accounts, "employeeid string, accountdisabled string, description string"
        ),
        as_of,
    )


def get_explain_output(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_assigns_expected_status_and_note(spark):
    contracts = []
    badges = []
    accounts = []
    expected = []
    for emplid, (case_contracts, badge_codes, case_accounts, status, note) in enumerate(
        CASES, start=1
    ):
        contracts += [(str(emplid), *contract) for contract in case_contracts]
        badges += [(str(emplid), code) for code in badge_codes]
        accounts += [(f"{emplid}.0", *account) for account in case_accounts]
        expected += (
            [(emplid, status, note, int(not badge_codes), int(not case_accounts))]
            * len(case_contracts)
            * max(len(badge_codes), 1)
        )
    result = report(spark, contracts, badges, accounts)
    assert tuple(result.columns) == REPORT_COLUMNS
    assert_same_rows(
        result.select(
            "emplid", "overall_status", "review_notes", "missing_usaccess", "missing_ad"
        ),
        expected,
    )


def test_contracts_without_an_id_are_duplicates_but_match_nothing(spark):
    result = report(
        spark,
        [(None, *ACTIVE_CONTRACT), ("TBD", *ACTIVE_CONTRACT)],
        [(None, "ACTIVE")],
        [("TBD", *ENABLED_ACCOUNT)],
    )
    assert (
        collect_rows(
            result.select("emplid", "overall_status", "empowhr_duplicate_count")
        )
        == [(None, "Inactive", 2)] * 2
    )


@pytest.mark.parametrize("spelling, missing", [("0.0", 1), ("0", 0)])
def test_only_exact_placeholder_id_excludes_an_account(spark, spelling, missing):
    assert (
        report(spark, [("0", *ACTIVE_CONTRACT)], [], [(spelling, *ENABLED_ACCOUNT)])
        .first()
        .missing_ad
        == missing
    )


def test_report_date_is_configurable(spark):
    assert (
        report(spark, [("1", *ACTIVE_CONTRACT)], [], [], dt.date(2025, 1, 2))
        .first()
        .empowhr_status
        == "Inactive"
    )


def test_accepts_typed_columns_with_mixed_case_names(spark):
    result = master_status(
        spark.createDataFrame(
            [(12345678, "A", REPORT_DATE)],
            "ID bigint, Contract_Status string, Expire_Date date",
        ),
        spark.createDataFrame(
            [(12345678.0, "ACTIVE")],
            "Employee_ID double, Current_Issuance_Status string",
        ),
        spark.createDataFrame(
            [(12345678.0, *ENABLED_ACCOUNT)],
            "employeeid double, accountdisabled string, description string",
        ),
        REPORT_DATE,
    )
    assert collect_rows(result.select("emplid", "overall_status")) == [
        (12345678, "Active")
    ]


def test_directory_timestamps_are_normalized_to_utc_or_null(spark):
    noon = dt.datetime(2024, 6, 1, 12)
    rows = [
        (
            "1",
            None,
            None,
            "never",
            noon.replace(tzinfo=dt.timezone.utc),
            "2024-06-01 12:00",
        )
    ]
    time_fields = "lastlogon string, accountlastmodified timestamp, ingest_date string"
    directory = spark.createDataFrame(
        rows,
        f"employeeid string, accountdisabled string, description string, {time_fields}",
    )
    accounts = standardize_directory(directory).select(
        "ad_last_logon", "ad_last_modified", "ad_ingest_date"
    )
    assert collect_rows(accounts) == [(None, noon, noon)]


def test_schema_error_names_missing_required_column(spark):
    df = spark.createDataFrame([], "id string, expire_date string")
    with pytest.raises(SchemaError, match="contracts lacks .* contract_status"):
        master_status(df, df, df, REPORT_DATE)


def test_every_note_rule_except_the_third_can_match(spark, sample_dir):
    matched = {
        row.rule_no
        for row in queries.review_findings(spark, sample_dir)
        .select("rule_no")
        .distinct()
        .collect()
    }
    assert matched == set(range(1, len(NOTE_RULES) + 1)) - {3}


def test_trimming_a_padded_code_changes_the_status(spark, tmp_path):
    roster = [
        {"id": "1", "contract_status": "A ", "expire_date": "2025-01-01"},
        {"id": " 2 ", "contract_status": "A", "expire_date": "2025-01-01"},
    ]
    data_dir = awkward.write_tables(tmp_path, {"contract_roster": roster})
    assert collect_rows(trim_impact(spark, data_dir)) == [
        (1, "Needs Review", "Inactive")
    ]


def test_worklists_are_sorted_and_overwrite_previous_output(
    spark, sample_dir, warehouse, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    queue = worklists.build_review_queue(load_sources(Dataset(spark, sample_dir)))
    output_dir = Path(worklists.publish_worklists(queue, warehouse.root).uri)
    for area, row_count in collect_rows(queue.groupBy("area").count()):
        part_files = sorted(output_dir.glob(f"area={area}/*.csv"))
        rows = [
            row
            for path in part_files
            for row in csv.DictReader(path.read_text("utf-8").splitlines())
        ]
        assert [int(row["queue_no"]) for row in rows] == list(range(1, row_count + 1))

    output_dir = Path(
        worklists.publish_worklists(
            queue.filter(F.col("area") == "EAST"), warehouse.root
        ).uri
    )
    assert [path.name for path in output_dir.glob("area=*")] == ["area=EAST"]
    assert list(Path(warehouse.root.uri).rglob("area=*")) == [output_dir / "area=EAST"]


def test_report_shuffles_each_source_and_key_counts_once(spark, capsys, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    plan = get_explain_output(
        report(
            spark,
            [("1", *ACTIVE_CONTRACT)],
            [("1", "ACTIVE")],
            [("1", *ENABLED_ACCOUNT)],
        ),
        capsys,
    )
    shuffles = re.findall(r"(?<!Reused)Exchange hashpartitioning\((.*?)\)", plan)
    assert (
        len(shuffles),
        sum("_slice" in keys for keys in shuffles),
        plan.count("SortMergeJoin"),
    ) == (4, 3, 2)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "name",
    [
        "person_status",
        "join_fanout",
        "orphan_access",
        "expired_with_access",
        "expiring_contracts",
    ],
)
def test_person_queries_shuffle_once_and_never_join(spark, sample_dir, capsys, name):
    plan = get_explain_output(discover_queries()[name](spark, sample_dir), capsys)
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_person_queries_prune_unused_columns(spark, sample_dir, capsys):
    scans = re.findall(
        "ReadSchema: struct<(.*)>",
        get_explain_output(queries.person_status(spark, sample_dir), capsys),
    )
    assert scans[:2] == [
        "id:string,contract_status:string,expire_date:string",
        "employee_id:string,current_issuance_status:string",
    ]


def test_audit_sample_applies_group_limit_before_shuffle(spark, sample_dir, capsys):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_explain_output(queries.audit_sample(spark, sample_dir), capsys),
    )
