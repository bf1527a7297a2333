"""Test table cleansing, type inference and unions."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from musterbook.operators import cleanse
from musterbook.operators.inference import infer_types
from musterbook.plans.ingest.adoption import import_table, normalize_table
from musterbook.plans.ingest.planning import match_files
from musterbook.plans.ingest.silver import (
    consolidate_badges,
    promote_contracts,
    write_badges,
    write_contracts,
)
from musterbook.plans.quality.queries import typed_roster
from musterbook.sources.dataset import Dataset
from musterbook.sources.external import read_csv_table, scan_existing
from tests import awkward, brute_force
from tests.support import assert_same_rows, collect_rows

TIMESTAMP = dt.datetime(2024, 6, 15, 12)


def test_trim_strips_only_leading_and_trailing_spaces(spark):
    df = spark.createDataFrame(
        [(" A ", 1), ("   ", 2), ("\ta  b\xa0", 3)], "`a.b``c` string, n int"
    )
    assert collect_rows(cleanse.trim_strings(df)) == [
        ("A", 1),
        ("", 2),
        ("\ta  b\xa0", 3),
    ]


def test_drop_blank_rows_drops_nan_but_keeps_empty_strings(spark):
    df = spark.createDataFrame(
        [(None, float("nan"), "x"), ("", None, "x")],
        "`a.b` string, n double, tag string",
    )
    assert collect_rows(cleanse.drop_blank_rows(df, ignore=["tag"])) == [
        ("", None, "x")
    ]


def test_select_available_skips_missing_columns(spark):
    df = spark.createDataFrame([], "a int, b int, extra int")
    assert cleanse.select_available(df, ["b", "gone", "a"]).columns == ["b", "a"]
    assert cleanse.select_available(df, []).columns == df.columns


def test_union_aligns_by_name_and_casts_conflicting_types_to_string(spark):
    numeric_df = spark.createDataFrame(
        [(12345678.0, 1), (float("nan"), 2), (float("inf"), 3)], "id double, n int"
    )
    string_df = spark.createDataFrame(
        [("x", 4, "TBD")], "extra string, n int, id string"
    )
    assert collect_rows(cleanse.union_sources([numeric_df, string_df])) == [
        ("12345678", 1, None),
        (None, 2, None),
        ("Infinity", 3, None),
        ("TBD", 4, "x"),
    ]


@pytest.mark.parametrize("headers", [["a b", "a,b"], ["A b", "a_b"], ["()"]])
def test_sanitize_columns_rejects_duplicate_or_empty_names(spark, headers):
    with pytest.raises(cleanse.SchemaError):
        cleanse.sanitize_columns(spark.createDataFrame([[1] * len(headers)], headers))


def test_match_files_keeps_all_files_when_filter_is_empty(spark):
    files_df = spark.createDataFrame(
        [("My ROSTER.csv",), ("notes",)], "file_name string"
    )
    assert collect_rows(match_files(files_df, ["roster"])) == [("My ROSTER.csv",)]
    assert match_files(files_df, []).count() == 2


def test_infers_types_from_all_values(spark):
    rows = [
        ("1", "1", "true", "12D", "007", None),
        (None, " 2.5 ", "FALSE", "1", "010", None),
    ]
    df = spark.createDataFrame(
        rows, "a string, b string, c string, d string, code string, void string"
    )
    typed_df = infer_types(df, keep_text=["code"])
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
        "string",
    ]
    assert collect_rows(typed_df) == [
        (1, 1.0, True, "12D", "007", None),
        (None, 2.5, False, "1", "010", None),
    ]


def test_typed_roster_preserves_rows_and_codes(spark, sample_dir):
    source_rows = brute_force.read(sample_dir, "contract_roster")
    expected = [
        (row["dept_code"], row["weekly_hours"] and float(row["weekly_hours"]))
        for row in source_rows
    ]
    assert_same_rows(
        typed_roster(spark, sample_dir).select("dept_code", "weekly_hours"), expected
    )


def test_typed_roster_preserves_new_code_columns_and_drops_empty_and_unnamed_columns(
    spark, tmp_path
):
    headers = ["ID", "Zip Code", "Floor", "Rate", "Remote", "Gone", "Unnamed: 6"]
    rows = [
        ("1", "00501", "0", "0.5", "true", "N/A", "x"),
        ("2", "10001", "12", "3", "FALSE", "", "y"),
    ]
    spark.createDataFrame(rows, headers).write.parquet(
        str(tmp_path / "contract_roster.parquet")
    )
    typed_df = typed_roster(spark, str(tmp_path))
    assert (
        typed_df.schema.simpleString()
        == "struct<id:string,zip_code:string,floor:bigint,rate:double,remote:boolean>"
    )
    assert_same_rows(
        typed_df, [("1", "00501", 0, 0.5, True), ("2", "10001", 12, 3.0, False)]
    )


def test_bulk_csv_cleansing_matches_export_cleansing(spark, tmp_path, warehouse):
    content = 'Account #,k,,k,Unnamed Party,Gone,a.b\n"x, ""y""\nz",nan,1,Nan,2,N/A, 3\\\n1,2\n'.encode(
        "utf-8-sig"
    )
    (tmp_path / "bulk.csv").write_bytes(content)
    assert (
        import_table(
            warehouse,
            "contract_roster",
            read_csv_table(spark, str(tmp_path / "bulk.csv")),
            "/old",
        )
        == 2
    )
    bronze_rows = [
        row.asDict() for row in warehouse.bronze("contract_roster").read().collect()
    ]
    assert (
        bronze_rows
        == brute_force.Export(0, "/old", "bulk.csv", TIMESTAMP, content).rows()
    )


def test_normalizes_legacy_column_names(spark):
    legacy_df = spark.createDataFrame(
        [(1, "a", dt.date(2024, 1, 1))],
        "ID bigint, `Account_#` string, Begin_Date date",
    )
    assert normalize_table(legacy_df).columns == ["id", "account_no", "begin_date"]


def test_promote_contracts_is_idempotent(spark, awkward_dir):
    promoted_df = promote_contracts(
        Dataset(spark, awkward_dir).table("contract_roster"), TIMESTAMP
    )
    assert_same_rows(promote_contracts(promoted_df, TIMESTAMP), promoted_df)


def test_consolidate_badges_ignores_table_and_column_order(spark, awkward_dir):
    badge_tables = Dataset(spark, awkward_dir).badge_tables()
    reversed_tables = {
        name: df.select(df.columns[::-1]) for name, df in reversed(badge_tables.items())
    }
    expected_df = consolidate_badges(badge_tables, TIMESTAMP)
    assert_same_rows(
        consolidate_badges(reversed_tables, TIMESTAMP).select(expected_df.columns),
        expected_df,
    )


def test_skips_and_reports_missing_and_unreadable_badge_tables(
    spark, tmp_path, warehouse, caplog
):
    spark.createDataFrame([("1",), (None,)], "employee_id string").write.parquet(
        str(tmp_path / "badges_east.parquet")
    )
    (tmp_path / "badges_west.parquet").write_text("deliberately not Parquet")
    result = write_badges(
        warehouse, Dataset(spark, str(tmp_path)).badge_tables(), TIMESTAMP
    )
    assert (result.rows, result.member_rows) == (1, {"badges_east": 2})
    assert result.skipped == ("badges_north", "badges_south", "badges_west")
    assert "skipping table badges_west" in caplog.text

    assert write_badges(warehouse, {}, TIMESTAMP).rows is None
    assert collect_rows(warehouse.badges.read()) == [("1", "EAST", TIMESTAMP)]


def test_skips_only_corrupt_badge_tables(spark, tmp_path, warehouse):
    tables = {
        f"badges_{area}": [{"upn": area}] for area in ("north", "south", "east", "west")
    }
    dataset = Dataset(spark, awkward.write_tables(tmp_path, tables))
    east_path = tmp_path / "badges_east.parquet"
    # Deliberately corrupt the first data page here, and an entire part file below.
    east_path.write_bytes(b"PAR1" + b"\xff" * 40 + east_path.read_bytes()[44:])
    result = write_badges(warehouse, dataset.badge_tables(), TIMESTAMP)
    assert (result.rows, result.skipped) == (3, ("badges_east",))

    (part_file,) = (
        warehouse.take_over(dataset).bronze("badges_west").read().inputFiles()
    )
    Path(part_file.removeprefix("file://")).write_text("garbage" * 500)
    assert write_badges(warehouse, warehouse.bronze_tables(), TIMESTAMP).skipped == (
        "badges_east",
        "badges_west",
    )
    assert_same_rows(warehouse.badges.read().select("upn"), [("north",), ("south",)])


def test_scan_existing_supports_catalog_tables(spark):
    spark.range(3).createOrReplaceTempView("present")
    assert list(scan_existing(spark, ["absent", "present"], spark.table)) == ["present"]


def test_silver_schema_retains_column_dropped_from_roster(spark, warehouse):
    write_contracts(
        warehouse,
        {
            "contract_roster": spark.createDataFrame(
                [("1", "x")], "id string, justify string"
            )
        },
        TIMESTAMP,
    )
    updated_df = spark.createDataFrame(
        [("2", "A", "x")], "id string, contract_status string, unwanted string"
    )
    assert (
        write_contracts(warehouse, {"contract_roster": updated_df}, TIMESTAMP).rows == 1
    )
    assert warehouse.contracts.read().first().asDict() == {
        "id": "2",
        "justify": None,
        "ingest_date": TIMESTAMP,
        "contract_status": "A",
    }
