"""Tests for parsing, profiling and validating export files."""

from __future__ import annotations

import dataclasses
import datetime as dt
import io
import itertools
import random
import re

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from musterbook.operators.skew import ROWS_PER_SLICE_SETTING
from musterbook.plans.exports import layout, queries, screening
from musterbook.plans.ingest.bronze import load_bronze
from musterbook.sources import decoders, schemas
from musterbook.sources.archive import Archive
from musterbook.sources.dataset import Dataset
from musterbook.sources.exports import read_records, scan_csv
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, workbook, workbook_from_xml


def files(spark, *contents: bytes, name: str = "a.csv"):
    rows = [(file_id, name, content, None) for file_id, content in enumerate(contents)]
    return spark.createDataFrame(
        rows, "file_id bigint, file_name string, file_bytes binary, first_row int"
    )


def sheet_rows(content: bytes) -> list:
    return list(decoders.read_workbook_records(io.BytesIO(content)))


@pytest.mark.parametrize(
    "scan, workbooks", [(queries.scan_csv, False), (queries.scan_workbooks, True)]
)
def test_scans_match_brute_force(spark, data_dir, scan, workbooks):
    exports = [
        file
        for file in brute_force.exports(data_dir).values()
        if file.is_workbook == workbooks
    ]
    expected = [
        (file.version_id, *position, cell)
        for file in exports
        for position, cell in file.cells.items()
    ]
    assert_same_rows(scan(spark, data_dir), expected)


def test_column_profiles_match_brute_force(spark, data_dir):
    expected = [
        (file.version_id, *column)
        for file in brute_force.exports(data_dir).values()
        for column in file.columns
    ]
    assert_same_rows(queries.tidy_columns(spark, data_dir), expected)


def test_validation_results_match_brute_force(spark, data_dir):
    expected = [
        (f.version_id, f.source_folder, f.file_name, f.verdict)
        + ((len(f.data_rows), len(f.kept)) if f.verdict == "ok" else (0, 0))
        for f in brute_force.exports(data_dir).values()
    ]
    assert_same_rows(queries.validate_exports(spark, data_dir), expected)


def test_inferred_types_match_brute_force(spark, data_dir):
    expected = [
        (
            file.version_id,
            column[4],
            *brute_force.infer_column_type(file.values(column[0])),
        )
        for file in brute_force.exports(data_dir).values()
        if file.verdict == "ok"
        for column in file.kept
    ]
    assert_same_rows(queries.infer_types(spark, data_dir), expected)


def test_schema_drift_matches_brute_force(spark, data_dir):
    expected = []
    for feed, exports in brute_force.get_loadable_exports_by_feed(data_dir).items():
        for old, new in itertools.pairwise(
            sorted(exports, key=lambda f: (f.file_last_modified, f.version_id))
        ):
            old_cols, new_cols = (
                {column[5] for column in file.kept} for file in (old, new)
            )
            for name in old_cols ^ new_cols:
                expected.append(
                    (
                        new.version_id,
                        name,
                        "added" if name in new_cols else "removed",
                        old.version_id,
                        *feed,
                    )
                )
    assert_same_rows(queries.schema_drift(spark, data_dir), expected)


def test_rejected_files_are_quarantined_with_a_reason(spark, awkward_dir, warehouse):
    quarantine = warehouse.table("quarantine", "exports")
    screening.validate_exports(
        screening.profile_exports(Dataset(spark, awkward_dir).archive()), quarantine
    )
    expected = [
        (f.version_id, f.verdict)
        for f in brute_force.exports(awkward_dir).values()
        if f.verdict != "ok"
    ]
    assert {verdict for _, verdict in expected} == {
        "unreadable",
        "no_data",
        "bad_header",
    }
    assert_same_rows(
        quarantine.read().where("reason != ''").select("version_id", "verdict"),
        expected,
    )


@settings(max_examples=2000, deadline=None, database=None)
@given(st.text('ab,,""\r\n\n \\\0é\ufeff ', max_size=14))
def test_csv_decoder_matches_reference_parser(text):
    try:
        records = list(decoders.read_csv_records(text.encode()))
    except ValueError:
        records = []
    cells = {
        (row_idx, col_idx): cell
        for row_idx, record in records
        for col_idx, cell in enumerate(record)
    }
    assert cells == brute_force.read_csv_cells(text.encode())


def test_corrupt_files_yield_no_cells_and_do_not_affect_valid_files(spark):
    # The first three files are deliberately corrupted after more than one batch of valid rows.
    valid_csv = b"a,b\n" + b"1,2\n" * 25_000
    cells_df = scan_csv(
        files(
            spark,
            valid_csv + b"\xe9",
            valid_csv + b'"open',
            valid_csv + b"1,2,3",
            valid_csv,
        )
    )
    assert collect_rows(cells_df.groupBy("file_id").count()) == [(3, 50_002)]


@pytest.mark.parametrize("piece_records", [1, 3])
def test_splitting_files_into_chunks_preserves_results(
    spark, awkward_dir, piece_records
):
    # Supplement the edge-case exports with many short fuzzed files.
    rng = random.Random(piece_records)
    modified_at = dt.datetime(2024, 1, 1)
    fuzzed_contents = (
        "".join(rng.choices('abé,""\r\n\n', k=14)).encode(
            rng.choice(["utf-8", "utf-8-sig"])
        )
        for _ in range(2000)
    )
    exports = [*brute_force.exports(awkward_dir).values()]
    exports += [
        brute_force.Export(version_id, "/", "a.csv", modified_at, content)
        for version_id, content in enumerate(fuzzed_contents, 1000)
    ]
    exports_df = spark.createDataFrame(
        list(map(dataclasses.astuple, exports)), schemas.EXPORT_FILES
    )
    chunks_df = Archive(exports_df, piece_bytes=0, piece_records=piece_records).pieces()
    assert chunks_df.count() > len(exports)

    validation_df = layout.validate_files(read_records(chunks_df)).select(
        "file_id", "verdict", "row_count"
    )
    assert_same_rows(
        validation_df,
        [
            (f.version_id, f.verdict, len(f.data_rows) * (f.verdict == "ok"))
            for f in exports
        ],
    )
    expected_columns = [
        (file.version_id, *column) for file in exports for column in file.columns
    ]
    assert_same_rows(layout.profile_columns(read_records(chunks_df)), expected_columns)
    expected_cells = [
        (f.version_id, *position, cell)
        for f in exports
        if not f.is_workbook
        for position, cell in f.cells.items()
    ]
    assert_same_rows(scan_csv(chunks_df), expected_cells)


def test_large_file_in_large_archive_is_decoded_and_written_in_parallel(
    spark, warehouse, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    settings({ROWS_PER_SLICE_SETTING: "500"})
    content = "\n".join(["ID", *map(str, range(20_000))]).encode()
    timestamp = dt.datetime(2024, 1, 1)
    rows = [
        (n, f"/{n}", "Contract Roster.csv", timestamp, b"ID\n1" if n else content)
        for n in range(40)
    ]
    archive = Archive(
        spark.createDataFrame(rows, schemas.EXPORT_FILES).repartition(20),
        1000,
        piece_records=500,
    )
    partition_ids_df = (
        read_records(archive.pieces())
        .where("file_id = 0")
        .select(F.spark_partition_id())
    )
    assert partition_ids_df.distinct().count() > 4

    load_bronze(warehouse, archive.index().drop("file_id"), archive.fetch, timestamp)
    bronze_df = warehouse.bronze("contract_roster").read().where("source_folder = '/0'")
    rows_per_file = [
        count
        for _, count in bronze_df.select(F.input_file_name().alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == 20_000 and max(rows_per_file) < 8000


def test_fetch_filters_versions_before_any_shuffle(spark, sample_dir, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    archive = Archive(Dataset(spark, sample_dir).table("export_files"), lot_versions=5)
    version_ids = sorted(brute_force.exports(sample_dir))[::20]
    fetched_df = archive.fetch(
        archive.index().where(F.col("version_id").isin(version_ids))
    )
    assert (
        sorted(row.version_id for row in fetched_df.collect()) == version_ids
        and len(version_ids) > 5
    )

    plan = fetched_df._jdf.queryExecution().executedPlan().toString().splitlines()
    scan_indices = [
        i for i, line in enumerate(plan) if "FileScan" in line and "file_bytes#" in line
    ]
    downstream_ops = [
        next(line for line in plan[i::-1] if re.search("Join|Exchange", line))
        for i in scan_indices
    ]
    assert scan_indices and all(
        re.search("BroadcastHashJoin .*LeftSemi", line) for line in downstream_ops
    )


def test_long_field_is_not_truncated(spark):
    text = "é" * 300_000
    assert collect_rows(scan_csv(files(spark, f'"{text}"'.encode()))) == [
        (0, 0, 0, text)
    ]


@pytest.mark.parametrize("shared", [True, False])
def test_workbook_values(shared):
    rows = [
        [" a ", None, True, False],
        [],
        [None, 12.5, dt.datetime(2024, 2, 29, 23, 59, 59), "", "N/A"],
    ]
    assert sheet_rows(workbook(rows, shared)) == [
        (0, [" a ", None, "True", "False"]),
        (2, [None, "12.5", "2024-02-29 23:59:59", None, "N/A"]),
    ]


def test_large_sheet_is_not_truncated():
    rows = [[f"person {number}", "x" * 200, None, "last"] for number in range(40_000)]
    assert sheet_rows(workbook(rows)) == list(enumerate(rows))


def test_workbook_rich_text_formulas_and_cells_without_addresses():
    content = workbook_from_xml(
        '<row><c t="s"><v>0</v></c><c t="str"><f>A1</f><v>made</v></c><c s="1"/></row>'
        '<row r="9"><c r="AB9" s="1"><v>1e20</v></c></row>',
        "<si><r><t>bo</t></r><r><t>ld</t></r><rPh><t>hint</t></rPh></si>",
    )
    assert sheet_rows(content) == [(0, ["bold", "made"]), (8, [None] * 27 + ["1e20"])]


def test_workbook_dates_respect_1904_date_system():
    content = workbook_from_xml(
        '<row><c s="1"><v>1</v></c></row>', book_settings='<workbookPr date1904="1"/>'
    )
    assert sheet_rows(content) == [(0, ["1904-01-02 00:00:00"])]


def test_custom_date_formats_are_read_as_dates(spark):
    cells = "".join(f'<c s="{style}"><v>45000</v></c>' for style in range(3, 7))
    content = workbook_from_xml(f"<row>{cells}</row>")
    records_df = read_records(files(spark, content, name="a.xlsx"))
    assert records_df.first().cells == [
        "2023-03-15 00:00:00",
        "45000",
        "2023-03-15 00:00:00",
        "45000",
    ]


def test_legacy_binary_workbooks_are_read_with_pandas(monkeypatch):
    sheet = pd.DataFrame(
        [["ID", "", True], ["", "", ""], [7, dt.datetime(2024, 1, 2), 1.5]],
        dtype=object,
    )
    monkeypatch.setattr(pd, "read_excel", lambda *_, **__: sheet)
    assert list(decoders.read_legacy_workbook_records(io.BytesIO())) == [
        (0, ["ID", None, "True"]),
        (2, ["7", "2024-01-02 00:00:00", "1.5"]),
    ]


def test_column_name_normalization(spark):
    content = b"Account #, Begin  Date ,Cost (USD),a.b,_x_,k,,k,Unnamed Party,gone,k\n1,1,1,1,1,,1,1,1,N/A,Nan\n"
    columns = (
        layout.profile_columns(read_records(files(spark, content)))
        .orderBy("col_idx")
        .collect()
    )
    assert [row.table_column or row.fate for row in columns] == [
        "account_no",
        "begin_date",
        "cost_usd",
        "a.b",
        "x",
        "empty",
        "unnamed",
        "k.1",
        "unnamed",
        "empty",
        "k.2",
    ]


def test_title_only_workbook_is_readable_but_has_no_data(spark):
    records_df = read_records(
        files(spark, workbook([["Title"]]), workbook([]), name="a.XLS")
    )
    assert_same_rows(
        layout.validate_files(records_df).select("file_id", "verdict"),
        [(0, "no_data"), (1, "unreadable")],
    )


def test_type_inference_is_strict(spark):
    content = f"a,b,c,d,e,f,g,h\n{2**63 - 1},{2**63},12D,y,TRUE, ,1,Infinity\n -007,.5,1,n,false,1,true,1\n".encode()
    types = (
        layout.infer_column_types(read_records(files(spark, content)))
        .orderBy("column_name")
        .collect()
    )
    assert [row.data_type for row in types] == [
        "bigint",
        "double",
        "string",
        "string",
        "boolean",
        *["string"] * 3,
    ]
