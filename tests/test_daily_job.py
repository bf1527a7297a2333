"""Integration tests for the daily job, using real landing folders across repeated runs."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from pathlib import Path

import pytest

from musterbook import cli
from musterbook.plans import daily
from musterbook.plans.ingest.bronze import load_bronze
from musterbook.sources import landing, remote, schemas
from musterbook.sources.ledger import Ledger
from musterbook.sources.tables import Table
from musterbook.sources.warehouse import Warehouse, namespaces_for
from tests.brute_force import Export
from tests.support import assert_same_rows, get_file_mtimes, collect_rows, workbook

ROSTER, NORTH = "Contract Roster [1] 100%.csv", "_North Applicant Status Export #2.XLS"
NAMESPACES = namespaces_for("muster_")


def day(day_of_month: int) -> dt.datetime:
    return dt.datetime(2024, 6, day_of_month, 8)


def roster(*ids: int) -> bytes:
    return (
        "ID,Contract Status,Expire Date\n" + "".join(f"{n},A,1/1/2025\n" for n in ids)
    ).encode()


def badges(status: str) -> bytes:
    return workbook(
        [["Title"], ["Employee ID", "Current Issuance Status"], [1, status]]
    )


class DailyJobEnvironment:
    """Test environment with landing folders for two offices and a target warehouse."""

    def __init__(self, warehouse: Warehouse, root: Path):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.folders = [root / "office é", root / "other"]
        for folder in self.folders:
            folder.mkdir()

    def put(
        self, name: str, content: bytes, modified_day: int, office: int = 0
    ) -> None:
        path = self.folders[office] / name
        path.write_bytes(content)
        os.utime(
            path, (day(modified_day).replace(tzinfo=dt.timezone.utc).timestamp(),) * 2
        )

    def listing(self):
        return landing.file_manifest(
            landing.landing_folders(self.spark, list(map(str, self.folders)))
        )

    def load(
        self, run_day: int, source: landing.Landing = landing.Landing()
    ) -> dict[str, str]:
        return dict(
            collect_rows(
                load_bronze(
                    self.warehouse, self.listing(), source.fetch, day(run_day)
                ).select("file_name", "outcome")
            )
        )

    def refresh(self, run_day: int):
        directory_df = self.spark.createDataFrame(
            [{"employeeid": "1.0"}], schemas.DIRECTORY_ACCOUNTS
        )
        return daily.refresh_all(
            self.warehouse,
            self.listing(),
            landing.Landing().fetch,
            directory_df,
            day(run_day),
        )

    def values(self, table: str, column: str) -> list[str]:
        return sorted(
            row[column] for row in self.warehouse.bronze(table).read().collect()
        )


@pytest.fixture
def site(warehouse, tmp_path) -> DailyJobEnvironment:
    return DailyJobEnvironment(warehouse, tmp_path)


def stop(*_):
    raise InterruptedError


def test_listing_includes_empty_files_and_special_characters_but_excludes_subfolders(
    site,
):
    site.put("_a %20#[é].csv", b"", 1)
    site.put("~$lock", b"abc", 2)
    (site.folders[0] / "logs").mkdir()
    site.put("logs/old.csv", b"x", 1)
    manifest_rows = site.listing().collect()
    assert_same_rows(
        [row[1:4] for row in manifest_rows],
        [("_a %20#[é].csv", 0, day(1)), ("~$lock", 3, day(2))],
    )
    assert all(Path(row.path).is_file() for row in manifest_rows)


def test_incremental_load_processes_only_new_modified_and_failed_files(site):
    site.put(ROSTER, roster(1, 2), 1)
    site.put("contract roster.txt", roster(9), 1, office=1)
    site.put(NORTH, badges("ACTIVE"), 1)
    assert site.load(1) == {
        ROSTER: "success",
        NORTH: "success",
        "contract roster.txt": "success",
    }

    mtimes_before = get_file_mtimes(site.warehouse.root.uri)
    assert site.load(2) == {}
    assert get_file_mtimes(site.warehouse.root.uri) == mtimes_before

    site.put(ROSTER, roster(3), 3)
    assert site.load(3) == {ROSTER: "success"}
    assert site.load(4) == {}
    assert site.values("contract_roster", "id") == ["3", "9"]

    site.put(NORTH, b"deliberately not a workbook", 5)
    assert site.load(5) == site.load(6) == {NORTH: "failed"}
    assert site.values("badges_north", "current_issuance_status") == ["ACTIVE"]

    site.put(NORTH, badges("SUSPENDED"), 5)
    site.put(ROSTER, roster(4), 2)
    assert site.load(7) == {NORTH: "success"}
    assert site.values("badges_north", "current_issuance_status") == ["SUSPENDED"]
    assert site.warehouse.ledger.read().count() == 7


def test_interruption_before_ledger_append_does_not_lose_or_duplicate_rows(
    site, monkeypatch
):
    site.put(ROSTER, roster(1), 1)
    site.load(1)
    site.put(ROSTER, roster(2, 2), 2)
    site.put(NORTH, b"", 2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Ledger, "append", stop)
        site.load(2)
    assert site.values("contract_roster", "id") == ["2", "2"]

    assert site.load(2) == {ROSTER: "success", NORTH: "failed"}
    assert site.load(2) == {NORTH: "failed"}
    assert site.values("contract_roster", "id") == ["2", "2"]
    assert site.warehouse.ledger.read().count() == 3


def test_interrupted_silver_write_preserves_previous_report(site, monkeypatch):
    site.put(ROSTER, roster(1), 1)
    assert collect_rows(site.refresh(1).select("emplid", "review_notes")) == [
        (1, "Active in AD, no PIV record")
    ]
    site.put(NORTH, badges("ACTIVE"), 2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "overwrite_evolving", stop)
        site.refresh(2)
    assert site.warehouse.report.read().first().empowhr_ingest_date == day(1)
    assert collect_rows(
        site.refresh(3).select("overall_status", "usaccess_ingest_date")
    ) == [("Active", day(3))]


def test_colliding_column_names_do_not_fail_the_load(site):
    site.put(ROSTER, "id,ıd,Source Folder\n1,2,elsewhere\n".encode(), 1)
    assert site.load(1) == {ROSTER: "success"}
    bronze_row = site.warehouse.bronze("contract_roster").read().first()
    assert bronze_row.asDict() == {
        "id": "1",
        "ıd_": "2",
        "source_folder": str(site.folders[0]),
    }


def test_empty_folders_produce_empty_report(site):
    assert site.refresh(1).isEmpty()


@pytest.mark.parametrize("piece_bytes", [1, 37, 400])
def test_chunked_csv_read_matches_whole_file_read(site, piece_bytes):
    rng = random.Random(piece_bytes)
    fields = [
        "",
        "é",
        'in"side',
        '""',
        '"a,\n""b""\r\n,"',
        '"\n"',
        '"x\n\ny\n"',
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]
    lines = (
        ",".join(rng.choices(fields, k=rng.randrange(4)))
        + rng.choice(["\n", "\r\n", "\r"])
        for _ in range(150)
    )
    content = ('\n\n"First\nName",b,c\r\n' + "".join(lines) + "last").encode(
        "utf-8-sig"
    )
    site.put(ROSTER, content, 1)
    source = landing.Landing(piece_bytes=piece_bytes)
    assert source.fetch(site.listing()).count() > 1

    assert site.load(1, source) == {ROSTER: "success"}
    expected = Export(0, str(site.folders[0]), ROSTER, day(1), content).rows()
    assert_same_rows(
        site.warehouse.bronze("contract_roster").read(),
        [tuple(row.values()) for row in expected],
    )
    assert site.warehouse.ledger.read().first().row_count == len(expected)

    site.put(ROSTER, content + b",has,too,many", 2)
    assert site.load(2, source) == {ROSTER: "failed"}


def test_read_range_returns_null_for_missing_or_replaced_file(tmp_path):
    (tmp_path / "a").write_bytes(b"abc")
    byte_range = {"path": str(tmp_path / "a"), "size_bytes": 3, "start": 0, "stop": 3}
    assert list(remote.read_range(byte_range)) == [{"file_bytes": b"abc"}]
    assert list(remote.read_range(byte_range | {"size_bytes": 2})) == [
        {"file_bytes": None}
    ]
    assert list(remote.read_range(byte_range | {"path": str(tmp_path / "b")})) == [
        {"file_bytes": None}
    ]


def test_large_workbook_is_read_directly_from_file(site):
    site.put(NORTH, badges("ACTIVE"), 1)
    site.put("Contract Roster.xlsx", badges("ACTIVE")[:-30], 1)
    source = landing.Landing(piece_bytes=100)
    assert source.fetch(site.listing()).filter("file_bytes IS NOT NULL").isEmpty()
    assert site.load(1, source) == {NORTH: "success", "Contract Roster.xlsx": "failed"}
    assert site.values("badges_north", "current_issuance_status") == ["ACTIVE"]


def test_wide_and_narrow_files_load_into_same_table(site):
    numbers = ",".join(map(str, range(2500)))
    site.put(ROSTER, roster(1, 2), 1)
    site.put(
        "contract roster.csv", f"ID,{numbers}\n3,{numbers}\n".encode(), 1, office=1
    )
    assert site.load(1) == {ROSTER: "success", "contract roster.csv": "success"}
    bronze_df = site.warehouse.bronze("contract_roster").read()
    assert_same_rows(
        bronze_df.select("id", "2499"), [("1", None), ("2", None), ("3", "2499")]
    )


def test_failed_write_is_logged_and_does_not_block_other_files(site, monkeypatch):
    site.put(ROSTER, roster(1), 1)
    site.load(1)
    site.put(ROSTER, roster(2), 2)
    site.put("contract roster.csv", b"ID,Poison\n9,x\n", 2, office=1)
    site.put(NORTH, badges("ACTIVE"), 2)
    replace_keys = Table.replace_keys

    def failing_replace_keys(table: Table, keys, df):
        should_fail = "poison" in df.columns or "badges_north" in table.location.uri
        replace_keys(
            table,
            keys,
            df.filter("raise_error('no room') IS NULL") if should_fail else df,
        )

    with monkeypatch.context() as patch:
        patch.setattr(Table, "replace_keys", failing_replace_keys)
        assert site.load(2) == {
            ROSTER: "success",
            "contract roster.csv": "failed",
            NORTH: "failed",
        }
    assert site.values("contract_roster", "id") == ["2"]
    failures_df = site.warehouse.ledger.read().filter(
        "status LIKE 'failed: % could not be written%'"
    )
    assert (
        collect_rows(failures_df.select("table_name", "row_count")) == [(None, 0)] * 2
    )
    assert site.load(3) == {"contract roster.csv": "success", NORTH: "success"}


def test_cli_refresh_output_is_readable_from_new_session(site, tmp_path, capsys):
    site.put("people.csv", roster(1, 2), 1)
    site.put("cards.xls", badges("TERMINATED"), 1, office=1)
    (tmp_path / "feeds.json").write_text(
        json.dumps({"routes": {"cards": "badges_lab", "people": "contract_roster"}})
    )
    site.spark.createDataFrame([], schemas.DIRECTORY_ACCOUNTS).createOrReplaceTempView(
        "accounts"
    )
    cli.main(
        [
            "refresh",
            "--warehouse",
            site.warehouse.root.uri,
            "--directory",
            "accounts",
            "--run-time",
            "2024-06-01T08:00",
        ]
        + [
            "--feeds",
            str(tmp_path / "feeds.json"),
            "--landing",
            *map(str, site.folders),
        ]
    )
    assert "Likely Inactive" in capsys.readouterr().out

    new_session = site.spark.newSession()
    assert new_session.table("muster_gold.master_status").count() == 2
    new_session.sql("DROP TABLE muster_gold.master_status")
    assert (
        "muster_bronze.badges_lab"
        in Warehouse.at(
            new_session, site.warehouse.root.uri, namespaces=NAMESPACES
        ).publish()
    )
    report_df = new_session.sql(
        "SELECT emplid, mission_area, overall_status FROM muster_gold.master_status"
    )
    assert_same_rows(report_df, [(1, "LAB", "Likely Inactive"), (2, None, "Inactive")])


def test_cli_adopts_existing_table_with_custom_date_format(site, tmp_path):
    (tmp_path / "old.csv").write_text(
        "ID,Contract Status,Expire Date\n1,A,2-Jan-2025\n"
    )
    (tmp_path / "accounts.csv").write_text(
        "employeeid,accountdisabled,description\n1.0,Disabled,left\n"
    )
    (tmp_path / "feeds.json").write_text(json.dumps({"date_formats": ["d-MMM-yyyy"]}))
    common_args = [
        "--warehouse",
        site.warehouse.root.uri,
        "--feeds",
        str(tmp_path / "feeds.json"),
    ]
    cli.main(
        [
            "adopt",
            *common_args,
            "contract_roster",
            str(tmp_path / "old.csv"),
            "--source-folder",
            "/old",
        ]
    )
    cli.main(["ingest", *common_args, "--landing", str(site.folders[0])])
    cli.main(
        [
            "report",
            *common_args,
            "--directory",
            str(tmp_path / "accounts.csv"),
            "--report-day",
            "2025-01-02",
        ]
    )
    report_df = site.warehouse.report.read().select("expire_date", "overall_status")
    assert collect_rows(report_df) == [(dt.date(2025, 1, 2), "Inactive Account")]


def test_cli_lists_and_runs_queries(spark, awkward_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "master_status" in capsys.readouterr().out
    cli.main(
        [
            "query",
            "daily_headcount",
            "--data",
            awkward_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 366
