"""A small, fully synthetic test dataset covering input edge cases.

Values are drawn from short lists, so ties, duplicates, nulls and key collisions are common.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from musterbook.sources import schemas
from tests.support import workbook

_BADGE_SCHEMA = "last_name string, first_name string, org_association_category string, current_issuance_status string, upn string"
SCHEMAS = {
    "contract_roster": "id string, account_no string, contract_status string, begin_date string, expire_date string, "
    "justify string, description string, dept_code string, weekly_hours string, source_folder string",
    "badges_north": f"employee_id string, {_BADGE_SCHEMA}, middle_name string, employment_status string, duty_zip string, "
    "source_folder string",
    "badges_south": f"{_BADGE_SCHEMA}, middle_name string, employee_id double, employment_status string, source_folder string",
    "badges_east": f"employee_id string, {_BADGE_SCHEMA}, employment_status string, card_type string, source_folder string",
    "badges_west": f"employee_id double, {_BADGE_SCHEMA}, middle_name string, duty_zip bigint, source_folder string",
    "directory_accounts": schemas.DIRECTORY_ACCOUNTS,
    "directory_updates": schemas.DIRECTORY_UPDATES,
    "folder_listings": schemas.FOLDER_LISTINGS,
    "export_files": schemas.EXPORT_FILES,
    "ingest_ledger": schemas.INGEST_LEDGER,
    "review_decisions": schemas.REVIEW_DECISIONS,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "boolean": pa.bool_(),
}

FOLDERS = ["/a", "/A", "/b c/é%20#[1]", " /padded ", "/x=y"]
FILE_NAMES = [
    "Contract Roster.csv",
    "contract roster.CSV",
    "Contract Roster [2].xlsx",
    "_Contract Roster é.xls",
    "North Applicant Status Export.txt",
    "SOUTH APPLICANT STATUS EXPORT.csv",
    "West Applicant Status Export.XLSX",
    "Contract Roster for East Applicant Status Export.csv",
    "Contract  Roster.csv",
    "notes.pdf",
]
TEXTS = [
    None,
    "",
    " ",
    "x",
    " x ",
    "x\t",
    "N/A",
    "nan",
    'say "hi", then\nleave\\',
    "a\r\nb",
    "é",
    "e\u0301",
    "😀",
]
NAMES = [
    None,
    "",
    "Ann",
    "ANN",
    "Anne",
    "Änn",
    "An",
    " Bo ",
    "Bob",
    "B😀b",
    "Roberta",
    "Robertsen",
    "Robertson",
]
DESCRIPTIONS = [
    None,
    "",
    "left",
    "on LWOP",
    "lwop",
    "coming back",
    "Coming\xa0 Back",
    "LWOP, coming back",
    "desk 12",
]
BADGE_CODES = [
    None,
    "ACTIVE",
    " ACTIVE",
    "active",
    "CARD DELIVERED",
    "SUSPENDED",
    "TERMINATED",
    "TERMINATED ",
    "LOST\t",
]
ID_FORMATS = ["{}", "{}", "{}.0", " {} ", "{}.", "{}.9\t", "{:+}", "{:04}", "\n{}\x0b"]
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "0",
    "0.0",
    " 0.0",
    "TBD",
    "1e1",
    ".5",
    "2147483648",
    "-2147483648",
    "7\xa0",
    "٧",
]
DATE_FORMATS = [
    "{0}",
    " {0} ",
    "{0}T10:00",
    "{0} noon",
    "{0.year}-{0.month}-{0.day}",
    "{0:%m/%d/%Y}",
]
EDGE_CASE_DATES = [
    None,
    "",
    "TBD",
    "2024-02-30",
    "13/1/2024",
    "6/1/24",
    "3/4/2024 10:00",
    "2024-06-15\t",
    "2024",
]
DAYS_FROM_REPORT = [-400, -200, -31, -30, -29, -1, 0, 1, 13, 14, 30, 31, 300]
EXTRA_HEADERS = [
    None,
    "Unnamed: 3",
    "Note",
    "Note",
    "NOTE",
    " Cost (USD) ",
    "a.b`c",
    "()",
    "Mission Area",
]
EXTRA_VALUES = [
    TEXTS,
    [None, "N/A"],
    [1, " -02 ", None],
    [1, "1e3", ".5"],
    [True, "FALSE"],
]
STATUSES = ["success"] * 8 + [
    "Success",
    "success ",
    "",
    'failed: "a", b\\',
    "failed: x\r\ny\rz\n",
    "failed: é ",
]


def write_dataset(output_dir: Path, seed: int) -> str:
    return write_tables(output_dir, _DatasetGenerator(seed).tables())


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every dataset table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def arrow_table(rows: list[dict], schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(",")]
    return pa.Table.from_pylist(
        rows,
        pa.schema([(name, _ARROW_TYPES.get(dtype, dtype)) for name, dtype in fields]),
    )


class _DatasetGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        updates = [
            self.update(update_id) for update_id in self.random.sample(range(1000), 250)
        ]
        versions = [
            self.version(version_id)
            for version_id in self.random.sample(range(1000), 110)
        ]
        return {
            "contract_roster": self.with_copies([self.contract() for _ in range(260)]),
            "badges_north": self.with_copies(
                [self.badge(numeric=False) for _ in range(30)]
            ),
            "badges_east": self.with_copies(
                [self.badge(numeric=False) for _ in range(30)]
            ),
            "badges_south": self.with_copies(
                [self.badge(numeric=True) for _ in range(25)]
            ),
            "badges_west": self.with_copies(
                [self.badge(numeric=True) for _ in range(25)]
            ),
            "directory_accounts": self.with_copies(
                [self.account() for _ in range(130)]
            ),
            "directory_updates": self.with_copies(updates),
            "folder_listings": self.listings(versions),
            "export_files": versions[8:],
            "ingest_ledger": self.ledger(),
            "review_decisions": [self.review(review_id) for review_id in range(80)],
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 6) + [rows[0]] * 5
        self.random.shuffle(rows)
        return rows

    def number(self) -> int:
        return self.pick([7, *(self.random.randrange(-2, 70) for _ in range(7))])

    def id_text(self) -> str | None:
        return (
            self.pick(EDGE_CASE_IDS)
            if self.random.random() < 0.15
            else self.pick(ID_FORMATS).format(self.number())
        )

    def date_text(self, offset_days: int) -> str | None:
        if self.random.random() < 0.1:
            return self.pick(EDGE_CASE_DATES)
        day = dt.date(2024, 6, 15) + dt.timedelta(
            offset_days + self.pick(DAYS_FROM_REPORT)
        )
        return self.pick(DATE_FORMATS).format(day)

    def time(self, *day_offsets: int) -> dt.datetime:
        """Return a random timestamp. One possible value falls in the DST gap of the test session's time zone."""
        time_of_day = self.pick(
            [
                dt.timedelta(0),
                dt.timedelta(hours=2.5),
                dt.timedelta(days=1, microseconds=-1),
            ]
        )
        return (
            dt.datetime(2024, 6, 15)
            + dt.timedelta(self.pick(day_offsets))
            + time_of_day
        )

    def sign_in(self) -> str | None:
        template = self.pick(
            [None, "", " ", *["u{}@example.org", " U{}@Example.org "] * 4]
        )
        return template and template.format(self.random.randrange(300))

    def contract(self) -> dict:
        row = {
            "id": self.id_text(),
            "account_no": self.pick(
                [None, "", " ", "AC-1", " AC-1", "ac-1", "AC-2", "AC-3", "AC-4"]
            ),
            "contract_status": self.pick(["A", "A", "A", "A ", "a", "I", None]),
            "begin_date": self.date_text(-30),
            "expire_date": self.date_text(0),
            "justify": self.pick(TEXTS),
            "description": self.pick(TEXTS),
        }
        source_fields = {
            "dept_code": self.pick([None, "007"]),
            "source_folder": self.pick(FOLDERS),
        }
        return source_fields if self.random.random() < 0.04 else row | source_fields

    def badge(self, numeric: bool) -> dict:
        edge_case_id = self.pick([None, float("nan"), 7.25, 12345678.0, 3e9])
        row = {
            "employee_id": (
                self.pick([edge_case_id, *[float(self.number())] * 5])
                if numeric
                else self.id_text()
            ),
            **{
                name: self.pick(NAMES)
                for name in ("last_name", "first_name", "middle_name")
            },
            **{
                name: self.pick(TEXTS)
                for name in (
                    "employment_status",
                    "org_association_category",
                    "card_type",
                )
            },
            "current_issuance_status": self.pick(BADGE_CODES),
            "upn": self.sign_in(),
            "duty_zip": self.pick([None, 501 if numeric else "00501"]),
        }
        blank_row = {"employee_id": float("nan") if numeric else None}
        return (blank_row if self.random.random() < 0.06 else row) | {
            "source_folder": self.pick(FOLDERS)
        }

    def account(self) -> dict:
        return {
            "employeeid": self.pick([None, "0.0", *[self.id_text()] * 6]),
            "displayname": self.pick(
                [
                    self.pick(NAMES),
                    *[f"{self.pick(NAMES[1:])}, {self.pick(NAMES[1:])}"] * 5,
                ]
            ),
            "samaccountname": self.pick(
                [None, "", *[f"{self.pick('uU')}{self.random.randrange(30)}"] * 12]
            ),
            "userprincipalname": self.sign_in(),
            "description": self.pick(DESCRIPTIONS),
            "lastlogon": self.pick(
                [
                    None,
                    *[
                        self.time(
                            -500, -201, -200, -97, -91, -90, -31, -30, -1, 0, 1, 14
                        )
                    ]
                    * 6,
                ]
            ),
            "accountlastmodified": self.pick(
                [None, *[self.time(-300, -97, -10, 0, 1, 14)] * 6]
            ),
            "accountdisabled": self.pick(
                [
                    None,
                    "Enabled",
                    "Enabled",
                    "Disabled",
                    "Disabled",
                    "Disabled",
                    "Disabled ",
                ]
            ),
            "ingest_date": self.pick([None, self.time(0)]),
        }

    def update(self, update_id: int) -> dict:
        account = self.account()
        modified_at = self.time(-97, -10, 0, 1, 13, 14)
        return account | {
            "update_id": update_id,
            "samaccountname": self.pick(
                ["kiosk", *[account["samaccountname"] or ""] * 3]
            ),
            "accountlastmodified": modified_at,
            "ingest_date": modified_at
            + dt.timedelta(hours=1, microseconds=self.pick([-1, 0, 1])),
            "is_deleted": self.random.random() < 0.15,
        }

    def version(self, version_id: int) -> dict:
        file_name = self.pick(FILE_NAMES)
        return {
            "version_id": version_id,
            "source_folder": self.pick(FOLDERS),
            "file_name": file_name,
            "file_last_modified": self.time(-97, -3, -1),
            "file_bytes": self.export(file_name.lower()),
        }

    def export(self, file_name: str) -> bytes:
        is_roster = "applicant" not in file_name
        rows = [
            self.contract() if is_roster else self.badge(False)
            for _ in range(self.pick([0, 1, 4, 9, 9, 9]))
        ]
        schema_columns = schemas.names(
            SCHEMAS["contract_roster" if is_roster else "badges_north"]
        )
        columns = [column for column in schema_columns if self.random.random() < 0.9]
        base_headers = (
            column.replace("account_no", "account #").replace("_", " ")
            for column in columns
        )
        headers = [
            self.pick([header.title(), header.upper()]) for header in base_headers
        ]
        extra_headers = self.random.choices(EXTRA_HEADERS, k=self.pick([0, 1, 2, 3]))
        extra_values = [self.pick(EXTRA_VALUES) for _ in extra_headers]
        grid = [headers + extra_headers] + [
            [*map(row.get, columns), *map(self.pick, extra_values)] for row in rows
        ]
        if file_name.endswith((".xls", ".xlsx")):
            grid = [
                [
                    cell.replace("\x0b", "") if isinstance(cell, str) else cell
                    for cell in row
                ]
                for row in grid
            ]
            title_rows = (
                [["Title", dt.datetime(2024, 6, 1)]]
                if file_name.endswith(".xls")
                else []
            )
            content = workbook(title_rows + grid, shared=self.pick([True, False]))
        else:
            buffer = io.StringIO()
            csv.writer(buffer, lineterminator=self.pick(["\r\n", "\r\n\n"])).writerows(
                grid
            )
            content = buffer.getvalue().encode(self.pick(["utf-8", "utf-8-sig"]))
        # Deliberately corrupt some of the files.
        return self.pick(
            [b"", content[: len(content) // 2], b"\xff" + content[20:], *[content] * 17]
        )

    def listings(self, versions: list[dict]) -> list[dict]:
        rows = {}
        for listed_at in (
            dt.datetime(2024, 3, 10, 2, 30),
            dt.datetime(2024, 6, 14, 12),
            dt.datetime(2024, 6, 15, 12),
        ):
            # The same version ID may also be listed with a different folder, file name and modification time.
            aliased_versions = [
                self.version(self.pick(versions[10:13])["version_id"])
                for _ in range(25)
            ]
            for file in self.random.sample(versions, 60) + aliased_versions:
                listing_row = file | {"listed_at": listed_at, "file_url": "-"}
                rows[listed_at, file["source_folder"], file["file_name"]] = listing_row
        return list(rows.values())

    def ledger(self) -> list[dict]:
        rows = {}
        for _ in range(260):
            run_id = f"202405{self.random.randrange(1, 9):02}_12{self.pick('03')}000"
            folder = self.pick(FOLDERS[:4])
            file_name = self.pick(FILE_NAMES[::2])
            rows[run_id, folder, file_name] = {
                "run_id": run_id,
                "file_name": file_name,
                "table_name": self.pick(
                    [
                        None,
                        "other",
                        "badges_north",
                        "contract_roster",
                        "contract_roster",
                    ]
                ),
                "row_count": self.pick([0, 5, 10, 10, 20, 41]),
                "file_last_modified": self.time(*[-97] * 12, -3),
                "source_folder": folder,
                "ingested_at": self.time(-97),
                "status": self.pick(STATUSES),
            }
        return list(rows.values())

    def review(self, review_id: int) -> dict:
        decision = self.pick([None, "Keep", *["keep", "revoke"] * 4])
        return {
            "review_id": review_id,
            "employee_id": self.id_text(),
            "decided_at": self.time(1, 9, 10),
            "decision": decision,
        }
