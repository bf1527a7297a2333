"""Brute-force reference implementation of ingestion. It processes one file at a time and shares no code with the library."""

from __future__ import annotations

import datetime as dt
import io
import math
import re
import zipfile
import zlib
from dataclasses import dataclass
from functools import cache, cached_property
from pathlib import Path
from xml.dom import minidom

import pyarrow.parquet as pq
from pandas._libs.parsers import STR_NA_VALUES

from tests import awkward

BADGE_TABLES = ["badges_north", "badges_south", "badges_east", "badges_west"]
BRONZE_TABLES = [*BADGE_TABLES, "contract_roster"]
RUN_TIME = dt.datetime(2024, 6, 15, 12)

Cells = dict[tuple[int, int], str | None]


def read_csv_cells(content: bytes) -> Cells:
    try:
        text = content.decode().removeprefix("\ufeff") + "\n"
    except UnicodeDecodeError:
        return {}
    records, record, field, state = [], [], "", "start"
    for char in text:
        if state == "quoted":
            field, state = (field, "closed") if char == '"' else (field + char, state)
        elif char == '"' and state in ("start", "closed"):
            field = field + '"' * (state == "closed")
            state = "quoted"
        elif char == ",":
            record, field, state = [*record, field], "", "start"
        elif char in "\r\n":
            if record or state != "start":
                records.append([*record, field])
            record, field, state = [], "", "start"
        else:
            field, state = field + char, "plain"
    if state == "quoted" or any(len(record) > len(records[0]) for record in records):
        return {}
    return {
        (row, col_idx): cell or None
        for row, record in enumerate(records)
        for col_idx, cell in enumerate(record)
    }


def read_workbook_cells(content: bytes) -> Cells:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as package:
            parts = {
                name: minidom.parseString(package.read(name))
                for name in package.namelist()
            }
    except (zipfile.BadZipFile, zlib.error, ValueError):
        return {}

    def find_elements(part: str, tag: str) -> list:
        return parts[part].getElementsByTagName(tag) if part in parts else []

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    targets = {
        relationship.getAttribute("Id"): relationship.getAttribute("Target")
        for relationship in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    sheet_path = "xl/" + targets[
        find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")
    ].removeprefix("/xl/")
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    format_ids = [
        int(style.getAttribute("numFmtId"))
        for style in find_elements("xl/styles.xml", "cellXfs")[0].childNodes
    ]
    cells = {}
    for cell in find_elements(sheet_path, "c"):
        cell_type = cell.getAttribute("t")
        value = get_text(cell, "v") or get_text(cell, "t")
        if value and cell_type == "s":
            value = shared_strings[int(value)]
        elif value and cell_type == "b":
            value = str(value == "1")
        elif (
            value
            and cell_type in ("", "n")
            and 14 <= format_ids[int(cell.getAttribute("s") or 0)] <= 22
        ):
            value = f"{dt.datetime(1899, 12, 30) + dt.timedelta(float(value), 0.5):%Y-%m-%d %H:%M:%S}"
        if value:
            address = cell.getAttribute("r")
            cells[int(address[1:]) - 1, ord(address[0]) - ord("A")] = value
    return cells


@dataclass
class Export:
    version_id: int
    source_folder: str
    file_name: str
    file_last_modified: dt.datetime
    file_bytes: bytes

    @property
    def is_workbook(self) -> bool:
        return self.file_name.lower().endswith((".xls", ".xlsx"))

    @property
    def header_row(self) -> int:
        return int(self.file_name.lower().endswith(".xls"))

    @cached_property
    def cells(self) -> Cells:
        return (
            read_workbook_cells(self.file_bytes)
            if self.is_workbook
            else read_csv_cells(self.file_bytes)
        )

    @cached_property
    def data_rows(self) -> list[int]:
        return sorted({row for row, _ in self.cells if row > self.header_row})

    def value(self, row: int, col_idx: int) -> str | None:
        cell = self.cells.get((row, col_idx))
        return None if cell in STR_NA_VALUES else cell

    def values(self, col_idx: int) -> list[str]:
        return [
            value
            for row in self.data_rows
            if (value := self.value(row, col_idx)) is not None
        ]

    @cached_property
    def columns(self) -> list[tuple]:
        """Each column's index, header, non-null count, status, sanitized name and target column name."""
        columns, seen_headers = [], []
        for col_idx in sorted(
            {col_idx for row, col_idx in self.cells if row >= self.header_row}
        ):
            header = self.cells.get((self.header_row, col_idx))
            count = len(self.values(col_idx))
            status = (
                "empty"
                if not count
                else (
                    "unnamed"
                    if header is None or "unnamed" in header.lower()
                    else "kept"
                )
            )
            name = target_name = None
            if status == "kept":
                deduped_header = (
                    f"{header}.{seen_headers.count(header)}"
                    if header in seen_headers
                    else header
                )
                cleaned_header = "".join(
                    " " if char in "\n\t,;{}()=" else char for char in deduped_header
                )
                name = "_".join(
                    word for word in cleaned_header.split(" ") if word
                ).strip("_")
                target_name = (
                    "account_no" if name.lower() == "account_#" else name.lower()
                )
            seen_headers.append(header)
            columns.append((col_idx, header, count, status, name, target_name))
        return columns

    @property
    def kept(self) -> list[tuple]:
        return [column for column in self.columns if column[3] == "kept"]

    @cached_property
    def verdict(self) -> str:
        names = [column[5] for column in self.kept]
        if not self.cells:
            return "unreadable"
        if not names:
            return "no_data"
        return "bad_header" if "" in names or len(set(names)) < len(names) else "ok"

    def rows(self) -> list[dict]:
        source_fields = {"source_folder": self.source_folder}
        return [
            {column[5]: self.value(row, column[0]) for column in self.kept}
            | source_fields
            for row in self.data_rows
        ]


def infer_column_type(values: list[str]) -> tuple:
    values = [value.strip(" ") for value in values]
    if all(
        re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value, re.ASCII)
        for value in values
    ):
        is_bigint = all(
            value.lstrip("+-").isdigit() and -(2**63) <= int(value) < 2**63
            for value in values
        )
        return (
            "bigint" if is_bigint else "double",
            min(map(float, values)),
            max(map(float, values)),
        )
    return (
        (
            "boolean"
            if all(value.lower() in ("true", "false") for value in values)
            else "string"
        ),
        None,
        None,
    )


def get_table_name(file_name: str) -> str | None:
    patterns = [f"{table[7:]} applicant status export" for table in BADGE_TABLES] + [
        "contract roster"
    ]
    return next(
        (
            table
            for table, pattern in zip(BRONZE_TABLES, patterns)
            if pattern in file_name.lower()
        ),
        None,
    )


@cache
def read(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


@cache
def exports(data_dir: str) -> dict[int, Export]:
    return {row["version_id"]: Export(**row) for row in read(data_dir, "export_files")}


def get_loadable_exports_by_feed(data_dir: str) -> dict[tuple[str, str], list[Export]]:
    feeds = {}
    for file in exports(data_dir).values():
        if file.verdict == "ok" and get_table_name(file.file_name):
            feeds.setdefault(
                (file.source_folder, get_table_name(file.file_name)), []
            ).append(file)
    return feeds


class InMemoryWarehouse:
    """In-memory bronze tables and ingest ledger."""

    def __init__(self, data_dir: str, empty: bool = False):
        self.data_dir = data_dir
        self.tables = {
            name: [] if empty else list(map(_as_text, read(data_dir, name)))
            for name in BRONZE_TABLES
        }
        self.ledger = [] if empty else list(read(data_dir, "ingest_ledger"))
        self.listing_times = sorted(
            {row["listed_at"] for row in read(data_dir, "folder_listings")}
        )

    def listing(self, listed_at: dt.datetime | None = None) -> list[dict]:
        return [
            row
            for row in read(self.data_dir, "folder_listings")
            if row["listed_at"] == (listed_at or self.listing_times[-1])
        ]

    def load(self, listed_at: dt.datetime | None = None) -> list[dict]:
        latest_by_feed = {}
        new_entries = []
        run_time = listed_at or RUN_TIME
        for row in sorted(
            self.listing(listed_at),
            key=lambda row: (row["file_last_modified"], row["file_name"]),
        ):
            latest_by_feed[row["source_folder"], get_table_name(row["file_name"])] = row
        for (folder, table), row in latest_by_feed.items():
            if table is None or any(
                (entry["source_folder"], entry["file_name"], entry["status"])
                == (folder, row["file_name"], "success")
                and entry["file_last_modified"] >= row["file_last_modified"]
                for entry in self.ledger
            ):
                continue
            file = exports(self.data_dir).get(row["version_id"])
            is_loadable = file is not None and file.verdict == "ok"
            if is_loadable:
                retained_rows = [
                    existing
                    for existing in self.tables[table]
                    if existing["source_folder"] != folder
                ]
                self.tables[table] = retained_rows + [
                    new_row | {"source_folder": folder} for new_row in file.rows()
                ]
            new_entries.append(
                {
                    "run_id": f"{run_time:%Y%m%d_%H%M%S}",
                    "source_folder": folder,
                    "file_name": row["file_name"],
                    "table_name": table if is_loadable else None,
                    "row_count": len(file.data_rows) if is_loadable else 0,
                    "file_last_modified": row["file_last_modified"],
                    "ingested_at": run_time,
                    "status": "success" if is_loadable else "failed",
                }
            )
        self.ledger += new_entries
        return new_entries

    def save(self, output_dir: Path) -> str:
        """Write the bronze tables (known columns only) and directory accounts as a Parquet dataset for SQL queries."""
        output_dir.mkdir(exist_ok=True)
        awkward.write_tables(
            output_dir,
            {"directory_accounts": read(self.data_dir, "directory_accounts")},
        )
        for name, rows in self.tables.items():
            string_schema = re.sub("double|bigint", "string", awkward.SCHEMAS[name])
            pq.write_table(
                awkward.arrow_table(rows, string_schema), output_dir / f"{name}.parquet"
            )
        return str(output_dir)


def edit_distance(source: str, target: str, max_distance: int = 2) -> int:
    """Return the Levenshtein distance between two strings, capped at ``max_distance + 1``."""
    if abs(len(source) - len(target)) > max_distance:
        return max_distance + 1
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [row]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
        if min(costs) > max_distance:
            return max_distance + 1
    return min(costs[-1], max_distance + 1)


def _as_text(row: dict) -> dict:
    def to_string(value) -> str | None:
        if isinstance(value, float):
            return repr(value).removesuffix(".0") if math.isfinite(value) else None
        return None if value is None else str(value)

    return {name: to_string(value) for name, value in row.items()}
