"""Decode export file bytes into rows of strings. This is the only per-file Python code in a load.

Spark has no Excel reader, and its CSV reader needs one schema for all files in a scan, while each office's export
has its own columns. Header handling, null markers, type casting and validation are all left to Spark.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import itertools
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from xml.etree import ElementTree

import pandas as pd
import pyarrow as pa

from musterbook.sources.remote import open_listed

Record = tuple[int, list[str | None]]

NOT_DOWNLOADED = "the file could not be downloaded"

_RECORD_TYPE = pa.struct(
    [("row_idx", pa.int32()), ("cells", pa.list_(pa.string())), ("error", pa.string())]
)
_RECORDS_PER_BATCH = 10_000

# Ids of Excel's built-in date and time number formats.
_DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)
_FORMAT_DECORATION = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')
_EXCEL_EPOCH_1900 = dt.datetime(1899, 12, 30)
_EXCEL_EPOCH_1904 = dt.datetime(1904, 1, 1)
_MAX_SHEET_COLUMNS = 16_384
_STREAMING_THRESHOLD_BYTES = 4 << 20
_LEGACY_SIGNATURE = bytes.fromhex("d0cf11e0a1b11ae1")

# Valid UTF-8 never decodes to a lone surrogate, so this sentinel cannot collide with file content.
_EOF_SENTINEL = "\ud800"


def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode each ``file`` into records, repeating all other columns for each record."""
    for batch in batches:
        labels = batch.drop_columns(["file"])
        file_indices, pending_blocks = [], []
        for file_idx, file in enumerate(batch["file"]):
            for block in _decode_file(**file.as_py()):
                file_indices += [file_idx] * len(block)
                pending_blocks.append(block)
                if len(file_indices) >= _RECORDS_PER_BATCH:
                    yield _build_record_batch(labels.take(file_indices), pending_blocks)
                    file_indices, pending_blocks = [], []
        if pending_blocks:
            yield _build_record_batch(labels.take(file_indices), pending_blocks)


def read_csv_records(content: bytes) -> Iterator[Record]:
    """Yield indexed records from UTF-8 CSV content. Empty fields become ``None`` and empty lines are skipped."""
    csv.field_size_limit(2**31 - 1)
    lines = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="")
    num_columns = None
    for row_idx, fields in enumerate(
        filter(None, csv.reader(itertools.chain(lines, ["\n", _EOF_SENTINEL])))
    ):
        if fields == [_EOF_SENTINEL]:
            return
        if fields[-1].endswith(_EOF_SENTINEL):
            break
        num_columns = num_columns or len(fields)
        if len(fields) > num_columns:
            raise ValueError(
                f"record {row_idx} has {len(fields)} fields, expected {num_columns}"
            )
        yield row_idx, [field or None for field in fields]
    raise ValueError("a quoted field is never closed")


def read_workbook_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the non-empty rows of an XLSX workbook's first sheet. Missing cells become ``None``.

    Numbers with a built-in or custom date format are converted to dates.
    """
    with zipfile.ZipFile(stream) as package:
        workbook_part = next(
            part
            for rel_type, part in _read_relationships(package, "").values()
            if rel_type == "officeDocument"
        )
        workbook = ElementTree.fromstring(package.read(workbook_part))
        relationships = _read_relationships(package, workbook_part)
        first_sheet = workbook.find("{*}sheets/{*}sheet").attrib
        _, sheet_part = relationships[
            next(value for name, value in first_sheet.items() if name.endswith("}id"))
        ]
        reader = _CellReader(package, workbook, dict(relationships.values()))
        row_idx = -1
        for row in _iter_elements(package, sheet_part, "row"):
            row_idx = int(row.get("r", row_idx + 2)) - 1
            if any(cells := reader.cells(row)):
                yield row_idx, cells


def read_legacy_workbook_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield the non-empty rows of a legacy XLS workbook's first sheet. Fails without the optional ``xlrd`` package."""
    sheet = pd.read_excel(
        stream, header=None, dtype=object, na_filter=False, engine="xlrd"
    )
    for row_idx, values in enumerate(sheet.itertuples(index=False)):
        if any(
            cells := [
                None if pd.isna(value) else str(value) or None for value in values
            ]
        ):
            yield row_idx, cells


def _decode_file(
    is_workbook: bool, content: bytes | None, listed: dict | None
) -> Iterable[pa.StructArray]:
    """Decode a file into blocks of records, ending with an error row if any part of it is corrupt.

    Corrupt ``content`` produces only the error row. A ``listed`` workbook can be arbitrarily large, so its records
    are streamed from the open file and may precede the error row.
    """
    blocks = _to_arrow_blocks(
        _read_listed_records(listed)
        if listed
        else _read_content_records(is_workbook, content)
    )
    if listed:
        return blocks
    blocks = list(blocks)
    return blocks[-1:] if blocks[-1][0]["error"].is_valid else blocks


def _read_content_records(is_workbook: bool, content: bytes | None) -> Iterator[Record]:
    if content is None:
        raise OSError(NOT_DOWNLOADED)
    yield from (
        _read_sheet_records(io.BytesIO(content))
        if is_workbook
        else read_csv_records(content)
    )


def _read_listed_records(listed_file: dict) -> Iterator[Record]:
    with open_listed(listed_file) as stream:
        yield from _read_sheet_records(stream)


def _read_sheet_records(stream: BinaryIO) -> Iterator[Record]:
    is_legacy = stream.read(len(_LEGACY_SIGNATURE)) == _LEGACY_SIGNATURE
    stream.seek(0)
    return (
        read_legacy_workbook_records(stream)
        if is_legacy
        else read_workbook_records(stream)
    )


def _to_arrow_blocks(records: Iterator[Record]) -> Iterator[pa.StructArray]:
    """Batch records into Arrow arrays, appending an error row if decoding fails or the file is empty.

    The broad ``except`` is deliberate: the zip, XML and text decoders can raise almost anything on corrupt input.
    ``MemoryError`` is re-raised because it does not indicate a bad file.
    """
    error_message = "the file is empty"
    try:
        while block := [
            (*record, None) for record in itertools.islice(records, _RECORDS_PER_BATCH)
        ]:
            yield pa.array(block, _RECORD_TYPE)
            error_message = None
    except MemoryError:
        raise
    except Exception as error:
        error_message = f"{type(error).__name__}: {error}"
    if error_message:
        yield pa.array([(None, None, error_message)], _RECORD_TYPE)


def _build_record_batch(
    labels: pa.RecordBatch, blocks: list[pa.StructArray]
) -> pa.RecordBatch:
    column_names = labels.schema.names + [field.name for field in _RECORD_TYPE]
    return pa.record_batch(
        labels.columns + pa.concat_arrays(blocks).flatten(), names=column_names
    )


class _CellReader:
    """Resolves a sheet's cells against the workbook's shared strings and number formats."""

    def __init__(
        self,
        package: zipfile.ZipFile,
        workbook: ElementTree.Element,
        parts: dict[str, str],
    ):
        self.prefix = workbook.tag.removesuffix("workbook")
        self.strings, self.date_styles = [], set()
        if "sharedStrings" in parts:
            self.strings = [
                self._text(item)
                for item in _iter_elements(package, parts["sharedStrings"], "si")
            ]
        if "styles" in parts:
            self.date_styles = _find_date_styles(
                ElementTree.fromstring(package.read(parts["styles"]))
            )
        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.findall("{*}workbookPr")
        )
        self.day_zero = _EXCEL_EPOCH_1904 if uses_1904_epoch else _EXCEL_EPOCH_1900

    def cells(self, row: ElementTree.Element) -> list[str | None]:
        values, col_idx = {}, -1
        for cell in row.findall(self.prefix + "c"):
            cell_ref = cell.get("r")
            col_idx = (
                _parse_column_index(cell_ref.rstrip("0123456789"))
                if cell_ref
                else col_idx + 1
            )
            if value := self._value(cell):
                values[col_idx] = value
        return [values.get(col_idx) for col_idx in range(max(values, default=-1) + 1)]

    def _value(self, cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(self.prefix + "v")
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell.findall(self.prefix + "is")))
        if not raw_value:
            return None
        if cell_type == "s":
            return self.strings[int(raw_value)]
        if cell_type == "b":
            return str(raw_value.strip() in ("1", "true"))
        if cell_type == "n" and int(cell.get("s", 0)) in self.date_styles:
            try:
                return str(
                    self.day_zero
                    + dt.timedelta(seconds=round(float(raw_value) * 86_400))
                )
            except OverflowError:
                return raw_value
        return raw_value

    def _text(self, item: ElementTree.Element) -> str:
        """Concatenate a string item's text and rich text runs, ignoring phonetic hints."""
        return "".join(
            part.findtext(self.prefix + "t", "")
            for part in (item, *item.findall(self.prefix + "r"))
        )


def _find_date_styles(styles: ElementTree.Element) -> set[int]:
    """Return the indices of date and time cell styles. Only the first section of a custom format is checked."""
    date_format_ids = set(_DATE_FORMAT_IDS)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        first_section = _FORMAT_DECORATION.sub(
            "", custom_format.get("formatCode")
        ).partition(";")[0]
        add_or_discard = (
            date_format_ids.add
            if set(first_section.lower()) & set("dmyhs")
            else date_format_ids.discard
        )
        add_or_discard(int(custom_format.get("numFmtId")))
    return {
        idx
        for idx, style in enumerate(styles.findall("{*}cellXfs/{*}xf"))
        if int(style.get("numFmtId", 0)) in date_format_ids
    }


def _read_relationships(
    package: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return the type and target part name of each relationship of ``part``, keyed by relationship id."""
    folder, name = posixpath.split(part)
    return {
        rel.get("Id"): (
            posixpath.basename(rel.get("Type")),
            posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip("/"),
        )
        for rel in ElementTree.fromstring(
            package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        )
    }


def _iter_elements(
    package: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield the elements matching ``tag``. Large parts are streamed, and each element is cleared after use."""
    if package.getinfo(part).file_size <= _STREAMING_THRESHOLD_BYTES:
        root = ElementTree.fromstring(package.read(part))
        yield from root.iter(root.tag[: root.tag.find("}") + 1] + tag)
        return
    tag_suffix = "}" + tag
    with package.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


def _parse_column_index(letters: str) -> int:
    """Convert Excel column letters to a zero-based index: ``A`` is 0, ``Z`` is 25 and ``AA`` is 26."""
    column_number = 0
    for letter in letters:
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    if not 0 < column_number <= _MAX_SHEET_COLUMNS:
        raise ValueError(f"{letters!r} is not a column of a sheet")
    return column_number - 1
